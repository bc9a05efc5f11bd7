"""Reference SQL (DuckDB dialect) stating what the trip-level jobs return.

Each constant reads the tables as views named after them (``taxi_trips``,
``taxi_trips_legacy``) and is used by the tests to check the Spark plans.
"""

# Six report columns of one layout: DOUBLE numbers, NaN read as NULL.
_PROJECT = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN isnan(CAST(passenger_count AS DOUBLE)) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END AS passenger_count,
       CASE WHEN isnan(CAST(trip_distance AS DOUBLE)) THEN NULL ELSE CAST(trip_distance AS DOUBLE) END AS trip_distance,
       CASE WHEN isnan(CAST(RatecodeID AS DOUBLE)) THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END AS RatecodeID,
       CASE WHEN isnan(CAST(total_amount AS DOUBLE)) THEN NULL ELSE CAST(total_amount AS DOUBLE) END AS total_amount
FROM {table}
"""

PROJECTED_TRIPS_SQL = _PROJECT.format(table="taxi_trips")

UNION_OF_LAYOUTS_SQL = _PROJECT.format(table="taxi_trips") + " UNION ALL " + _PROJECT.format(table="taxi_trips_legacy")

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT * FROM ({PROJECTED_TRIPS_SQL})"

_SECS = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6"

# Each cleaning rule as a predicate over one projected row; {start}/{end} are timestamps.
_RULES = {
    "F1": "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL",
    "F2": "tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_dropoff_datetime <= TIMESTAMP '{end}'",
    "F3": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "F4": f"{_SECS} >= 60",
    "F5": f"trip_distance / nullif(({_SECS}) / 3600, 0) <= 100",
    "F6": "trip_distance > 0",
    "F7": "total_amount > 0 AND total_amount <= 5000",
    "F8": "passenger_count > 0",
}


def _kept_by(rule: str, start: str = "2023-01-01", end: str = "2024-12-31") -> str:
    pred = _RULES[rule].format(start=start, end=end)
    return f"SELECT * FROM ({PROJECTED_TRIPS_SQL}) WHERE coalesce(({pred}), false)"


KEPT_WITH_PASSENGERS_SQL = _kept_by("F1")
KEPT_IN_WINDOW_SQL = _kept_by("F2")
KEPT_CHRONOLOGICAL_SQL = _kept_by("F3")
KEPT_MIN_DURATION_SQL = _kept_by("F4")
KEPT_MAX_SPEED_SQL = _kept_by("F5")
KEPT_POSITIVE_DISTANCE_SQL = _kept_by("F6")
KEPT_AMOUNT_RANGE_SQL = _kept_by("F7")
KEPT_POSITIVE_PASSENGERS_SQL = _kept_by("F8")


def _clean(source: str, start: str, end: str) -> str:
    preds = " AND ".join(f"coalesce(({p.format(start=start, end=end)}), false)" for p in _RULES.values())
    return f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID, total_amount,
       {_SECS} AS trip_time_in_seconds
FROM (SELECT DISTINCT * FROM ({source})) WHERE {preds}
"""


CLEAN_TRIPS_SQL = _clean(UNION_OF_LAYOUTS_SQL, "2022-09-01", "2024-12-31")
CLEAN_CURRENT_TRIPS_SQL = _clean(PROJECTED_TRIPS_SQL, "2023-01-01", "2024-12-31")

TRIP_DURATION_SQL = f"SELECT *, {_SECS} AS trip_time_in_seconds FROM ({PROJECTED_TRIPS_SQL})"
TRIP_SPEED_SQL = f"SELECT *, trip_distance / nullif(({_SECS}) / 3600, 0) AS speed_mph FROM ({PROJECTED_TRIPS_SQL})"
YEAR_MONTH_SQL = f"SELECT *, strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month FROM ({PROJECTED_TRIPS_SQL})"
ISO_WEEK_KEY_SQL = f"SELECT *, strftime(tpep_dropoff_datetime, '%G-%V') AS year_week FROM ({PROJECTED_TRIPS_SQL})"
LEGACY_WEEK_KEY_SQL = (
    "SELECT *, CASE WHEN tpep_dropoff_datetime IS NOT NULL THEN "
    "printf('%04d-%03d', year(tpep_dropoff_datetime), week(tpep_dropoff_datetime)) END AS year_week "
    f"FROM ({PROJECTED_TRIPS_SQL})"
)
YEAR_MONTH_DAY_SQL = f"SELECT *, strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS year_month_day FROM ({PROJECTED_TRIPS_SQL})"
DAY_TYPE_SQL = (
    "SELECT *, CAST(CASE WHEN isodow(tpep_dropoff_datetime) >= 6 THEN 2 "
    "WHEN tpep_dropoff_datetime IS NOT NULL THEN 1 END AS INTEGER) AS day_type "
    f"FROM ({PROJECTED_TRIPS_SQL})"
)
RATE_CODE_SQL = f"SELECT *, CAST(trunc(RatecodeID) AS INTEGER) AS rate_code FROM ({PROJECTED_TRIPS_SQL})"
_CATEGORY = (
    "CASE WHEN CAST(trunc(RatecodeID) AS INTEGER) = 1 THEN 'regular' "
    "WHEN CAST(trunc(RatecodeID) AS INTEGER) = 2 THEN 'jfk' ELSE 'other' END"
)
RATE_CATEGORY_SQL = f"SELECT *, {_CATEGORY} AS rate_category FROM ({PROJECTED_TRIPS_SQL})"

OTHER_RATE_TRIPS_SQL = (
    f"SELECT * FROM ({CLEAN_CURRENT_TRIPS_SQL}) "
    "WHERE CASE WHEN RatecodeID = 1 THEN 'regular' WHEN RatecodeID = 2 THEN 'jfk' ELSE 'other' END = 'other'"
)


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


ROUNDED_TRIP_VALUES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       {_r2('trip_time_in_seconds')} AS trip_time_in_seconds,
       {_r2('trip_distance')} AS trip_distance,
       {_r2('total_amount')} AS total_amount,
       {_r2('trip_distance / nullif(trip_time_in_seconds / 3600, 0)')} AS speed_mph
FROM ({CLEAN_CURRENT_TRIPS_SQL})
"""


def _first_failed(start: str, end: str) -> str:
    whens = " ".join(
        f"WHEN NOT coalesce(({p.format(start=start, end=end)}), false) THEN '{name}'" for name, p in _RULES.items()
    )
    return f"CASE {whens} END"


REJECTION_COUNTS_SQL = f"""
WITH g AS (
  SELECT *, count(*) AS copies FROM ({UNION_OF_LAYOUTS_SQL}) t
  GROUP BY ALL
), c AS (SELECT copies, {_first_failed('2022-09-01', '2024-12-31')} AS rule FROM g),
o(outcome, pos) AS (VALUES ('raw',0),('A1',1),('F1',2),('F2',3),('F3',4),('F4',5),('F5',6),('F6',7),('F7',8),('F8',9),('clean',10))
SELECT o.outcome, CAST(CASE o.outcome
    WHEN 'raw' THEN (SELECT coalesce(sum(copies), 0) FROM c)
    WHEN 'A1' THEN (SELECT coalesce(sum(copies - 1), 0) FROM c)
    WHEN 'clean' THEN (SELECT count(*) FROM c WHERE rule IS NULL)
    ELSE (SELECT count(*) FROM c WHERE rule = o.outcome) END AS BIGINT) AS rows
FROM o
"""

REJECTED_COPIES_SQL = f"""
WITH g AS (
  SELECT *, count(*) AS copies FROM ({UNION_OF_LAYOUTS_SQL}) t GROUP BY ALL
), c AS (SELECT *, {_first_failed('2022-09-01', '2024-12-31')} AS rule FROM g)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, total_amount, 'A1' AS rule
FROM c, range(1, CAST(copies AS BIGINT)) r
UNION ALL
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, total_amount, rule
FROM c WHERE rule IS NOT NULL
"""
