"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from fareline.plans.trip_sql import (
    CLEAN_CURRENT_TRIPS_SQL,
    CLEAN_TRIPS_SQL,
    PROJECTED_TRIPS_SQL,
    UNION_OF_LAYOUTS_SQL,
    _clean,
)


def _sum(x: str) -> str:
    """Exact sum (six decimals), as DOUBLE."""
    return f"CAST(sum(CAST({x} AS DECIMAL(28,6))) AS DOUBLE)"


def _mean(x: str) -> str:
    return f"({_sum(x)} / count({x}))"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


_ISO = "strftime(tpep_dropoff_datetime, '%G-%V')"
_LEGACY = "printf('%04d-%03d', year(tpep_dropoff_datetime), week(tpep_dropoff_datetime))"
_CATEGORY = "CASE WHEN RatecodeID = 1 THEN 'regular' WHEN RatecodeID = 2 THEN 'jfk' ELSE 'other' END"

_STATS = f"""
min(trip_time_in_seconds) AS min_trip_time, max(trip_time_in_seconds) AS max_trip_time,
{_mean('trip_time_in_seconds')} AS mean_trip_time,
min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
{_mean('trip_distance')} AS mean_trip_distance,
min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
{_mean('total_amount')} AS mean_trip_amount,
CAST(count(total_amount) AS BIGINT) AS total_services
"""

_STAT_COLUMNS = [
    "min_trip_time", "max_trip_time", "mean_trip_time",
    "min_trip_distance", "max_trip_distance", "mean_trip_distance",
    "min_trip_amount", "max_trip_amount", "mean_trip_amount",
]


def _weekly_stats(clean: str, key: str, by: str = "") -> str:
    by_sel = f"{by}, " if by else ""
    return f"SELECT {by_sel}{key} AS year_week, {_STATS} FROM ({clean}) GROUP BY ALL"


def _weekly_report(clean: str, key: str, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    by_sel = f"{by}, " if by else ""
    rounded = ", ".join(f"{_r2(c)} AS {c}" for c in _STAT_COLUMNS)
    return f"""
WITH s AS ({_weekly_stats(clean, key, by)}),
v AS (SELECT *, (total_services - lag(total_services) OVER (w)) / lag(total_services) OVER (w) * 100
                AS pv FROM s WINDOW w AS ({part}ORDER BY year_week))
SELECT {by_sel}year_week, {rounded}, total_services, {_r2('pv')} AS percentage_variation
FROM v ORDER BY {by_sel}year_week
"""


WEEKLY_REPORT_SQL = _weekly_report(CLEAN_TRIPS_SQL, _ISO)
LEGACY_WEEKLY_REPORT_SQL = _weekly_report(CLEAN_TRIPS_SQL, _LEGACY)
WEEKLY_REPORT_CURRENT_LAYOUT_SQL = _weekly_report(_clean(PROJECTED_TRIPS_SQL, "2022-09-01", "2024-12-31"), _ISO)

WEEKLY_STATS_SQL = _weekly_stats(CLEAN_CURRENT_TRIPS_SQL, _ISO)
CURRENT_LAYOUT_WEEKLY_REPORT_SQL = _weekly_report(CLEAN_CURRENT_TRIPS_SQL, _ISO)

WEEKLY_VARIATION_SQL = f"""
SELECT year_week, total_services,
       (total_services - lag(total_services) OVER (ORDER BY year_week)) / lag(total_services) OVER (ORDER BY year_week) * 100
       AS percentage_variation
FROM ({WEEKLY_STATS_SQL})
"""


def _monthly(clean: str) -> str:
    return f"""
SELECT {_CATEGORY} AS rate_category, strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month,
       CAST(CASE WHEN isodow(tpep_dropoff_datetime) >= 6 THEN 2 ELSE 1 END AS INTEGER) AS day_type,
       CAST(count(trip_distance) AS BIGINT) AS services, {_sum('trip_distance')} AS distances,
       {_sum('passenger_count')} AS passengers
FROM ({clean}) GROUP BY ALL ORDER BY 1, 2, 3
"""


MONTHLY_REPORT_SQL = _monthly(CLEAN_TRIPS_SQL)
MONTHLY_STATS_SQL = _monthly(CLEAN_CURRENT_TRIPS_SQL)

SORTED_WEEKLY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year_week) AS INTEGER) AS row_number, year_week, total_services
FROM ({WEEKLY_REPORT_SQL})
"""

SORTED_MONTHLY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rate_category, year_month, day_type) AS INTEGER) AS row_number,
       rate_category, year_month, day_type, services
FROM ({MONTHLY_REPORT_SQL})
"""

DAILY_TRIP_STATS_SQL = f"""
SELECT strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS year_month_day, CAST(count(*) AS BIGINT) AS trips,
       {_sum('trip_distance')} AS distances, {_sum('total_amount')} AS amounts,
       {_mean('trip_time_in_seconds')} AS mean_trip_time
FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL
"""

WEEKLY_REPORT_BY_CATEGORY_SQL = _weekly_report(
    f"SELECT *, {_CATEGORY} AS rate_category FROM ({CLEAN_TRIPS_SQL})", _ISO, by="rate_category"
)

COMPARE_REPORT_SHAPES_SQL = f"""
WITH l AS (SELECT count(*) AS n FROM ({WEEKLY_REPORT_SQL})), r AS (SELECT count(*) AS n FROM ({LEGACY_WEEKLY_REPORT_SQL}))
SELECT true AS same_header, CAST(l.n AS BIGINT) AS left_rows, CAST(r.n AS BIGINT) AS right_rows,
       l.n = r.n AS same_row_count, l.n = r.n AS equal
FROM l, r
"""

_DIFF_VALUES = [*_STAT_COLUMNS, "total_services", "percentage_variation"]
REPORT_DIFF_SQL = f"""
WITH l AS ({WEEKLY_REPORT_SQL}), r AS ({WEEKLY_REPORT_CURRENT_LAYOUT_SQL}),
j AS (
  SELECT coalesce(l.year_week, r.year_week) AS year_week,
         CASE WHEN r.year_week IS NULL THEN 'left_only' WHEN l.year_week IS NULL THEN 'right_only' ELSE 'changed' END AS status,
         l.total_services AS left_services, r.total_services AS right_services,
         CAST(CASE WHEN l.year_week IS NULL OR r.year_week IS NULL THEN 0 ELSE
           {' + '.join(f'(CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN 1 ELSE 0 END)' for c in _DIFF_VALUES)}
         END AS INTEGER) AS changed_columns
  FROM l FULL OUTER JOIN r ON l.year_week = r.year_week
)
SELECT * FROM j WHERE status <> 'changed' OR changed_columns > 0
"""

MONTH_BOUNDARY_TRIPS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, strftime(tpep_dropoff_datetime, '%Y-%m') AS dropoff_month,
       CAST(count(*) AS BIGINT) AS trips
FROM ({CLEAN_TRIPS_SQL}) WHERE pickup_month <> dropoff_month GROUP BY ALL
"""

LEGACY_WEEK_COLLISIONS_SQL = f"""
SELECT {_LEGACY} AS legacy_key, CAST(count(DISTINCT {_ISO}) AS BIGINT) AS iso_weeks, CAST(count(*) AS BIGINT) AS trips,
       min(CAST(tpep_dropoff_datetime AS DATE)) AS first_day, max(CAST(tpep_dropoff_datetime AS DATE)) AS last_day
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1 HAVING count(DISTINCT {_ISO}) >= 2
"""

HOURLY_TRIP_PROFILE_SQL = f"""
SELECT CAST(CASE WHEN isodow(tpep_dropoff_datetime) >= 6 THEN 2 ELSE 1 END AS INTEGER) AS day_type,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
       {_mean('trip_time_in_seconds')} AS mean_trip_time, {_mean('trip_distance')} AS mean_trip_distance
FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL
"""

# Every distinct trip with the smallest pick-up zone of its rows, then the weekly measures per zone.
ZONE_WEEKLY_REPORT_SQL = f"""
WITH raw AS (
  SELECT p.*, PULocationID FROM (SELECT row_number() OVER () AS i, * FROM ({UNION_OF_LAYOUTS_SQL})) p
  JOIN (SELECT row_number() OVER () AS i, PULocationID FROM (
    SELECT PULocationID FROM taxi_trips UNION ALL SELECT PULocationID FROM taxi_trips_legacy)) z USING (i)),
zones AS (SELECT * EXCLUDE (i, PULocationID, RatecodeID), CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
                 min(PULocationID) AS PULocationID FROM raw GROUP BY ALL),
clean AS (
  SELECT c.*, z.PULocationID FROM ({CLEAN_TRIPS_SQL}) c JOIN zones z
  ON c.tpep_pickup_datetime = z.tpep_pickup_datetime AND c.tpep_dropoff_datetime = z.tpep_dropoff_datetime
  AND c.passenger_count = z.passenger_count AND c.trip_distance = z.trip_distance
  AND c.total_amount = z.total_amount AND c.RatecodeID IS NOT DISTINCT FROM z.RatecodeID),
weeks AS ({_weekly_stats("SELECT * FROM clean", _ISO, "PULocationID")})
SELECT *, (total_services - lag(total_services) OVER w) / lag(total_services) OVER w * 100 AS percentage_variation
FROM weeks WINDOW w AS (PARTITION BY PULocationID ORDER BY year_week)
"""
