"""Reference SQL (DuckDB dialect) stating what the feed and fleet jobs return."""

from fareline.plans.report_sql import _ISO, _STAT_COLUMNS, _STATS, _sum
from fareline.plans.trip_sql import _PROJECT, CLEAN_TRIPS_SQL, _clean

_ARRIVED = _PROJECT.format(table="trip_arrivals")
_CLEAN_ARRIVED = _clean(_ARRIVED, "2023-01-01", "2024-12-31")
_SAME_TRIP = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}"
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance")
)

# Every publication's state of the report, taken trip by trip.
REPORT_AS_PUBLISHED_SQL = f"""
WITH copies AS ({_ARRIVED.replace("SELECT ", "SELECT arrived_at, ", 1)}),
first_copy AS (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at FROM copies GROUP BY ALL),
clean AS (SELECT a.*, b.arrived_at, strftime(a.tpep_dropoff_datetime, '%G-%V') AS week
          FROM ({_CLEAN_ARRIVED}) a JOIN first_copy b ON {_SAME_TRIP} AND a.total_amount = b.total_amount
          AND a.RatecodeID IS NOT DISTINCT FROM CAST(trunc(b.RatecodeID) AS INTEGER)),
states AS (SELECT publication_id, week, {_STATS} FROM week_publications JOIN clean ON arrived_at <= published_at GROUP BY 1, 2),
changes AS (SELECT *, (total_services - lag(total_services) OVER w) / lag(total_services) OVER w * 100 AS percentage_variation
            FROM states WINDOW w AS (PARTITION BY publication_id ORDER BY week))
SELECT p.publication_id, year_week, published_at, {", ".join(_STAT_COLUMNS)},
       coalesce(total_services, 0) AS total_services, percentage_variation
FROM week_publications p LEFT JOIN changes c ON p.publication_id = c.publication_id AND year_week = week
WHERE published_at IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
WITH copies AS ({_ARRIVED.replace("SELECT ", "SELECT arrived_at, ", 1)}),
first_copy AS (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at FROM copies GROUP BY ALL),
clean AS (SELECT strftime(a.tpep_dropoff_datetime, '%G-%V') AS year_week, b.arrived_at, a.total_amount
          FROM ({_CLEAN_ARRIVED}) a JOIN first_copy b ON {_SAME_TRIP} AND a.total_amount = b.total_amount
          AND a.RatecodeID IS NOT DISTINCT FROM CAST(trunc(b.RatecodeID) AS INTEGER)),
published AS (SELECT year_week, min(published_at) AS first_published_at FROM week_publications
              WHERE published_at IS NOT NULL GROUP BY 1)
SELECT year_week, first_published_at, count(total_amount) AS trips,
       count(*) FILTER (arrived_at > first_published_at) AS late_trips,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (arrived_at > first_published_at) AS DOUBLE), 0) AS late_amount
FROM published LEFT JOIN clean USING (year_week) GROUP BY ALL
"""

REVERSED_TRIPS_SQL = f"""
WITH clean AS (SELECT * FROM ({_CLEAN_ARRIVED})), raw AS (SELECT DISTINCT * FROM ({_ARRIVED})),
marked AS (SELECT a.*, EXISTS (SELECT 1 FROM raw b WHERE {_SAME_TRIP} AND b.total_amount = -a.total_amount
           AND a.RatecodeID IS NOT DISTINCT FROM CAST(trunc(b.RatecodeID) AS INTEGER)) AS cancelled FROM clean a)
SELECT {_ISO} AS year_week, count(*) AS total_services, count(*) FILTER (cancelled) AS reversed_services,
       {_sum("total_amount")} AS amounts,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (cancelled) AS DOUBLE), 0) AS reversed_amounts
FROM marked GROUP BY 1
"""

DAILY_PEAKS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
changes AS (SELECT tpep_pickup_datetime AS moment, 1 AS change FROM clean
            UNION ALL SELECT tpep_dropoff_datetime, -1 FROM clean
            UNION ALL SELECT unnest(generate_series(date_trunc('day', min(tpep_pickup_datetime)),
                                                    max(tpep_dropoff_datetime), INTERVAL 1 DAY)), 0 FROM clean),
counted AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS first_at
FROM counted GROUP BY 1 HAVING max(n) > 0
"""

REVERSAL_MATCHES_SQL = f"""
WITH copies AS ({_ARRIVED.replace("SELECT ", "SELECT arrived_at, ", 1)}),
clean AS (SELECT * FROM ({_CLEAN_ARRIVED})),
sides AS (SELECT * EXCLUDE (arrived_at, total_amount), abs(total_amount) AS total_amount,
                 min(arrived_at) FILTER (total_amount > 0) AS trip_arrived_at,
                 min(arrived_at) FILTER (total_amount < 0) AS reversal_arrived_at FROM copies GROUP BY ALL)
SELECT b.* FROM sides b WHERE reversal_arrived_at IS NOT NULL AND EXISTS (SELECT 1 FROM clean a WHERE {_SAME_TRIP}
  AND a.total_amount = b.total_amount AND trip_arrived_at IS NOT NULL
  AND a.RatecodeID IS NOT DISTINCT FROM CAST(trunc(b.RatecodeID) AS INTEGER))
"""

# Bursts of pick-ups per zone, hour by hour over the whole feed.
DEMAND_SURGES_SQL = f"""
WITH copies AS ({_ARRIVED.replace("SELECT ", "SELECT PULocationID, ", 1)}),
trips AS (SELECT DISTINCT b.* FROM copies b JOIN ({_CLEAN_ARRIVED}) a ON {_SAME_TRIP} AND a.total_amount = b.total_amount
          AND a.RatecodeID IS NOT DISTINCT FROM CAST(trunc(b.RatecodeID) AS INTEGER)),
hours AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips FROM trips GROUP BY ALL),
known AS (SELECT h.*, (SELECT coalesce(sum(p.trips), 0) FROM hours p WHERE p.PULocationID = h.PULocationID
                       AND p.hour < h.hour AND p.hour >= h.hour - INTERVAL 7 DAY) / 168 AS usual,
                 min(hour) OVER (PARTITION BY PULocationID) AS first_hour FROM hours h),
busy AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY PULocationID ORDER BY hour) AS stretch
         FROM known WHERE hour >= first_hour + INTERVAL 7 DAY AND trips >= 3 AND trips >= 3 * usual)
SELECT PULocationID, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, CAST(sum(trips) AS BIGINT) AS trips,
       max(trips) AS peak_trips, arg_min(usual, hour) AS usual_trips FROM busy GROUP BY PULocationID, stretch
"""
