"""Reference SQL (DuckDB dialect) stating what the demand and fare jobs return."""

from fareline.plans.report_sql import _CATEGORY, _sum
from fareline.plans.trip_sql import CLEAN_TRIPS_SQL, UNION_OF_LAYOUTS_SQL

_CLEAN_ZONES = f"""
WITH raw AS (
  SELECT p.*, PULocationID, DOLocationID FROM (SELECT row_number() OVER () AS i, * FROM ({UNION_OF_LAYOUTS_SQL})) p
  JOIN (SELECT row_number() OVER () AS i, * FROM (SELECT PULocationID, DOLocationID FROM taxi_trips
        UNION ALL SELECT PULocationID, DOLocationID FROM taxi_trips_legacy)) z USING (i)),
zones AS (SELECT * EXCLUDE (i, PULocationID, DOLocationID, RatecodeID), CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
                 min((PULocationID, DOLocationID)) AS z FROM raw GROUP BY ALL),
clean AS (
  SELECT c.*, z[1] AS PULocationID, z[2] AS DOLocationID FROM ({CLEAN_TRIPS_SQL}) c JOIN zones z
  ON c.tpep_pickup_datetime = z.tpep_pickup_datetime AND c.tpep_dropoff_datetime = z.tpep_dropoff_datetime
  AND c.passenger_count = z.passenger_count AND c.trip_distance = z.trip_distance
  AND c.total_amount = z.total_amount AND c.RatecodeID IS NOT DISTINCT FROM z.RatecodeID)
"""

ZONE_BUSY_PERIODS_SQL = f"""
{_CLEAN_ZONES},
marked AS (SELECT *, coalesce(tpep_pickup_datetime > max(tpep_dropoff_datetime) OVER (PARTITION BY PULocationID
           ORDER BY tpep_pickup_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS starts FROM clean),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime
             ROWS UNBOUNDED PRECEDING) AS nth FROM marked)
SELECT PULocationID, min(tpep_pickup_datetime) AS busy_from, max(tpep_dropoff_datetime) AS busy_to, count(*) AS trips
FROM numbered GROUP BY PULocationID, nth
"""

REPORT_SUBTOTALS_SQL = f"""
{_CLEAN_ZONES}
SELECT PULocationID, rate_category, year_month, count(*) AS services,
       {_sum("trip_distance")} AS distances, {_sum("passenger_count")} AS passengers
FROM (SELECT *, {_CATEGORY} AS rate_category, strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month FROM clean)
GROUP BY CUBE (PULocationID, rate_category, year_month) HAVING count(*) > 0
"""

UNUSUAL_HOURS_SQL = f"""
WITH counts AS (SELECT date_trunc('hour', tpep_dropoff_datetime) AS hour, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1),
hours AS (SELECT hour, coalesce(n, 0) AS trips, dayofweek(hour) AS d, extract('hour' FROM hour) AS h
          FROM (SELECT unnest(generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2024-12-30 23:00:00', INTERVAL 1 HOUR)) AS hour)
          LEFT JOIN counts USING (hour)),
usual AS (SELECT *, median(trips) OVER (PARTITION BY d, h) AS usual_trips FROM hours),
spreads AS (SELECT *, median(abs(trips - usual_trips)) OVER (PARTITION BY d, h) AS spread FROM usual)
SELECT hour, trips, usual_trips, spread, abs(trips - usual_trips) > 5 * spread AS unusual FROM spreads
"""

ZONE_PAIR_FLOWS_SQL = f"""
{_CLEAN_ZONES},
flows AS (SELECT PULocationID, DOLocationID, strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month, count(*) AS trips
          FROM clean GROUP BY ALL)
SELECT a.*, coalesce(b.trips, 0) AS return_trips FROM flows a LEFT JOIN flows b
ON a.PULocationID = b.DOLocationID AND a.DOLocationID = b.PULocationID AND a.year_month = b.year_month
"""
