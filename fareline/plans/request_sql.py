"""Reference SQL (DuckDB dialect) stating what the request jobs return."""

from fareline.plans.report_sql import _STATS, _r2
from fareline.plans.trip_sql import UNION_OF_LAYOUTS_SQL, _RULES, _SECS

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

PARSED_REQUESTS_SQL = f"""
WITH t AS (
  SELECT request_id,
         {_TRIM.format(c='start_date')} AS s, {_TRIM.format(c='end_date')} AS e,
         coalesce(lower({_TRIM.format(c='week_style')}), 'iso') AS style
  FROM report_requests
), p AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(TRY_CAST(s AS DATE) AS TIMESTAMP) END AS start_ts,
         CASE WHEN regexp_full_match(e, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(TRY_CAST(e AS DATE) AS TIMESTAMP)
              WHEN regexp_full_match(e, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST(e AS TIMESTAMP) END AS end_ts,
         style
  FROM t
), r AS (
  SELECT *, CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end'
                 WHEN start_ts > end_ts THEN 'reversed' WHEN style NOT IN ('iso', 'legacy') THEN 'bad_style' END AS reason
  FROM p
)
SELECT CAST(request_id AS BIGINT) AS request_id, start_ts, end_ts, style, reason IS NULL AS valid, reason FROM r
"""

REQUEST_MONTHS_SQL = f"""
SELECT request_id, strftime(m, '%Y-%m') AS year_month
FROM ({PARSED_REQUESTS_SQL}) q,
     unnest(generate_series(date_trunc('month', start_ts), date_trunc('month', end_ts), INTERVAL 1 MONTH)) AS g(m)
WHERE valid
"""

REQUEST_SUNDAYS_SQL = f"""
SELECT request_id, CAST(d AS DATE) AS sunday, strftime(d, '%G-%V') AS week_key
FROM ({PARSED_REQUESTS_SQL}) q,
     unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY)) AS g(d)
WHERE valid AND isodow(d) = 7 AND d >= start_ts AND d <= end_ts
"""

_CLEAN_ANY_WINDOW = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID, total_amount, {_SECS} AS trip_time_in_seconds
FROM (SELECT DISTINCT * FROM ({UNION_OF_LAYOUTS_SQL}))
WHERE {" AND ".join(f"coalesce(({p}), false)" for n, p in _RULES.items() if n != "F2")}
"""

_STAT_COLUMNS = [
    "min_trip_time", "max_trip_time", "mean_trip_time",
    "min_trip_distance", "max_trip_distance", "mean_trip_distance",
    "min_trip_amount", "max_trip_amount", "mean_trip_amount",
]

REQUEST_WEEKLY_REPORTS_SQL = f"""
WITH q AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE valid),
j AS (
  SELECT q.request_id,
         CASE WHEN q.style = 'legacy'
              THEN printf('%04d-%03d', year(tpep_dropoff_datetime), week(tpep_dropoff_datetime))
              ELSE strftime(tpep_dropoff_datetime, '%G-%V') END AS year_week,
         c.*
  FROM ({_CLEAN_ANY_WINDOW}) c JOIN q
    ON c.tpep_pickup_datetime >= q.start_ts AND c.tpep_dropoff_datetime <= q.end_ts
),
s AS (SELECT request_id, year_week, {_STATS} FROM j GROUP BY ALL),
v AS (SELECT *, (total_services - lag(total_services) OVER w) / lag(total_services) OVER w * 100 AS pv
      FROM s WINDOW w AS (PARTITION BY request_id ORDER BY year_week))
SELECT request_id, year_week, {", ".join(f"{_r2(c)} AS {c}" for c in _STAT_COLUMNS)}, total_services,
       {_r2('pv')} AS percentage_variation
FROM v
"""

WINDOW_TRIP_COUNTS_SQL = f"""
WITH requests AS (SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE valid), trips AS ({UNION_OF_LAYOUTS_SQL})
SELECT request_id, count(tpep_pickup_datetime) AS raw_rows,
       count(DISTINCT (tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, total_amount))
         FILTER (tpep_pickup_datetime IS NOT NULL) AS distinct_trips
FROM requests LEFT JOIN trips
ON tpep_pickup_datetime >= date_trunc('day', start_ts) AND tpep_dropoff_datetime < date_trunc('day', end_ts) GROUP BY 1
"""
