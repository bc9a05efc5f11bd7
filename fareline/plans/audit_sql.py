"""Reference SQL (DuckDB dialect) stating what the audit and profile jobs return."""

from fareline.plans.report_sql import (
    LEGACY_WEEKLY_REPORT_SQL,
    MONTHLY_REPORT_SQL,
    WEEKLY_REPORT_SQL,
)
from fareline.plans.trip_sql import CLEAN_TRIPS_SQL, PROJECTED_TRIPS_SQL, _RULES


def _broken_sums(start: str, end: str) -> str:
    return ", ".join(
        f"sum(CASE WHEN NOT coalesce(({p.format(start=start, end=end)}), false) THEN copies ELSE 0 END) AS {n}"
        for n, p in _RULES.items()
    )


def _unpivot(source: str, names: list[str], label: str, value: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS {label}, CAST(coalesce({n}, 0) AS BIGINT) AS {value}{extra} FROM {source}" for n in names
    )


RAW_RULE_VIOLATIONS_SQL = f"""
WITH g AS (SELECT *, count(*) AS copies FROM ({PROJECTED_TRIPS_SQL}) GROUP BY ALL),
t AS (SELECT sum(copies) AS total, sum(copies - 1) AS repeat, {_broken_sums('2023-01-01', '2024-12-31')} FROM g),
u AS ({_unpivot('t', ['repeat', *_RULES], 'rule', 'violations', ', total')})
SELECT rule, violations, violations / total AS share FROM u
"""

CLEAN_TRIP_CHECKS_SQL = f"""
WITH c AS (
  SELECT *, strftime(tpep_dropoff_datetime, '%G-%V') AS year_week,
         CASE WHEN isodow(tpep_dropoff_datetime) >= 6 THEN 2 ELSE 1 END AS day_type
  FROM ({CLEAN_TRIPS_SQL})
), g AS (SELECT *, count(*) AS copies FROM c GROUP BY ALL),
t AS (
  SELECT sum(copies) AS total, sum(copies - 1) AS repeat, {_broken_sums('2022-09-01', '2024-12-31')},
         sum(CASE WHEN NOT coalesce(regexp_full_match(year_week, '\\d{{4}}-\\d{{2}}'), false) THEN copies ELSE 0 END) AS week_key,
         sum(CASE WHEN NOT coalesce(day_type IN (1, 2), false) THEN copies ELSE 0 END) AS day_type
  FROM g
)
SELECT "check", violations, CAST(coalesce(total, 0) AS BIGINT) AS rows
FROM ({_unpivot('t', ['repeat', *_RULES, 'week_key', 'day_type'], '"check"', 'violations', ', total')})
"""

WEEKLY_REPORT_CHECKS_SQL = f"""
WITH r AS ({WEEKLY_REPORT_SQL}),
t AS (
  SELECT 0 AS columns,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(year_week, '\\d{{4}}-\\d{{2}}'), false)) AS week_key,
    count(*) FILTER (WHERE NOT coalesce(min_trip_time <= mean_trip_time AND mean_trip_time <= max_trip_time, false)) AS trip_time_order,
    count(*) FILTER (WHERE NOT coalesce(min_trip_distance <= mean_trip_distance AND mean_trip_distance <= max_trip_distance, false)) AS distance_order,
    count(*) FILTER (WHERE NOT coalesce(min_trip_amount <= mean_trip_amount AND mean_trip_amount <= max_trip_amount, false)) AS amount_order,
    count(*) FILTER (WHERE NOT coalesce(total_services > 0, false)) AS services
  FROM r
)
{_unpivot('t', ['columns', 'week_key', 'trip_time_order', 'distance_order', 'amount_order', 'services'], '"check"', 'violations')}
"""

MONTHLY_REPORT_CHECKS_SQL = f"""
WITH r AS ({MONTHLY_REPORT_SQL}),
t AS (
  SELECT
    count(*) FILTER (WHERE NOT coalesce(day_type IN (1, 2), false)) AS day_type,
    count(*) FILTER (WHERE NOT coalesce(services > 0, false)) AS services,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(year_month, '\\d{{4}}-\\d{{2}}'), false)) AS month_key,
    count(*) FILTER (WHERE NOT coalesce(rate_category IN ('jfk', 'regular', 'other'), false)) AS category,
    3 - count(DISTINCT rate_category) FILTER (WHERE rate_category IN ('jfk', 'regular', 'other')) AS empty_sheets
  FROM r
)
{_unpivot('t', ['day_type', 'services', 'month_key', 'category', 'empty_sheets'], '"check"', 'violations')}
"""

RECONCILIATION_SQL = f"""
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({CLEAN_TRIPS_SQL})),
w AS (SELECT CAST(coalesce(sum(total_services), 0) AS BIGINT) AS n FROM ({WEEKLY_REPORT_SQL})),
l AS (SELECT CAST(coalesce(sum(total_services), 0) AS BIGINT) AS n FROM ({LEGACY_WEEKLY_REPORT_SQL})),
m AS (SELECT CAST(coalesce(sum(services), 0) AS BIGINT) AS n FROM ({MONTHLY_REPORT_SQL}))
SELECT c.n AS clean_rows, w.n AS weekly_total, l.n AS legacy_total, m.n AS monthly_total,
       c.n = w.n AND c.n = l.n AND c.n = m.n AS consistent
FROM c, w, l, m
"""

DUPLICATE_PROFILE_SQL = """
WITH a AS (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL),
b AS (SELECT *, count(*) AS copies FROM taxi_trips_legacy GROUP BY ALL)
SELECT 'taxi_trips' AS source_table, CAST(copies AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS groups,
       CAST(copies * count(*) AS BIGINT) AS rows FROM a GROUP BY copies
UNION ALL
SELECT 'taxi_trips_legacy', CAST(copies AS BIGINT), CAST(count(*) AS BIGINT), CAST(copies * count(*) AS BIGINT)
FROM b GROUP BY copies
"""

RESEND_CONFLICTS_SQL = """
WITH k AS (
  SELECT t.*,
         tpep_pickup_datetime AS k1, tpep_dropoff_datetime AS k2,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS k3,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS k4,
         CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS k5,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS k6
  FROM taxi_trips t
), v AS (SELECT *, count(*) AS n FROM k GROUP BY ALL)
SELECT k1 AS tpep_pickup_datetime, k2 AS tpep_dropoff_datetime, k3 AS passenger_count, k4 AS trip_distance,
       k5 AS RatecodeID, k6 AS total_amount, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY k1, k2, k3, k4, k5, k6 HAVING count(*) >= 2
"""

RATE_CODE_PROFILE_SQL = f"""
WITH c AS (SELECT RatecodeID, CAST(count(*) AS BIGINT) AS trips FROM ({PROJECTED_TRIPS_SQL}) GROUP BY ALL)
SELECT c.RatecodeID, c.trips, r.RatecodeID IS NOT NULL AS known, lower(trim(r.rate_name)) AS rate_name,
       CASE WHEN CAST(trunc(c.RatecodeID) AS INTEGER) = 1 THEN 'regular'
            WHEN CAST(trunc(c.RatecodeID) AS INTEGER) = 2 THEN 'jfk' ELSE 'other' END AS category
FROM c LEFT JOIN rate_codes r ON c.RatecodeID = CAST(r.RatecodeID AS DOUBLE)
"""

OUT_OF_SPAN_SQL = """
SELECT 'taxi_trips' AS source_table, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS rows
FROM taxi_trips
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2023-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01'
GROUP BY ALL
UNION ALL
SELECT 'taxi_trips_legacy', strftime(tpep_pickup_datetime, '%Y-%m'), CAST(count(*) AS BIGINT)
FROM taxi_trips_legacy
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2022-09-01' OR tpep_pickup_datetime >= TIMESTAMP '2023-01-01'
GROUP BY ALL
"""
