"""Reference SQL (DuckDB dialect) stating what the file-writing jobs return."""

from fareline.plans.report_sql import MONTHLY_REPORT_SQL, WEEKLY_REPORT_SQL
from fareline.plans.trip_sql import CLEAN_TRIPS_SQL

ENRICHED_TRIPS_SQL = f"""
SELECT *, strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month, strftime(tpep_dropoff_datetime, '%G-%V') AS year_week,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS year_month_day,
       CAST(CASE WHEN isodow(tpep_dropoff_datetime) >= 6 THEN 2 ELSE 1 END AS INTEGER) AS day_type,
       CASE WHEN RatecodeID = 1 THEN 'regular' WHEN RatecodeID = 2 THEN 'jfk' ELSE 'other' END AS rate_category
FROM ({CLEAN_TRIPS_SQL})
"""

ROWS_PER_PICKUP_MONTH_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS rows
FROM taxi_trips GROUP BY ALL
"""

ROWS_OF_WINDOW_MONTHS_SQL = """
SELECT * FROM taxi_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN ('2023-03', '2023-04', '2023-05')
"""

WORKBOOK_ROWS_SQL = f"""
SELECT CASE rate_category WHEN 'jfk' THEN 'JFK' WHEN 'regular' THEN 'Regular' ELSE 'Others' END AS sheet,
       CAST(1 + row_number() OVER (PARTITION BY rate_category ORDER BY year_month, day_type) AS INTEGER) AS row_number,
       year_month, day_type, services, distances, passengers
FROM ({MONTHLY_REPORT_SQL})
"""

REPORT_RUN_OUTPUTS_SQL = f"""
WITH m AS ({MONTHLY_REPORT_SQL})
SELECT 'weekly_csv' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({WEEKLY_REPORT_SQL})
UNION ALL SELECT 'sheet_JFK', CAST(count(*) FILTER (WHERE rate_category = 'jfk') AS BIGINT) FROM m
UNION ALL SELECT 'sheet_Regular', CAST(count(*) FILTER (WHERE rate_category = 'regular') AS BIGINT) FROM m
UNION ALL SELECT 'sheet_Others', CAST(count(*) FILTER (WHERE rate_category = 'other') AS BIGINT) FROM m
"""

_CSV_COLUMNS = [
    "year_week", "min_trip_time", "max_trip_time", "mean_trip_time", "min_trip_distance", "max_trip_distance",
    "mean_trip_distance", "min_trip_amount", "max_trip_amount", "mean_trip_amount", "total_services",
    "percentage_variation",
]

WEEKLY_CSV_LINES_SQL = f"""
SELECT CAST(1 AS INTEGER) AS line_number, '{"|".join(_CSV_COLUMNS)}' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY year_week) AS INTEGER),
       {" || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in _CSV_COLUMNS)}
FROM ({WEEKLY_REPORT_SQL})
"""
