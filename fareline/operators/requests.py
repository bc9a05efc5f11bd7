"""Report requests: parsing their windows and week styles, and the calendars they span.

Requests arrive as free text typed by people and schedulers: padded dates,
slashes, reversed windows, unknown styles. Each is parsed with built-in
expressions and checked; an invalid request carries the first reason it fails
instead of stopping the batch it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import iso_week_key

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
VALID_STYLES = ("iso", "legacy")
DEFAULT_STYLE = "iso"


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def parse_date_bound(c: str) -> Column:
    """'YYYY-MM-DD' (after trimming) as midnight TIMESTAMP_NTZ; NULL if malformed or not a real day."""
    s = _trimmed(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date").cast("timestamp_ntz"))


def parse_end_bound(c: str) -> Column:
    """'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' as TIMESTAMP_NTZ; NULL otherwise."""
    s = _trimmed(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date").cast("timestamp_ntz")).when(
        s.rlike(DATETIME_PATTERN), s.try_cast("timestamp_ntz")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, start_ts, end_ts, style, valid, reason for every request."""
    parsed = requests.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        parse_date_bound("start_date").alias("start_ts"),
        parse_end_bound("end_date").alias("end_ts"),
        F.coalesce(F.lower(_trimmed("week_style")), F.lit(DEFAULT_STYLE)).alias("style"),
    )
    reason = (
        F.when(F.col("start_ts").isNull(), F.lit("bad_start"))
        .when(F.col("end_ts").isNull(), F.lit("bad_end"))
        .when(F.col("start_ts") > F.col("end_ts"), F.lit("reversed"))
        .when(~F.col("style").isin(*VALID_STYLES), F.lit("bad_style"))
    )
    return parsed.withColumn("reason", reason).select(
        "request_id", "start_ts", "end_ts", "style", F.col("reason").isNull().alias("valid"), "reason"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).where(F.col("valid"))


def months_of_requests(requests: DataFrame) -> DataFrame:
    """Every calendar month each valid request's window overlaps, as (request_id, 'YYYY-MM')."""
    months = F.sequence(
        F.trunc(F.to_date("start_ts"), "month"), F.trunc(F.to_date("end_ts"), "month"), F.expr("INTERVAL 1 MONTH")
    )
    return (
        valid_requests(requests)
        .select("request_id", F.explode(months).alias("month"))
        .select("request_id", F.date_format("month", "yyyy-MM").alias("year_month"))
    )


def sundays_of_requests(requests: DataFrame) -> DataFrame:
    """Sundays d of each valid window with start <= d 00:00 <= end, with the ISO week they close."""
    first = F.next_day(F.date_sub(F.to_date("start_ts"), 1), "Sun")
    last = F.to_date("end_ts")
    sundays = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>")
    )
    return (
        valid_requests(requests)
        .select("request_id", F.explode(sundays).alias("sunday"))
        .withColumn("week_key", iso_week_key(F.col("sunday").cast("timestamp_ntz")))
    )
