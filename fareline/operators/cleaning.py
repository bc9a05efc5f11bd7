"""Trip cleaning: remove repeated rows, then drop implausible trips.

The rules are declared once, as an ordered list of named predicates over the six
report columns, and every job that needs them (cleaning, quarantine, outcome
counts, audits, streaming) builds its plan from that list. A row *passes* a rule
only when the predicate is true; a comparison with NULL fails.

Removing repeats and filtering commute, because every rule is a deterministic
function of the six columns that define a repeat. Catalyst uses that: the window
bounds are pushed below the distinct and into the Parquet scan, so only rows of
the window reach the one large shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import (
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    rate_code,
    speed_mph,
    trip_seconds,
)

REPEAT_RULE = "A1"
RULE_NAMES = ("F1", "F2", "F3", "F4", "F5", "F6", "F7", "F8")
COPIES_PER_ENTRY = 10_000
OUTCOMES = ("raw", REPEAT_RULE, *RULE_NAMES, "clean")


@dataclass(frozen=True)
class Thresholds:
    """Plausibility limits of a trip; the defaults are those of the published reports."""

    min_seconds: float = 60.0
    max_mph: float = 100.0
    max_amount: float = 5000.0


@dataclass(frozen=True)
class TripWindow:
    """A report window: pick-up at or after ``start`` and drop-off at or before ``end``.

    Both bounds are wall-clock instants. A date-only end means midnight at the
    start of that day, so trips ending later on the end day are outside.
    """

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def of(cls, start: str | dt.date | dt.datetime, end: str | dt.date | dt.datetime) -> TripWindow:
        window = cls(parse_instant(start), parse_instant(end))
        if window.start > window.end:
            raise ValueError(f"window start {window.start} is after its end {window.end}")
        return window

    def start_lit(self) -> Column:
        return ntz_literal(self.start)

    def end_lit(self) -> Column:
        return ntz_literal(self.end)


def parse_instant(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Reads 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (``F.lit`` of a datetime would carry the session zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def rule_predicates(
    window: TripWindow | None = None,
    thresholds: Thresholds = Thresholds(),
    start: Column | None = None,
    end: Column | None = None,
) -> list[tuple[str, Column]]:
    """The cleaning rules in order, as (name, predicate that holds for a good row).

    The window comes either from ``window`` or from the ``start`` / ``end`` columns
    (used when each row carries its own window).
    """
    if window is not None:
        start, end = window.start_lit(), window.end_lit()
    secs = trip_seconds()
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    passengers, distance, amount = F.col("passenger_count"), F.col("trip_distance"), F.col("total_amount")
    rules = [
        ("F1", pickup.isNotNull() & dropoff.isNotNull() & passengers.isNotNull()),
        ("F2", (pickup >= start) & (dropoff <= end)) if start is not None else ("F2", F.lit(True)),
        ("F3", dropoff > pickup),
        ("F4", secs >= F.lit(thresholds.min_seconds)),
        ("F5", speed_mph(distance, secs) <= F.lit(thresholds.max_mph)),
        ("F6", distance > F.lit(0.0)),
        ("F7", (amount > F.lit(0.0)) & (amount <= F.lit(thresholds.max_amount))),
        ("F8", passengers > F.lit(0.0)),
    ]
    return rules


def holds(predicate: Column) -> Column:
    """True only when the predicate is true; NULL counts as broken."""
    return F.coalesce(predicate, F.lit(False))


def all_rules(rules: list[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, p in rules:
        cond = cond & p
    return cond


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, NULL for a row that passes all of them."""
    expr = None
    for name, p in rules:
        expr = F.when(~holds(p), F.lit(name)) if expr is None else expr.when(~holds(p), F.lit(name))
    return expr


def dedup_trips(trips: DataFrame) -> DataFrame:
    """Whole-row distinct of the six report columns; NULL equals NULL.

    Rows are dealt out first, see ``in_even_parts``. All copies of a row meet in one task, which keeps one of them.
    """
    return in_even_parts(trips.select(*TRIP_COLUMNS)).dropDuplicates()


def in_even_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows in as many partitions as the session has for shuffles, rows with equal ``keys`` together.

    Without keys only equal rows are. A task that groups rows keeps all its different ones in memory.
    Read straight from a file that can be a whole row group of many millions of rows, and partitions
    merged up to the advisory size need over ten times that size once they are grouped.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *(keys or rows.columns))


def filter_by_rule(trips: DataFrame, name: str, window: TripWindow | None = None,
                   thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Keeps the rows that pass one named rule; columns unchanged, repeats kept."""
    predicates = dict(rule_predicates(window, thresholds))
    return trips.where(predicates[name])


def with_clean_columns(trips: DataFrame, *keep: str) -> DataFrame:
    """The clean-trip shape: six columns, integer rate code, duration in seconds (plus ``keep``)."""
    return trips.select(
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        rate_code("RatecodeID").alias("RatecodeID"),
        "total_amount",
        trip_seconds().alias("trip_time_in_seconds"),
        *keep,
    )


def clean_trips(trips: DataFrame, window: TripWindow, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Distinct trips that pass every rule, in the clean-trip shape.

    The filter is written above the distinct; Catalyst pushes it below, so the
    shuffle only carries rows that survive the window and plausibility rules.
    """
    rules = rule_predicates(window, thresholds)
    return with_clean_columns(dedup_trips(trips).where(all_rules(rules)))


def classify_copies(trips: DataFrame, window: TripWindow, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every distinct six-column row with its number of copies and first failed rule.

    Columns: the six trip columns, ``copies`` (BIGINT) and ``rule`` (NULL when clean).
    """
    rules = rule_predicates(window, thresholds)
    return (
        trips.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("rule", first_failed_rule(rules))
    )


def outcome_counts(trips: DataFrame, window: TripWindow, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Raw row copies per cleaning outcome: 'raw', 'A1', 'F1'..'F8', 'clean'; all eleven rows.

    One aggregation over the distinct rows, then an unpivot of a single row, so the
    result always has every outcome even when its count is 0.
    """
    classified = classify_copies(trips, window, thresholds)
    sums = [F.sum("copies").alias("raw"), F.sum(F.col("copies") - 1).alias(REPEAT_RULE)]
    sums += [F.count_if(F.col("rule") == F.lit(r)).alias(r) for r in RULE_NAMES]
    sums.append(F.count_if(F.col("rule").isNull()).alias("clean"))
    totals = classified.agg(*sums)
    stack = ", ".join(f"'{o}', coalesce(cast(`{o}` as bigint), 0L)" for o in OUTCOMES)
    return totals.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, rows)")


def copies_by_disposition(trips: DataFrame, window: TripWindow, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every raw row copy with its fate, see ``expand_copies``. One pass: repeats collapse map-side."""
    return expand_copies(classify_copies(trips, window, thresholds))


def expand_copies(classified: DataFrame) -> DataFrame:
    """Every raw row copy with its fate: six columns, ``rule`` (NULL when kept) and ``output``.

    ``output`` is 'clean' for the one kept copy of each surviving trip and
    'rejected' for every dropped copy. Copies beyond the first of a six-column row
    are 'A1'; the first copy carries its first failed plausibility rule, if any.

    ``classified`` has one row per distinct trip with its number of copies.
    Each becomes one entry for its first copy and further entries of at most
    ``COPIES_PER_ENTRY`` repeats, and the entries are dealt out evenly before they are
    expanded, so a trip repeated in a third of all rows is written by many tasks.
    """
    first_rule = F.col("rule")
    n_entries = F.ceil((F.col("copies") - 1) / COPIES_PER_ENTRY).cast("int")
    left = lambda i: F.col("copies") - 1 - (i - 1) * COPIES_PER_ENTRY
    entries = F.transform(
        F.sequence(F.lit(0), n_entries),
        lambda i: F.struct(
            F.when(i == 0, F.lit(1)).otherwise(F.least(left(i), F.lit(COPIES_PER_ENTRY))).cast("int").alias("n"),
            F.when(i == 0, first_rule).otherwise(F.lit(REPEAT_RULE)).alias("rule"),
        ),
    )
    dealt = (
        classified.select(*TRIP_COLUMNS, F.explode(entries).alias("entry"))
        .hint("rebalance")
        .select(*TRIP_COLUMNS, "entry.rule", F.explode(F.sequence(F.lit(1), F.col("entry.n"))).alias("_copy"))
    )
    output = F.when(F.col("rule").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    return dealt.select(*TRIP_COLUMNS, "rule", output.alias("output"))


def rejected_copies(trips: DataFrame, window: TripWindow, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """One row per raw row copy that cleaning drops, with the first rule it fails."""
    return (
        copies_by_disposition(trips, window, thresholds)
        .where(F.col("output") == "rejected")
        .select(*TRIP_COLUMNS, "rule")
    )
