"""Jobs over trips under way and over the feed of arriving trip files: fleet peaks, late and reversed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.trips import (
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    exact_sum_partials,
    exact_total,
    iso_week_key,
    merge_exact_sum_partials,
)
from fareline.operators import cleaning, reports
from fareline.operators.cleaning import TripWindow
from fareline.plans.trip_jobs import CURRENT_END, CURRENT_START, FULL_END, FULL_START, load_clean
from fareline.sources.tables import project_trips, read_table, report_column_exprs

ARRIVALS_TABLE = "trip_arrivals"
PUBLICATIONS_TABLE = "week_publications"


def arrived_trips(spark: SparkSession, tables_dir: str, window: TripWindow) -> DataFrame:
    """Clean trips of the feed with ``arrived_at``, the time at which the first of their copies came in."""
    arrivals = read_table(spark, tables_dir, ARRIVALS_TABLE).select(*report_column_exprs(), "arrived_at")
    trips = arrivals.groupBy(*TRIP_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))
    passing = trips.where(cleaning.all_rules(cleaning.rule_predicates(window)))
    return cleaning.with_clean_columns(passing, "arrived_at")


def report_as_published(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                        end: str = CURRENT_END) -> DataFrame:
    """The weekly figures as they stood at each publication, from the trips that had arrived by then.

    Explains why published numbers differ from today's. Trips are reduced to mergeable partials per
    week and arrival time. Each publication then asks its own week and every earlier one for
    their state at that moment, which running totals over both answer in one pass; the latest
    earlier week that had trips by then is the one its change refers to. A publication of a week
    without trips by then has a count of 0 and no measures.
    """
    window = TripWindow.of(start, end)
    by_arrival = arrived_trips(spark, tables_dir, window).groupBy(
        iso_week_key().alias("week"), F.col("arrived_at").alias("at")
    ).agg(*reports.measure_partials())
    partials = by_arrival.columns[2:]

    days = F.sequence(window.start_lit().cast("date"), window.end_lit().cast("date"), F.expr("INTERVAL 1 DAY"))
    weeks = F.array_distinct(F.transform(days, lambda day: iso_week_key(day)))
    publication = F.struct("publication_id", "year_week", "published_at").alias("publication")
    earlier = F.filter(weeks, lambda week: week < F.col("year_week"))
    questions = (
        read_table(spark, tables_dir, PUBLICATIONS_TABLE)
        .where("published_at IS NOT NULL")
        .select(F.explode(F.array_append(earlier, F.col("year_week"))).alias("week"),
                F.col("published_at").alias("at"), publication)
    )
    # What arrives at the very moment of a publication is part of it.
    so_far = Window.partitionBy("week").orderBy("at", F.col("publication").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merge = lambda name: {"min": F.min, "max": F.max}.get(name[:3], F.sum)(name).over(so_far)
    states = by_arrival.unionByName(questions, allowMissingColumns=True).withColumns({c: merge(c) for c in partials})
    answers = states.where("publication IS NOT NULL").select(
        "publication.*", "week", *reports.measures_from_partials(), "total_services"
    )
    own = F.col("week") == F.col("year_week")
    measures = answers.columns[4:-1]
    before = F.when(~own & (F.col("total_services") > 0), F.col("week"))
    total, previous = F.col("total_services"), F.col("previous")
    change = F.try_divide((total - previous).cast("double"), previous.cast("double")) * 100.0
    return (
        answers.groupBy("publication_id", "year_week", "published_at")
        .agg(
            *[F.max(F.when(own, F.col(c))).alias(c) for c in measures],
            F.max_by("total_services", before).alias("previous"),
            F.coalesce(F.max(F.when(own, total)), F.lit(0)).alias("total_services"),
        )
        .select("publication_id", "year_week", "published_at", *measures, "total_services",
                F.when(total > 0, change).alias("percentage_variation"))
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                         end: str = CURRENT_END) -> DataFrame:
    """Per published week: its clean trips, and how many of them and how much revenue came in afterwards.

    A trip arrived with the first of its copies. Trips are reduced to one row per week and
    arrival time before they meet the publications, so only small tables are joined.
    """
    window = TripWindow.of(start, end)
    by_arrival = arrived_trips(spark, tables_dir, window).groupBy(iso_week_key().alias("year_week"), "arrived_at").agg(
        F.count(F.lit(1)).alias("n"), *exact_sum_partials("total_amount", "amount")
    )
    published = (
        read_table(spark, tables_dir, PUBLICATIONS_TABLE)
        .where("published_at IS NOT NULL")
        .groupBy("year_week")
        .agg(F.min("published_at").alias("first_published_at"))
    )
    joined = published.join(by_arrival, "year_week", "left")
    late = F.col("arrived_at") > F.col("first_published_at")
    amounts = [c for c in by_arrival.columns if c.startswith("amount_")]
    return (
        joined.withColumns({c: F.when(late, F.col(c)) for c in amounts})
        .groupBy("year_week", "first_published_at")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_trips"),
            *merge_exact_sum_partials("amount"),
        )
        .withColumn("late_amount", F.coalesce(exact_total("amount"), F.lit(0.0)))
        .drop(*amounts)
    )


def reversed_trip_report(spark: SparkSession, tables_dir: str, start: str = CURRENT_START,
                         end: str = CURRENT_END) -> DataFrame:
    """Per week: clean trips and revenue, and how much of both a reversal row cancelled.

    A trip and its reversal differ in the sign of the total only, so both fall into one
    group of the same shuffle that removes repeats; no join is needed.
    """
    window = TripWindow.of(start, end)
    raw = project_trips(read_table(spark, tables_dir, ARRIVALS_TABLE))
    total = F.col("total_amount")
    trips = (
        raw.groupBy(*TRIP_COLUMNS[:-1], F.abs(total).alias("total_amount"))
        .agg(F.max(total).alias("highest"), F.min(total).alias("lowest"))
        .where("highest > 0")
    )
    weeks = (
        trips.where(cleaning.all_rules(cleaning.rule_predicates(window)))
        .withColumn("cancelled", F.when(F.col("lowest") < 0, total))
        .groupBy(iso_week_key().alias("year_week"))
        .agg(
            F.count(F.lit(1)).alias("total_services"),
            F.count("cancelled").alias("reversed_services"),
            *exact_sum_partials("total_amount", "all"),
            *exact_sum_partials("cancelled", "cancelled"),
        )
    )
    return weeks.select(
        "year_week",
        "total_services",
        "reversed_services",
        exact_total("all").alias("amounts"),
        F.coalesce(exact_total("cancelled"), F.lit(0.0)).alias("reversed_amounts"),
    )


def daily_peak_trips(spark: SparkSession, tables_dir: str, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """Per day, the most trips under way at one moment and when that number was first reached.

    Every trip adds one at its pick-up and takes one off at its drop-off. Changes are summed
    per moment first, so a day is at most as many rows as it has seconds; the trips carried
    over from earlier days come from a running sum over one row per day.
    """
    clean = load_clean(spark, tables_dir, start, end)
    ends = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")),
    )
    changes = clean.select(F.explode(ends).alias("e")).select("e.*")
    moments = cleaning.in_even_parts(changes, "at").groupBy("at").agg(F.sum("change").alias("change"))
    by_day = moments.withColumn("day", F.to_date("at"))
    # One row at midnight of every day, so that days on which nothing starts or ends count too.
    span = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"), "day"
    )
    dealt = cleaning.in_even_parts(by_day.unionByName(midnights), "day")
    all_moments = dealt.groupBy("day", "at").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        all_moments.groupBy("day")
        .agg(F.sum("change").alias("change"))
        .select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    )
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    counted = all_moments.withColumn("so_far", so_far).join(carried, "day").withColumn("n", F.expr("carried + so_far"))
    # The largest number first, then the earliest moment.
    best = counted.groupBy("day").agg(F.max("n").alias("peak_trips"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("first_at"))
    return best.where("peak_trips > 0").select("day", "peak_trips", "first_at")
