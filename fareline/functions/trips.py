"""Column builders for trip records.

Every builder returns a ``Column`` made only of built-in Spark expressions, so
the whole cleaning and reporting path stays inside whole-stage codegen. The
timestamps are zone-less wall-clock values (``TIMESTAMP_NTZ``); nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The six columns the reports are built from, in report order.
TRIP_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "total_amount",
)
NUMERIC_TRIP_COLUMNS = ("passenger_count", "trip_distance", "RatecodeID", "total_amount")

# Rate codes with a category of their own; every other code, NULL included, is 'other'.
REGULAR_RATE_CODE = 1
JFK_RATE_CODE = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    """Casts a number to DOUBLE and reads NaN as missing (Spark treats ``NaN > 0`` as true)."""
    d = _col(c).cast("double")
    return F.when(~F.isnan(d), d)


def trip_seconds(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Drop-off minus pick-up in wall-clock seconds, as DOUBLE with microsecond fractions.

    Subtracting two ``TIMESTAMP_NTZ`` values gives a day-time interval with no zone
    shift, so a trip across a daylight-saving change measures its clock difference.
    ``timestampdiff`` would go through the session zone instead.
    """
    interval = (_col(dropoff) - _col(pickup)).cast("interval second")
    return interval.cast("decimal(18,6)").cast("double")


def speed_mph(distance: str | Column = "trip_distance", seconds: str | Column = "trip_time_in_seconds") -> Column:
    """Average speed in miles per hour; NULL (never an error) when the duration is 0 or missing."""
    return F.try_divide(_col(distance), _col(seconds) / F.lit(3600.0))


def year_month(ts: str | Column = DROPOFF) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_month_day(ts: str | Column = DROPOFF) -> Column:
    """'YYYY-MM-DD' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def iso_week_key(ts: str | Column = DROPOFF) -> Column:
    """ISO week-numbering year, '-', two-digit ISO week (2024-12-30 gives '2025-01')."""
    t = _col(ts)
    return F.when(
        t.isNotNull(),
        F.format_string("%04d-%02d", F.extract(F.lit("YEAROFWEEK"), t), F.weekofyear(t)),
    )


def legacy_week_key(ts: str | Column = DROPOFF) -> Column:
    """Calendar year, '-', ISO week padded to three digits (2024-12-30 gives '2024-001').

    This is the key of the first version of the weekly report; it merges the days
    around New Year that belong to a neighbouring ISO week.
    """
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%03d", F.year(t), F.weekofyear(t)))


# Grouping on integer calendar ids is much cheaper per trip than on formatted text;
# the ids sort like their labels, and labels are written once per group after aggregation.


def iso_week_id(ts: str | Column = DROPOFF) -> Column:
    """ISO week-year * 100 + ISO week (2024-12-30 gives 202501)."""
    t = _col(ts)
    return F.extract(F.lit("YEAROFWEEK"), t) * 100 + F.weekofyear(t)


def legacy_week_id(ts: str | Column = DROPOFF) -> Column:
    """Calendar year * 1000 + ISO week (2024-12-30 gives 2024001)."""
    t = _col(ts)
    return F.year(t) * 1000 + F.weekofyear(t)


def iso_week_label(week_id: str | Column) -> Column:
    w = _col(week_id)
    return F.format_string("%04d-%02d", F.floor(w / 100).cast("int"), w % 100)


def legacy_week_label(week_id: str | Column) -> Column:
    w = _col(week_id)
    return F.format_string("%04d-%03d", F.floor(w / 1000).cast("int"), w % 1000)


def month_id(ts: str | Column = DROPOFF) -> Column:
    """Year * 100 + month."""
    t = _col(ts)
    return F.year(t) * 100 + F.month(t)


def month_label(month_id_col: str | Column) -> Column:
    m = _col(month_id_col)
    return F.format_string("%04d-%02d", F.floor(m / 100).cast("int"), m % 100)


def day_type(ts: str | Column = DROPOFF) -> Column:
    """2 for a Saturday or Sunday, 1 for any other day; public holidays are ordinary days."""
    t = _col(ts)
    # weekday(): Monday = 0 ... Sunday = 6
    return F.when(t.isNotNull(), F.when(F.weekday(t) >= 5, F.lit(2)).otherwise(F.lit(1)))


def rate_code(c: str | Column = "RatecodeID") -> Column:
    """Rate code truncated toward zero to INT; NULL stays NULL and never raises."""
    return _col(c).try_cast("int")


def rate_category(code: str | Column = "RatecodeID") -> Column:
    """'regular' for rate code 1, 'jfk' for 2, 'other' for every other value including NULL."""
    rc = rate_code(code)
    return (
        F.when(rc == REGULAR_RATE_CODE, F.lit("regular"))
        .when(rc == JFK_RATE_CODE, F.lit("jfk"))
        .otherwise(F.lit("other"))
    )


def round_half_even_2(c: str | Column) -> Column:
    """Rounds to two decimals the way the published reports do.

    The value is scaled by 100 in DOUBLE arithmetic, rounded to the nearest integer
    with ties to even, and scaled back; adding 0.0 turns -0.0 into 0.0. Spark's
    ``round`` (half up) and ``bround`` (on the decimal value) both differ on ties.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)



# Sums are exact: each value is split into whole units, micro-units and what lies below a
# millionth (all BIGINT), which Spark sums as plain longs -- as fast as a double sum, unlike
# a wide decimal sum, which goes through BigDecimal for every row. A report therefore does
# not change with the partitioning or task order, and ties in the two-decimal rounding
# always break the same way. The third part is 0 for values of up to six decimals (cents,
# microsecond durations) and keeps six more digits of others.
MICROS = 1_000_000
PARTS = ("whole", "micros", "picos")


def _sum_parts(c: str | Column) -> tuple[Column, Column, Column]:
    value = _col(c)
    micros = F.rint(value * F.lit(float(MICROS)))
    near = micros / F.lit(float(MICROS))
    whole = F.floor(near)
    below = F.when(value == near, F.lit(0)).otherwise(F.rint((value - near) * F.lit(1e12)).cast("long"))
    return whole, (micros - whole * F.lit(float(MICROS))).cast("long"), below


def exact_sum_partials(c: str | Column, name: str) -> list[Column]:
    """Mergeable partial sums of a column: ``<name>_whole``, ``<name>_micros`` and ``<name>_picos``."""
    return [F.sum(part).alias(f"{name}_{kind}") for kind, part in zip(PARTS, _sum_parts(c))]


def merge_exact_sum_partials(name: str) -> list[Column]:
    """Sums partials made by ``exact_sum_partials`` again (for a coarser grouping)."""
    return [F.sum(f"{name}_{kind}").alias(f"{name}_{kind}") for kind in PARTS]


def _total(whole: Column, micros: Column, picos: Column) -> Column:
    exact = whole.cast("decimal(38,0)") * F.lit(MICROS) + micros.cast("decimal(38,0)")
    return (exact / F.lit(MICROS)).cast("double") + picos / F.lit(1e12)


def exact_total(name: str) -> Column:
    """The DOUBLE nearest to the exact sum held in the partials of ``name``."""
    return _total(*[F.col(f"{name}_{kind}") for kind in PARTS])


def exact_sum(c: str | Column) -> Column:
    """Sum of a DOUBLE column accumulated exactly, returned as DOUBLE."""
    return _total(*map(F.sum, _sum_parts(c)))


def exact_mean(c: str | Column) -> Column:
    """Arithmetic mean from the exact sum and the count of non-null values."""
    return exact_sum(c) / F.count(_col(c))
