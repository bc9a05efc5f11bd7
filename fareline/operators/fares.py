"""Charges that do not fit a trip's distance and duration, by a least-squares fit per rate category.

The fit needs only sums of products, which merge across tasks and are exact, so it does not change with
the partitioning. Ten sums per category reach the driver, where the equations are solved in
fractions, without rounding.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.trips import MICROS, PARTS, exact_sum_partials

TERMS = ("one", "trip_distance", "trip_time_in_seconds", "total_amount")
PRODUCTS = list(combinations_with_replacement(range(len(TERMS)), 2))


def solved(matrix: list[list[Fraction]], target: list[Fraction]) -> list[Fraction]:
    """A solution of consistent equations; where several exist, terms that add nothing get 0."""
    n = len(matrix)
    rows = [row + [value] for row, value in zip(matrix, target)]
    pivots: list[int] = []
    for column in range(n):
        top = len(pivots)
        pivot = next((r for r in range(top, n) if rows[r][column]), None)
        if pivot is None:
            continue
        rows[top], rows[pivot] = rows[pivot], rows[top]
        rows[top] = [x / rows[top][column] for x in rows[top]]
        for r in range(n):
            if r != top and rows[r][column]:
                rows[r] = [x - rows[r][column] * y for x, y in zip(rows[r], rows[top])]
        pivots.append(column)
    solution = [Fraction(0)] * n
    for row, column in zip(rows, pivots):
        solution[column] = row[-1]
    return solution


def fitted(sums: dict[tuple[int, int], Fraction]) -> tuple[list[Fraction], float]:
    """Coefficients of (1, distance, duration) for the amount, and the root of the mean squared difference."""
    product = lambda i, j: sums[min(i, j), max(i, j)]
    matrix = [[product(i, j) for j in range(3)] for i in range(3)]
    target = [product(i, 3) for i in range(3)]
    coefficients = solved(matrix, target)
    squares = product(3, 3) - sum(c * t for c, t in zip(coefficients, target))
    return coefficients, float(max(squares, Fraction(0)) / product(0, 0)) ** 0.5


def fare_outliers(clean: DataFrame, spreads: float = 4.0, least: float = 0.01) -> DataFrame:
    """Clean trips (with ``rate_category``) whose total is off its category's fit by more than ``spreads`` spreads.

    Adds ``expected_amount``. ``clean`` is read twice, so hand in one whose lineage is cut.
    """
    terms = [F.lit(1.0), *[F.col(term) for term in TERMS[1:]]]
    partials = [p for i, j in PRODUCTS for p in exact_sum_partials(terms[i] * terms[j], f"sum_{i}_{j}")]
    expected, limit = F.lit(None).cast("double"), F.lit(None).cast("double")
    # One row per category.
    for row in clean.groupBy("rate_category").agg(*partials).collect():
        parts = {p: [row[f"sum_{p[0]}_{p[1]}_{kind}"] for kind in PARTS] for p in PRODUCTS}
        sums = {p: whole + Fraction(micros, MICROS) + Fraction(picos, MICROS**2) for p, (whole, micros, picos) in parts.items()}
        (a, b, c), spread = fitted(sums)
        mine = F.col("rate_category") == row["rate_category"]
        fit = float(a) + float(b) * F.col("trip_distance") + float(c) * F.col("trip_time_in_seconds")
        expected, limit = F.when(mine, fit).otherwise(expected), F.when(mine, spreads * spread).otherwise(limit)
    off = F.abs(F.col("total_amount") - F.col("expected_amount"))
    return clean.withColumn("expected_amount", expected).where((off > limit) & (off >= least))
