"""Report comparison on small made-up reports: header and count check, and the value diff."""

from __future__ import annotations

from fareline.operators.compare import compare_headers_and_counts, diff_weekly_reports

SCHEMA = "year_week STRING, mean_trip_time DOUBLE, total_services BIGINT, percentage_variation DOUBLE"


def test_headers_and_counts(spark):
    left = spark.createDataFrame([("2023-01", 1.0, 3, None), ("2023-02", 2.0, 4, 33.33)], SCHEMA)
    renamed = left.withColumnRenamed("mean_trip_time", "avg_trip_time")
    (same,) = compare_headers_and_counts(left, left.limit(1)).collect()
    assert same["same_header"] and not same["same_row_count"] and not same["equal"]
    (other,) = compare_headers_and_counts(left, renamed).collect()
    assert not other["same_header"] and other["same_row_count"] and not other["equal"]
    assert (other["left_rows"], other["right_rows"]) == (2, 2)


def test_diff_lists_changed_and_one_sided_weeks(spark):
    left = spark.createDataFrame(
        [("2023-01", 1.0, 3, None), ("2023-02", 2.0, 4, 33.33), ("2023-03", 5.0, 1, None)], SCHEMA
    )
    right = spark.createDataFrame(
        [("2023-01", 1.0, 3, None), ("2023-02", 2.5, 4, None), ("2023-04", 1.0, 1, None)], SCHEMA
    )
    rows = {r["year_week"]: r for r in diff_weekly_reports(left, right).collect()}
    assert set(rows) == {"2023-02", "2023-03", "2023-04"}  # identical 2023-01 (NULL equals NULL) is absent
    assert rows["2023-02"]["status"] == "changed" and rows["2023-02"]["changed_columns"] == 2
    assert rows["2023-03"]["status"] == "left_only" and rows["2023-03"]["right_services"] is None
    assert rows["2023-04"]["status"] == "right_only" and rows["2023-04"]["changed_columns"] == 0
