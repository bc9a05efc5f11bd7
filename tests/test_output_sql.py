"""File-writing jobs checked against reference SQL over the same tables."""

from __future__ import annotations

import uuid

import pytest

from fareline import storage
from fareline.plans import output_jobs, output_sql
from tests.conftest import assert_same_rows, spark_rows


def _dir(spark, name):
    return storage.output_dir(spark, "tests", f"{name}-{uuid.uuid4().hex}")


CASES = [
    ("enriched", lambda s, d, o: output_jobs.add_calendar_columns(s, d, o), output_sql.ENRICHED_TRIPS_SQL),
    ("months", lambda s, d, o: output_jobs.write_monthly_trip_files(s, d, o), output_sql.ROWS_PER_PICKUP_MONTH_SQL),
    ("workbook", lambda s, d, o: output_jobs.monthly_workbook(s, d, o + "/m.xlsx"), output_sql.WORKBOOK_ROWS_SQL),
    ("run", lambda s, d, o: output_jobs.trip_report_job(s, d, out_dir=o), output_sql.REPORT_RUN_OUTPUTS_SQL),
    ("csv", lambda s, d, o: output_jobs.weekly_report_csv(s, d, o + "/w.csv"), output_sql.WEEKLY_CSV_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_written_output_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001, _dir(spark, name))), duck001.execute(sql).df())
