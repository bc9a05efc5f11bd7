"""Request jobs checked against their reference SQL, on the sf0.01 tables and the odd rows."""

from __future__ import annotations

import pytest

from fareline.plans import request_jobs, request_sql
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    (request_jobs.parse_bounds, request_sql.PARSED_REQUESTS_SQL),
    (request_jobs.month_range, request_sql.REQUEST_MONTHS_SQL),
    (request_jobs.week_calendar, request_sql.REQUEST_SUNDAYS_SQL),
    (request_jobs.window_reports_batch, request_sql.REQUEST_WEEKLY_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_request_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck001.execute(sql).df())


def test_parse_bounds_reasons(spark, sf001):
    rows = {r["request_id"]: r for r in request_jobs.parse_bounds(spark, sf001).collect()}
    assert rows[10000105]["reason"] == "bad_start"  # slashes in the start date
    assert rows[10000000]["reason"] == "bad_end"  # no end date
    assert rows[10000028]["reason"] == "reversed"
    assert rows[10000014]["reason"] == "bad_style"  # 'weekly' is no style
    assert rows[10000063]["valid"] and rows[10000063]["style"] == "iso"  # NULL style reads as iso


def test_same_window_gives_same_rows(spark, sf001):
    out = request_jobs.window_reports_batch(spark, sf001)
    a = sorted(tuple(r)[1:] for r in out.where("request_id = 10001001").collect())
    b = sorted(tuple(r)[1:] for r in out.where("request_id = 10001004").collect())
    assert a and a == b
