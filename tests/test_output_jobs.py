"""Jobs that write files: each output is read back and compared with the report it came from."""

from __future__ import annotations

import os
import re
import uuid
import xml.etree.ElementTree as ET
import zipfile

import pytest

from fareline import storage
from fareline.plans import output_jobs, report_sql, trip_jobs, trip_sql
from fareline.sources import monthly
from fareline.sources.report_files import read_weekly_report
from tests.conftest import assert_same_rows, spark_rows

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def fresh_dir(spark, name):
    return storage.output_dir(spark, "tests", f"{name}-{uuid.uuid4().hex}")


def read_workbook(path):
    """Small reader for the workbooks the jobs write: {sheet: [row values as text]}."""
    with zipfile.ZipFile(path) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        names = [s.get("name") for s in wb.find("m:sheets", NS)]
        out = {}
        for i, name in enumerate(names, start=1):
            sheet = ET.fromstring(z.read(f"xl/worksheets/sheet{i}.xml"))
            rows = []
            for row in sheet.iter(f"{{{NS['m']}}}row"):
                vals = []
                for c in row:
                    t = c.find("m:is/m:t", NS)
                    vals.append(t.text if t is not None else c.find("m:v", NS).text)
                rows.append(vals)
            out[name] = rows
        return out


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_weekly_csv_lines_and_read_back(spark, sf001, duck001):
    target = fresh_dir(spark, "csv") + "/weekly.csv"
    lines = output_jobs.weekly_report_csv(spark, sf001, target).orderBy("line_number").collect()
    assert lines[0]["line"] == (
        "year_week|min_trip_time|max_trip_time|mean_trip_time|min_trip_distance|max_trip_distance|"
        "mean_trip_distance|min_trip_amount|max_trip_amount|mean_trip_amount|total_services|percentage_variation"
    )
    assert lines[1]["line"].endswith("|")  # first week has no previous week
    assert all("e" not in l["line"].lower().split("|", 1)[1] for l in lines[1:])
    assert all(re.fullmatch(r"-?\d+\.\d+", v) for l in lines[1:] for v in l["line"].split("|")[1:10])
    back = read_weekly_report(spark, target)
    assert_same_rows(spark_rows(back), duck001.execute(report_sql.WEEKLY_REPORT_SQL).df())
    # A second run replaces the file rather than adding to it.
    again = output_jobs.weekly_report_csv(spark, sf001, target)
    assert again.count() == len(lines)


def test_monthly_workbook_sheets(spark, sf001, duck001):
    target = fresh_dir(spark, "xlsx") + "/monthly.xlsx"
    rows = output_jobs.monthly_workbook(spark, sf001, target)
    book = read_workbook(local(target))
    assert list(book) == ["JFK", "Regular", "Others"]
    expected = duck001.execute(report_sql.MONTHLY_REPORT_SQL).df()
    for sheet, cat in (("JFK", "jfk"), ("Regular", "regular"), ("Others", "other")):
        assert book[sheet][0] == ["year_month", "day_type", "services", "distances", "passengers"]
        exp = expected[expected.rate_category == cat]
        assert len(book[sheet]) - 1 == len(exp)
        assert rows.where(f"sheet = '{sheet}'").count() == len(exp)
        assert [r[0] for r in book[sheet][1:]] == list(exp.year_month)
    assert rows.agg({"row_number": "min"}).first()[0] == 2


def test_trip_report_job_counts_outputs(spark, sf001, duck001):
    out = fresh_dir(spark, "job")
    result = {r["output"]: r["rows"] for r in output_jobs.trip_report_job(spark, sf001, out_dir=out).collect()}
    expected = duck001.execute(report_sql.MONTHLY_REPORT_SQL).df()
    assert result["weekly_csv"] == len(duck001.execute(report_sql.WEEKLY_REPORT_SQL).df())
    assert result["sheet_JFK"] == (expected.rate_category == "jfk").sum()
    assert result["sheet_Regular"] == (expected.rate_category == "regular").sum()
    assert result["sheet_Others"] == (expected.rate_category == "other").sum()
    back = read_weekly_report(spark, out + "/weekly_report.csv")
    assert_same_rows(spark_rows(back), duck001.execute(report_sql.WEEKLY_REPORT_SQL).df())
    rerun = {r["output"]: r["rows"] for r in output_jobs.trip_report_job(spark, sf001, out_dir=out).collect()}
    assert rerun == result


def test_trip_report_job_rejects_reversed_window(spark, sf001):
    with pytest.raises(ValueError):
        output_jobs.trip_report_job(spark, sf001, start="2024-01-01", end="2023-01-01")


def test_enriched_table_partitioned_by_month(spark, sf001, duck001):
    out = fresh_dir(spark, "enriched")
    enriched = output_jobs.add_calendar_columns(spark, sf001, out)
    assert enriched.count() == len(duck001.execute(trip_sql.CLEAN_TRIPS_SQL).df())
    names = storage.list_names(spark, out)
    assert any(n.startswith("year_month=2023-01") for n in names)
    assert enriched.where("year_month is null or year_week is null or rate_category is null").count() == 0


def test_monthly_files_round_trip(spark, sf001):
    root = fresh_dir(spark, "months")
    written = {r["year_month"]: r["rows"] for r in output_jobs.write_monthly_trip_files(spark, sf001, root).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "taxi_trips.parquet"))
    assert sum(written.values()) == raw.count()
    # Rerunning replaces months rather than adding to them.
    again = {r["year_month"]: r["rows"] for r in output_jobs.write_monthly_trip_files(spark, sf001, root).collect()}
    assert again == written
    scanned = monthly.scan_months(spark, root, "2023-03-15", "2023-05-10")
    assert scanned.count() == written["2023-03"] + written["2023-04"] + written["2023-05"]
    assert scanned.columns == raw.columns
    with pytest.raises(FileNotFoundError):
        monthly.scan_months(spark, root, "2019-01-01", "2019-02-01")


def test_quarantine_and_clean_outputs(spark, sf001, duck001):
    out = fresh_dir(spark, "quarantine")
    rejected = output_jobs.quarantine_rejected_trips(spark, sf001, out)
    assert_same_rows(spark_rows(rejected), duck001.execute(trip_sql.REJECTED_COPIES_SQL).df())
    clean = spark.read.parquet(out + "/output=clean")
    raw = trip_jobs.union_months(spark, sf001).count()
    assert clean.count() + rejected.count() == raw
    assert clean.count() == len(duck001.execute(trip_sql.CLEAN_TRIPS_SQL).df())


def test_trip_report_job_from_monthly_folders(spark, sf001):
    roots = {}
    for layout in ("taxi_trips", "taxi_trips_legacy"):
        roots[layout] = fresh_dir(spark, f"months-{layout}")
        monthly.write_monthly_files(spark.read.parquet(os.path.join(sf001, f"{layout}.parquet")), roots[layout])
    # December 2022 is held by both layouts, January 2023 by the current layout only.
    window = ("2022-12-01", "2023-01-31")
    from_tables = output_jobs.trip_report_job(spark, sf001, *window, out_dir=fresh_dir(spark, "t")).collect()
    from_months = output_jobs.trip_report_job(
        spark, sf001, *window, out_dir=fresh_dir(spark, "m"), monthly_roots=roots
    ).collect()
    assert sorted(map(tuple, from_tables)) == sorted(map(tuple, from_months))
