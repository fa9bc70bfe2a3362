"""Validation, profiles, previews and output checks on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.listing import output_check, stats_output_check
from lakesmith.operators.quality import OutputCheckFailed, column_profile, preview, split_valid, validate_rows
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA

T0 = dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.UTC)
KEY = "s3a://b/raw/customers/2024-03-01/customers_1_try1.csv"


def _rows(spark, fields):
    d = dt.date(2024, 3, 1)
    return spark.createDataFrame([(KEY, d, T0, i + 1, *f) for i, f in enumerate(fields)], CUSTOMER_ROWS_SCHEMA)


def test_first_failing_check_wins(spark):
    rows = _rows(spark, [
        ("1", "A", "30", "X", "100", None),
        ("x", "A", "n/a", "X", "bad", None),
        (" 7 ", "A", "n/a", "X", "bad", None),
        ("8", "A", "", "X", "41,300", None),
        ("9", "A", None, "  ", None, None),
        (None, None, None, None, None, None),
    ])
    got = [(r.valid, r.reason) for r in validate_rows(rows).orderBy("line_no").collect()]
    assert got == [(True, None), (False, "bad_id"), (False, "bad_age"), (False, "bad_salary"), (True, None), (False, "bad_id")]
    valid, rejected = split_valid(rows)
    assert valid.columns == rows.columns and valid.count() == 2
    assert rejected.count() == 4 and "reason" in rejected.columns


def test_column_profile(spark):
    rows = _rows(spark, [("1", "A", "30", "X", "100", None), ("1", " ", " ", "X", "x", ""), (None, "A", "-", None, None, "gold")])
    got = {r.column_name: tuple(r)[1:] for r in column_profile(rows).collect()}
    assert got["id"] == (1, 0, 0, 1)
    assert got["name"] == (0, 1, 0, 2)
    assert got["age"] == (0, 1, 1, 3)
    assert got["salary"] == (1, 0, 1, 2)
    assert got["tier"] == (1, 1, 0, 2)


def test_preview_is_repeatable(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    a = [tuple(r) for r in preview(df, 10, ["k", "id"]).collect()]
    b = [tuple(r) for r in preview(df.repartition(5), 10, ["k", "id"]).collect()]
    assert a == b and len(a) == 10


def _listing(spark, keys):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    rows = [(b, k, 10, t, "e", None) for b, k in keys]
    return spark.createDataFrame(rows, "bucket string, key string, size_bytes long, last_modified timestamp, etag string, storage_class string")


def test_output_check_fails_for_bucket_without_detail(spark):
    objects = _listing(spark, [
        ("a", "processed/customers_processed/city=X/year_month=2024-01/part-0.parquet"),
        ("a", "processed/customers_processed/city=X/year_month=2024-01/part-0.parquet"),
        ("b", "raw/customers/2024-01-01/customers_1_try1.csv"),
        ("c", "Processed/customers_processed/x"),
    ])
    report = {r.bucket: (r.objects, r.passed) for r in output_check(objects, raise_on_failure=False).collect()}
    assert report == {"a": (1, True), "b": (0, False), "c": (0, False)}
    with pytest.raises(OutputCheckFailed):
        output_check(objects)
    with pytest.raises(OutputCheckFailed):
        stats_output_check(objects)


def test_table_report_treats_missing_and_empty_tables_as_failing(spark, scratch):
    from lakesmith.operators.quality import require_rows, table_report
    from lakesmith.sinks import write_table

    assert tuple(table_report(spark, f"{scratch}/missing").first()) == (0, 0, False)
    write_table(spark.range(5).repartition(2), f"{scratch}/t")
    rows, files, passed = tuple(table_report(spark, f"{scratch}/t").first())
    assert (rows, passed) == (5, True) and files >= 1
    write_table(spark.range(0), f"{scratch}/e")
    assert table_report(spark, f"{scratch}/e").first()["passed"] is False
    with pytest.raises(OutputCheckFailed):
        require_rows(spark, f"{scratch}/e")


def test_daily_run_fails_on_an_empty_drop(spark, scratch):
    from lakesmith.plans.daily_run import run_day

    rows = _rows(spark, [("1", "A", "30", "X", "100", None)])
    report = run_day(spark, rows, dt.date(2024, 3, 1), "2024-03-02 06:00:00", f"{scratch}/lake")
    assert tuple(report.first())[1:] == (1, 1, 1, 1, True)
    with pytest.raises(OutputCheckFailed):
        run_day(spark, rows, dt.date(2024, 3, 5), "2024-03-06 06:00:00", f"{scratch}/lake")
    failed = run_day(spark, rows, dt.date(2024, 3, 5), "2024-03-06 06:00:00", f"{scratch}/lake", fail_on_empty=False)
    assert tuple(failed.first())[1:] == (0, 0, 0, 0, False)
