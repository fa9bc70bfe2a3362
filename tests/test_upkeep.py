"""Merging a detail table's files, erasing customers, checking its statistics and
finding missing days, on small tables made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.drops import missing_drop_days
from lakesmith.operators.reconcile import StatsDisagree, disagreeing_groups, require_agreement
from lakesmith.operators.aggregates import city_stats
from lakesmith.operators.enrich import add_age_band
from lakesmith.plans import upkeep
from lakesmith.sinks import versions
from tests.test_plans import plan

DETAIL = "id string, name string, age string, salary string, drop_date date, city string, year_month string"


@pytest.fixture()
def detail(spark, scratch):
    """A table of many small files: repeated rows, a numeric city, none, and one large partition."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(f" 0{i % 9} ", f"name {i % 4}", str(i % 80), "100", d, city, f"{d:%Y-%m}") for d in days for i, city in enumerate(["007", None, "A/b", "A/b"])]
    rows += [("no id", os.urandom(60).hex(), "5", "7", days[0], "Big", "2024-01") for _ in range(3000)] * 2
    df = spark.createDataFrame(rows, DETAIL)
    df.repartition(20, "name").write.partitionBy(*upkeep.PARTITIONS).parquet(f"{scratch}/detail")
    return f"{scratch}/detail", df


def current(spark, path, df):
    return spark.read.schema(df.schema).parquet(versions.version_folders(spark, path)[0]).select(*df.columns)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merged_files_hold_the_same_rows(spark, detail):
    path, df = detail
    report = upkeep.compact_table(spark, path, df.schema, target_bytes=60_000).collect()
    assert all(r.small_files <= 1 for r in report) and {r.data_files > 1 for r in report if r.city == "Big"} == {True}
    assert {(r.city, r.year_month): r.row_count for r in report} == {(r.city, r.year_month): r["count"] for r in df.groupBy("city", "year_month").count().collect()}
    assert same_rows(current(spark, path, df), df)
    folder = versions.version_folders(spark, path)[0]
    upkeep.compact_table(spark, path, df.schema, target_bytes=60_000)
    assert versions.version_folders(spark, path)[0] == folder


def test_files_are_opened_once_for_the_report(spark, detail):
    path, df = detail
    assert "Scan parquet" not in plan(upkeep.compact_table(spark, path, df.schema))


def test_a_stop_before_the_switch_changes_nothing(spark, detail, monkeypatch):
    path, df = detail

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(versions, "switch_to", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact_table(spark, path, df.schema)
    assert versions.version_folders(spark, path) == [path] and same_rows(current(spark, path, df), df)
    assert all(r.data_files == 1 for r in upkeep.compact_table(spark, path, df.schema).collect())
    assert same_rows(current(spark, path, df), df)


@pytest.mark.parametrize("merged", [False, True])
def test_erased_customers_leave_no_file(spark, detail, scratch, merged):
    path, df = detail
    if merged:
        upkeep.compact_table(spark, path, df.schema)
    asked = [(1, dt.date(2024, 1, 20)), (2, dt.date(2024, 2, 20)), (77, dt.date(2024, 2, 1))]
    requests = spark.createDataFrame(asked, "id long, erased_to date")
    got = upkeep.erase_customers(spark, path, f"{scratch}/stats", df.schema, requests).collect()
    assert sorted((r.id, r.rows_erased) for r in got) == [(1, 20), (2, 40), (77, 0)]
    number = F.expr("try_cast(trim(id) as long)")
    rest = df.where(~F.coalesce((number == 2) | ((number == 1) & (F.col("drop_date") <= "2024-01-20")), F.lit(False)))
    assert same_rows(current(spark, path, df), rest)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert sum(spark.read.parquet(f).count() for f in files) == rest.count()
    assert disagreeing_groups(add_age_band(rest), spark.read.parquet(f"{scratch}/stats")).isEmpty()
    assert all(r.rows_erased == 0 for r in upkeep.erase_customers(spark, path, f"{scratch}/stats", df.schema, requests).collect())


def test_old_statistics_are_found(spark, detail):
    rows = add_age_band(detail[1])
    require_agreement(rows, city_stats(rows))
    old = city_stats(rows.where("city is not null or age <> 1"))
    with pytest.raises(StatsDisagree) as found:
        require_agreement(rows, old)
    assert [tuple(r) for r in found.value.groups.collect()] == [(None, "Young", 40, 0)]


def test_gaps_are_found_for_each_feed(spark):
    landed = {"a": [1, 2, 5, 6, 9], "b": [3, 10], "c": [12]}
    rows = [(f"s3a://{b}/raw/x.csv", dt.date(2024, 2, d)) for b, days in landed.items() for d in days]
    table = spark.createDataFrame(rows * 2, "object_key string, drop_date date")
    got = {(r.bucket, r.gap_start.day, r.gap_end.day, r.days) for r in missing_drop_days(table, dt.date(2024, 2, 10)).collect()}
    assert got == {("a", 3, 4, 2), ("a", 7, 8, 2), ("a", 10, 10, 1), ("b", 4, 9, 6)}
