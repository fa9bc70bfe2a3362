"""Reports on a made-up landing with heavy skew: one customer holds a third of
all rows, one city holds half, and some drops are retried. Results must equal
the reference SQL whichever path the skew sends them down."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith import tables
from lakesmith.operators import customers, dealing
from lakesmith.operators.customers import customer_versions
from lakesmith.plans import landing, snapshots
from tests.compare import compare
from tests.test_plans import plan

FILES = 40
LINES = 600


@pytest.fixture(scope="module")
def skewed_dir(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-")
    n = F.col("id")
    file_no = (n / LINES).cast("int")
    line = (n % LINES + 1).cast("int")
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), file_no)
    hot = n % 3 == 0
    key = F.concat(F.lit("s3a://b/raw/customers/"), F.date_format(day, "yyyy-MM-dd"), F.lit("/customers_1_try1.csv"))
    base = spark.range(FILES * LINES).select(
        key.alias("object_key"),
        day.alias("drop_date"),
        F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 03:00:00"))).alias("landed_at"),
        line.alias("line_no"),
        F.when(hot, F.lit("42")).otherwise((n % 997).cast("string")).alias("id"),
        F.lit("N").alias("name"),
        (20 + n % 60).cast("string").alias("age"),
        F.when(n % 2 == 0, F.lit("Marrowgate")).otherwise(F.concat(F.lit("City "), (n % 9).cast("string"))).alias("city"),
        F.when(hot, (30000 + (n / 250).cast("int") % 3 * 100).cast("string")).otherwise((30000 + n % 50000).cast("string")).alias("salary"),
        F.lit(None).cast("string").alias("tier"),
    )
    retried = base.filter(F.col("drop_date") < F.lit(dt.date(2024, 1, 4))).withColumns(
        {
            "object_key": F.regexp_replace("object_key", "_try1", "_try2"),
            "landed_at": F.col("landed_at") + F.expr("INTERVAL 1 HOUR"),
        }
    )
    base.unionByName(retried).write.parquet(f"{folder}/customer_rows.parquet")
    return folder


def test_hot_customer_history_matches_reference(spark, skewed_dir):
    rows = tables.load(spark, skewed_dir, tables.CUSTOMER_ROWS)
    history = customer_versions(rows)
    diff = compare(history, snapshots.CUSTOMER_VERSIONS_SQL, skewed_dir)
    assert diff is None, diff


@pytest.mark.parametrize(
    "name",
    ["city_stats", "current_city_stats", "monthly_city_stats", "band_crosstab", "drop_dedup", "daily_landing_volume"],
)
def test_skewed_reports_match_reference(spark, skewed_dir, name):
    report = getattr(landing, name)
    sql = getattr(landing, f"{name.upper()}_SQL")
    diff = compare(report(spark, skewed_dir), sql, skewed_dir)
    assert diff is None, diff


def test_busy_customer_is_reduced_in_parts(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr(customers, "BUSY_ROWS", 5000)
    rows = tables.load(spark, skewed_dir, tables.CUSTOMER_ROWS)
    assert customers.busy_customers(customers.one_each(rows)) == [42]
    diff = compare(landing.customer_snapshot_as_of(spark, skewed_dir), landing.CUSTOMER_SNAPSHOT_AS_OF_SQL, skewed_dir)
    assert diff is None, diff


@pytest.mark.parametrize("name, tasks", [("drop_dedup", 24), ("repeated_lines_by_file", 26), ("monthly_city_stats", 24)])
def test_more_lines_are_dealt_to_more_tasks(spark, skewed_dir, monkeypatch, name, tasks):
    monkeypatch.setattr(dealing, "TASK_ROWS", 1000)
    report = getattr(landing, name)(spark, skewed_dir)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(report)
    diff = compare(report, getattr(landing, f"{name.upper()}_SQL"), skewed_dir)
    assert diff is None, diff


@pytest.mark.parametrize("name", ["duplicate_customers", "customer_snapshot_as_of"])
def test_more_customer_rows_are_dealt_to_more_tasks(spark, skewed_dir, monkeypatch, name):
    monkeypatch.setattr(dealing, "TASK_ROWS", 1000)
    report = getattr(landing, name)(spark, skewed_dir)
    assert ", 24), REPARTITION_BY_NUM" in plan(report)
    diff = compare(report, getattr(landing, f"{name.upper()}_SQL"), skewed_dir)
    assert diff is None, diff
