"""Physical plans: one exchange per aggregate, pruned columns, pushed filters,
partition pruning and no Python evaluation in the batch reports."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from lakesmith.plans import landing, listing
from lakesmith.sinks import write_table
from lakesmith.sources import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_city_stats_one_exchange_and_pruned_scan(spark, tables_dir):
    text = plan(landing.city_stats(spark, tables_dir))
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert "hashpartitioning(" in text
    assert "HashAggregate" in text and "partial_" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["age", "city", "salary"]
    assert "EvalPython" not in text


@pytest.mark.parametrize(
    "report",
    [landing.current_city_stats, landing.monthly_city_stats, landing.band_crosstab,
     landing.approx_distinct_customers_by_city, landing.raw_column_profile, listing.storage_by_zone],
)
def test_reports_stay_in_the_jvm(spark, tables_dir, report):
    assert "EvalPython" not in plan(report(spark, tables_dir))


@pytest.mark.parametrize("report", [landing.current_city_stats, landing.band_crosstab])
def test_current_reports_read_no_unused_text(spark, tables_dir, report):
    for read in re.findall(r"ReadSchema: struct<([^>]*)>", plan(report(spark, tables_dir))):
        assert not {"name", "tier"} & {f.split(":")[0] for f in read.split(",")}


def test_filters_reach_the_scan(spark, tables_dir):
    text = plan(landing.tier_mix_by_month(spark, tables_dir))
    assert re.search(r"PushedFilters: \[[^\]]*drop_date", text)


def test_partition_pruning_on_detail_layout(spark, scratch):
    df = spark.range(20).select(
        F.col("id"), (F.col("id") % 3).cast("string").alias("city"), F.lit("2024-01").alias("year_month")
    )
    write_table(df, scratch + "/t", partition_by=("city", "year_month"))
    text = plan(read_table(spark, scratch + "/t").filter(F.col("city") == "1"))
    assert re.search(r"PartitionFilters: \[[^\]]*city", text)


def test_month_batches_prune_at_the_scan(spark, tables_dir):
    from lakesmith import tables
    from lakesmith.functions.stamps import in_month

    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    text = plan(rows.filter(in_month("drop_date", "2024-12")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(drop_date,2024-12-01\)[^\]]*LessThan\(drop_date,2025-01-01\)", text)


def test_snapshot_cutoff_reaches_the_scan(spark, tables_dir):
    text = plan(landing.customer_snapshot_as_of(spark, tables_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(landed_at", text)


@pytest.mark.parametrize("report", [landing.drop_dedup, landing.repeated_lines_by_file, landing.monthly_city_stats])
def test_lines_are_dealt_out_before_they_are_grouped(spark, tables_dir, report):
    # Else each task holds nearly all the lines that it reads.
    assert "REPARTITION_BY_COL" in plan(report(spark, tables_dir))


@pytest.mark.parametrize("report", [landing.customer_snapshot_as_of, landing.current_city_stats, landing.duplicate_customers])
def test_rows_are_dealt_out_before_current_ones_are_picked(spark, tables_dir, report):
    # Else each task sorts all the rows that it reads.
    assert "REPARTITION_BY_COL" in plan(report(spark, tables_dir))
