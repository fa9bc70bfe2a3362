"""Approximate aggregates with stated error, built on Spark's mergeable sketches.

Sketches are built per city text as landed (bounded memory per group, combined
map-side), then merged per normalised city key, so the key's Unicode
normalisation only runs on the distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_id, parse_number
from lakesmith.functions.text import city_key

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch accuracy parameter: normalised rank error well below 1%.
KLL_K = 2000


def approx_distinct_customers_by_city(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct valid customer ids per normalised city (HLL sketches)."""
    valid = rows.select("city", parse_id("id").alias("cid")).filter(F.col("cid").isNotNull())
    per_text = valid.groupBy(F.col("city").alias("raw_city")).agg(F.hll_sketch_agg("cid", lg_k).alias("s"))
    merged = per_text.groupBy(city_key("raw_city").alias("city")).agg(F.hll_union_agg("s", True).alias("s"))
    return merged.select("city", F.hll_sketch_estimate("s").cast("double").alias("customers"))


def approx_salary_quantiles_by_city(rows: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per normalised city: exact count of salary numbers and KLL estimates of
    the median and the 90th percentile."""
    valued = rows.select("city", parse_number("salary").alias("v")).filter(F.col("v").isNotNull())
    per_text = valued.groupBy(F.col("city").alias("raw_city")).agg(
        F.kll_sketch_agg_double("v", k).alias("s"), F.count(F.lit(1)).alias("n")
    )
    merged = per_text.groupBy(city_key("raw_city").alias("city")).agg(
        F.kll_merge_agg_double("s", k).alias("s"), F.sum("n").cast("bigint").alias("n")
    )
    return merged.select(
        "city",
        "n",
        F.kll_sketch_get_quantile_double("s", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("s", F.lit(0.9)).alias("p90"),
    )


def frequent_categories(records: DataFrame, share: float = 0.01, column: str = "category") -> DataFrame:
    """Categories holding at least ``share`` of all records, with their counts.

    Categories are compared as stored; NULL and empty text are ignored. The
    counts are grouped counts (one map-side-combined shuffle), which meet any
    stated estimate bound exactly; the threshold needs only the total, fetched
    as one number.
    """
    total = records.count()
    counted = (
        records.filter(F.col(column).isNotNull() & (F.col(column) != ""))
        .groupBy(F.col(column).alias("category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.filter(F.col("count") >= F.lit(share * total)).select(
        "category", F.col("count").cast("double").alias("count")
    )
