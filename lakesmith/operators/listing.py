"""Reports over the object store listing (one row per listed object).

Listing pages can overlap, so every report first keeps one row per
(bucket, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.paths import object_uri, zone
from lakesmith.functions.stamps import utc_date
from lakesmith.operators.quality import prefix_report, require_passed
from lakesmith.sources.inventory import distinct_objects

# Where the published tables live inside a bucket.
DETAIL_PREFIX = "processed/customers_processed/"
STATS_PREFIX = "processed/city_statistics/"
RAW_DROP_PREFIX = "raw/customers/"
# Partition value Spark writes for a NULL partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Files below this size count as small.
SMALL_FILE_BYTES = 1_048_576


def storage_by_zone(objects: DataFrame) -> DataFrame:
    """Objects, bytes and zero-byte markers per bucket and top-level zone."""
    return (
        distinct_objects(objects)
        .groupBy("bucket", zone("key").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.count(F.when(F.col("size_bytes") == 0, True)).alias("markers"),
        )
    )


def daily_storage_growth(objects: DataFrame) -> DataFrame:
    """Bytes and objects per (bucket, zone, UTC day of last write), with the
    running total of bytes per bucket and zone."""
    daily = (
        distinct_objects(objects)
        .groupBy("bucket", zone("key").alias("zone"), utc_date("last_modified").alias("day"))
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("total_bytes"))
    )
    running = Window.partitionBy("bucket", "zone").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_bytes", F.sum("total_bytes").over(running).cast("bigint"))


def detail_data_files(objects: DataFrame, prefix: str = DETAIL_PREFIX) -> DataFrame:
    """Detail data files (distinct keys ending in .parquet under ``prefix``
    whose next two segments are ``city=C`` and ``year_month=M``): bucket,
    size, the raw city segment value and the year_month."""
    rest = F.substring(F.col("key"), len(prefix) + 1, 1 << 30)
    parts = F.split(rest, "/")
    files = distinct_objects(objects).filter(F.col("key").startswith(prefix) & F.col("key").endswith(".parquet"))
    seg = files.select(
        "bucket", "size_bytes", parts.getItem(0).alias("c"), parts.getItem(1).alias("m"), F.size(parts).alias("depth")
    )
    seg = seg.filter((F.col("depth") >= 3) & F.col("c").startswith("city=") & F.col("m").startswith("year_month="))
    return seg.select(
        "bucket",
        "size_bytes",
        F.substring(F.col("c"), 6, 1 << 30).alias("raw_city"),
        F.substring(F.col("m"), 12, 1 << 30).alias("year_month"),
    )


def detail_partition_values(objects: DataFrame, prefix: str = DETAIL_PREFIX) -> DataFrame:
    """(city, year_month) partition values of the detail table recovered from
    its data file keys, with the number of data files per partition."""
    raw_city = F.col("raw_city")
    city = F.when(raw_city == NULL_PARTITION, F.lit(None)).otherwise(F.replace(raw_city, F.lit("%2F"), F.lit("/")))
    return detail_data_files(objects, prefix).groupBy("bucket", city.alias("city"), "year_month").agg(
        F.count(F.lit(1)).alias("files")
    )


def small_file_report(objects: DataFrame, prefix: str = DETAIL_PREFIX, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per (bucket, partition folder) of the detail table: data files, bytes and
    files below ``small_bytes``."""
    files = distinct_objects(objects).filter(F.col("key").startswith(prefix) & F.col("key").endswith(".parquet"))
    rest = F.substring(F.col("key"), len(prefix) + 1, 1 << 30)
    folder = F.regexp_extract(rest, "^(.*)/[^/]*$", 1)
    return files.groupBy("bucket", folder.alias("partition")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size_bytes") < small_bytes, True)).alias("small_files"),
    )


def raw_drop_objects(objects: DataFrame, prefix: str = RAW_DROP_PREFIX) -> DataFrame:
    """Listed raw drop files (distinct), with their ``s3a://`` URI."""
    drops = distinct_objects(objects).filter(F.col("key").startswith(prefix) & F.col("key").endswith(".csv"))
    return drops.withColumn("uri", object_uri("bucket", "key"))


def empty_drop_objects(objects: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed raw drop files that delivered no data rows."""
    landed = rows.select(F.col("object_key").alias("uri")).distinct()
    return raw_drop_objects(objects).join(landed, "uri", "left_anti").select("bucket", "key", "size_bytes")


def unlisted_drop_objects(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Landed files whose rows exist but that the listing does not show."""
    per_file = rows.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows"))
    listed = objects.select(object_uri("bucket", "key").alias("object_key")).distinct()
    return per_file.join(listed, "object_key", "left_anti")


def output_report(objects: DataFrame, prefix: str = DETAIL_PREFIX) -> DataFrame:
    """Per bucket: distinct objects under the detail prefix and whether any exist."""
    report = prefix_report(objects, {"objects": prefix})
    return report.withColumn("passed", F.col("objects") > 0)


def output_check(objects: DataFrame, prefix: str = DETAIL_PREFIX, raise_on_failure: bool = True) -> DataFrame:
    """The output report; raises ``OutputCheckFailed`` when a bucket has nothing
    under the prefix."""
    report = output_report(objects, prefix)
    return require_passed(report, "detail output check") if raise_on_failure else report


def stats_output_report(objects: DataFrame, detail_prefix: str = DETAIL_PREFIX, stats_prefix: str = STATS_PREFIX) -> DataFrame:
    """Per bucket: objects of the detail and the statistics tables, and whether both exist."""
    report = prefix_report(objects, {"detail_objects": detail_prefix, "stats_objects": stats_prefix})
    return report.withColumn("passed", (F.col("detail_objects") > 0) & (F.col("stats_objects") > 0))


def stats_output_check(objects: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Both published tables must have objects in every bucket."""
    report = stats_output_report(objects)
    return require_passed(report, "published tables check") if raise_on_failure else report
