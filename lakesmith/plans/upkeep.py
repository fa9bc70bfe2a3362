"""Upkeep of the detail table: merging its small files and erasing customers.

Both read the table with the schema they are given, so partition values such as a
city '007' stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.numbers import parse_id
from lakesmith.functions.text import strip_ws
from lakesmith.operators.aggregates import city_stats
from lakesmith.operators.drops import latest_tries
from lakesmith.operators.enrich import add_age_band
from lakesmith.operators.joins import small_side
from lakesmith.session import ensure_checkpoint_dir
from lakesmith.sinks.tables import write_table
from lakesmith.sinks.versions import replace_files, version_folders
from lakesmith.sources.parquet import read_table

PARTITIONS = ("city", "year_month")
# Merged files may come out smaller than their parts promised; they are then merged again.
MOST_MERGES = 5


def partition_files(table: DataFrame, target_bytes: int) -> DataFrame:
    """Per (city, year_month): rows, data files, those under half of ``target_bytes``, and all bytes."""
    files = table.select(*PARTITIONS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy(*PARTITIONS, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.groupBy(*PARTITIONS).agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("data_files"),
        F.count_if(F.col("size") < target_bytes / 2).alias("small_files"),
        F.sum("size").alias("bytes"),
    )


def compact_table(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge a detail table's files until no partition has more than one small file.

    A partition gets one file per ``target_bytes``, each written by one task, so a large
    partition is merged in parallel. Returns ``partition_files`` of the table as it is then.
    """
    ensure_checkpoint_dir(spark)
    for _ in range(MOST_MERGES):
        table = read_table(spark, version_folders(spark, path)[0], schema=schema)
        # Kept, since opening the many files takes longer than reading their rows.
        files = partition_files(table, target_bytes).checkpoint()
        most, total = files.agg(F.coalesce(F.max("small_files"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
        if most <= 1:
            return files.drop("bytes")
        parts = files.select(*[F.col(c).alias(f"of_{c}") for c in PARTITIONS], F.greatest(F.floor(F.col("bytes") / target_bytes), F.lit(1)).alias("parts"))
        same = F.col("city").eqNullSafe(F.col("of_city")) & F.col("year_month").eqNullSafe(F.col("of_year_month"))
        # A row's place in its file deals it out, so that a retried task deals it out alike.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        placed = table.withColumn("_place", place).join(small_side(parts), same)
        tasks = max(spark.sparkContext.defaultParallelism, total // target_bytes)
        dealt = placed.withColumn("_part", F.pmod("_place", "parts")).repartition(tasks, *PARTITIONS, "_part")
        replace_files(dealt.select(*table.columns), path, PARTITIONS)
    raise RuntimeError(f"{path} still has small files after {MOST_MERGES} merges")


def erasure_requests(markers: DataFrame) -> DataFrame:
    """(id, erased_to): customers whose erasure was asked for, and the latest day it was. Of a
    retried file only the last try counts."""
    asked = latest_tries(markers).where(F.lower(strip_ws("reason")) == "erasure").select(parse_id("id").alias("id"), "drop_date")
    return asked.where("id is not null").groupBy("id").agg(F.max("drop_date").alias("erased_to"))


def erase_customers(
    spark: SparkSession, detail_path: str, stats_path: str, schema: T.StructType, requests: DataFrame
) -> DataFrame:
    """Remove the rows of the requested customers up to the day of their request.

    Only partitions that hold such rows are written anew. The whole table is, if one of
    them loses all its rows or if replaced files lie beside the table, which hold the same
    rows. The statistics are then published from the rows that remain. Returns (id,
    erased_to, rows_erased) for every request; rows without a valid id stay.
    """
    ensure_checkpoint_dir(spark)
    requests = requests.checkpoint()
    asked = small_side(requests.withColumnRenamed("id", "_cid"))
    folder, *replaced = version_folders(spark, detail_path)
    table = read_table(spark, folder, schema=schema)
    keyed = table.withColumn("_cid", parse_id("id")).join(asked, "_cid", "left")
    gone = F.coalesce(F.col("drop_date") <= F.col("erased_to"), F.lit(False))
    counts = keyed.where(gone).groupBy("_cid").agg(F.count(F.lit(1)).alias("rows_erased")).checkpoint()
    touched = keyed.groupBy(*PARTITIONS).agg(F.count_if(gone).alias("gone"), F.count_if(~gone).alias("stay")).where("gone > 0").checkpoint()
    if not touched.isEmpty():
        rest = keyed.where(~gone).select(*table.columns)
        whole = bool(replaced) or not touched.where("stay = 0").isEmpty()
        if not whole:
            same = F.col("r.city").eqNullSafe(F.col("t.city")) & F.col("r.year_month").eqNullSafe(F.col("t.year_month"))
            rest = rest.alias("r").join(small_side(touched).alias("t"), same, "left_semi")
        # The rows are kept elsewhere before the files that they come from are replaced.
        write_table(rest.checkpoint(), detail_path, partition_by=PARTITIONS, partition_overwrite="static" if whole else "dynamic")
    write_table(city_stats(add_age_band(read_table(spark, version_folders(spark, detail_path)[0], schema=schema))), stats_path)
    erased = requests.join(counts.withColumnRenamed("_cid", "id"), "id", "left")
    return erased.select("id", "erased_to", F.coalesce("rows_erased", F.lit(0)).alias("rows_erased"))
