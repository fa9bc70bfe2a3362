"""Object listings.

``list_files`` lists the data files of a folder with Spark's ``binaryFile``
source, reading only the path and length (the file contents are never loaded).
``file_inventory`` summarises a listing table (one row per listed object, as an
object store returns it) under a key prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` at any depth: ``path`` and ``length``.

    Hidden and marker files (``_SUCCESS``, checksums) are skipped by Spark.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length")


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per (bucket, key): overlapping listing pages repeat rows exactly."""
    return objects.dropDuplicates(["bucket", "key"])


def file_inventory(objects: DataFrame, prefix: str) -> DataFrame:
    """Per bucket, the objects whose key starts with ``prefix`` (byte for byte,
    markers included): objects, total_bytes and data_files ending in .parquet."""
    under = distinct_objects(objects.filter(F.col("key").startswith(prefix)))
    return under.groupBy("bucket").agg(
        F.count("*").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("key").endswith(".parquet"), True)).alias("data_files"),
    )


def folder_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row for a folder of a file system or object store: its data files
    at any depth, their bytes and the Parquet files among them. Only paths and
    lengths are listed; contents are never read."""
    files = list_files(spark, path)
    return files.agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("path").endswith(".parquet"), True)).alias("data_files"),
    )
