"""Parquet (and other columnar) table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read a table folder.

    A known ``schema`` keeps partition values as they were written (a city
    '007' stays text) instead of re-inferring their types; ``columns`` puts the
    columns back in the given order, since a partitioned layout moves the
    partition columns to the end.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df
