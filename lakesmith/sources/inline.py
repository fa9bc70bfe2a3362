"""Tables from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: Sequence[str] | T.StructType,
) -> DataFrame:
    """A table from tuples and column names (types inferred: Python ints are
    64-bit integers) or from tuples and an explicit schema."""
    rows = [tuple(r) for r in rows]
    if isinstance(columns, T.StructType):
        return spark.createDataFrame(rows, columns)
    if not rows:
        raise ValueError("column names alone cannot type an empty table; pass a schema")
    return spark.createDataFrame(rows, list(columns))
