"""The lake's input tables and their schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMER_ROWS = "customer_rows"
CUSTOMER_DELETES = "customer_deletes"
LAKE_OBJECTS = "lake_objects"
INPUT_RECORDS = "input_records"
SAMPLE_PEOPLE = "sample_people"

# The text fields of a landed customer CSV line, in file order.
CUSTOMER_FIELDS = ("id", "name", "age", "city", "salary", "tier")

CUSTOMER_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("drop_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in CUSTOMER_FIELDS],
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
