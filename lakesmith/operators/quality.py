"""Data quality: row validation and quarantine, column profiles, previews and
output checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.numbers import ID_PATTERN, NUMBER_PATTERN
from lakesmith.functions.text import strip_ws
from lakesmith.tables import CUSTOMER_FIELDS


class OutputCheckFailed(RuntimeError):
    """A published table has no objects (or no rows) where it should."""


def _bad_number(c: str) -> Column:
    t = strip_ws(c)
    return (t != "") & ~t.rlike(NUMBER_PATTERN)


def rejection_reason(id_col: str = "id", age: str = "age", salary: str = "salary") -> Column:
    """The first failing check of a landed row, NULL when it passes.

    ``bad_id``: the trimmed id is not only ASCII digits (NULL fails).
    ``bad_age`` / ``bad_salary``: the trimmed text is not empty and not a
    number (NULL and empty pass). Names and cities never fail a row.
    """
    id_ok = F.coalesce(strip_ws(id_col).rlike(ID_PATTERN), F.lit(False))
    return (
        F.when(~id_ok, F.lit("bad_id"))
        .when(F.coalesce(_bad_number(age), F.lit(False)), F.lit("bad_age"))
        .when(F.coalesce(_bad_number(salary), F.lit(False)), F.lit("bad_salary"))
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Every row with ``valid`` and ``reason`` (the first failing check)."""
    reason = rejection_reason()
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows with their ``reason``)."""
    checked = validate_rows(rows)
    valid = checked.filter("valid").drop("reason", "valid")
    rejected = checked.filter(~F.col("valid")).drop("valid")
    return valid, rejected


def quarantine_summary(rows: DataFrame) -> DataFrame:
    """Per (drop date, reason): quarantined rows and the files they came from."""
    rejected = rows.select("drop_date", "object_key", rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return rejected.groupBy("drop_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("object_key").alias("files")
    )


# Columns checked for parsing, and the pattern each must match.
PARSED_FIELDS = {"id": ID_PATTERN, "age": NUMBER_PATTERN, "salary": NUMBER_PATTERN}


def column_profile(rows: DataFrame, fields: Sequence[str] = CUSTOMER_FIELDS) -> DataFrame:
    """Per text column: nulls, blanks, unparsable values and distinct values.

    The columns are unpivoted into (column, value) pairs and reduced to one row
    per distinct pair (combined map-side), so every statistic, including the
    exact distinct count, comes from one pass and two small aggregations.
    """
    pairs = rows.select(*fields).unpivot([], list(fields), "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (strip_ws("value") == "")
    invalid = F.lit(False)
    for name, pattern in PARSED_FIELDS.items():
        invalid = invalid | ((F.col("column_name") == name) & ~strip_ws("value").rlike(pattern))
    non_blank = F.col("value").isNotNull() & ~blank
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce(F.sum(F.when(non_blank & invalid, F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_count"),
        F.count("value").alias("distinct_values"),
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` in a repeatable order (a top-k,
    not a full sort). The result keeps the table's schema."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def prefix_report(objects: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Per bucket of the listing, distinct keys under each prefix (a key listed
    twice counts once). Buckets with none still appear, with 0."""
    distinct = objects.select("bucket", "key").distinct()
    counts = [
        F.count(F.when(F.col("key").startswith(prefix), True)).alias(name) for name, prefix in prefixes.items()
    ]
    return distinct.groupBy("bucket").agg(*counts)


#: Buckets that the message of a failed check names.
NAMED_BUCKETS = 100


def require_passed(report: DataFrame, what: str = "output check") -> DataFrame:
    """Raise when any row of a check report has ``passed`` false.

    The message counts the failing buckets and names the first ``NAMED_BUCKETS`` of them.
    """
    failed = report.filter(~F.col("passed")).select("bucket")
    named = [str(r["bucket"]) for r in failed.orderBy("bucket").limit(NAMED_BUCKETS + 1).collect()]
    if len(named) > NAMED_BUCKETS:
        named[-1] = f"and {failed.count() - NAMED_BUCKETS} more"
    if named:
        raise OutputCheckFailed(f"{what} failed for buckets: {', '.join(named)}")
    return report


def table_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row for a written table: its rows, its data files and whether it has
    rows. A missing or schema-less path counts as empty rather than failing."""
    schema = T.StructType(
        [T.StructField("rows", T.LongType()), T.StructField("data_files", T.LongType()), T.StructField("passed", T.BooleanType())]
    )
    try:
        table = spark.read.format(fmt).load(path)
    except AnalysisException:
        return spark.createDataFrame([(0, 0, False)], schema)
    report = table.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("data_files")
    )
    return report.withColumn("passed", F.col("rows") > 0)


def require_rows(spark: SparkSession, path: str, fmt: str = "parquet", what: str = "table") -> int:
    """The row count of a written table; raises ``OutputCheckFailed`` when it has none."""
    report = table_report(spark, path, fmt).first()
    if not report["passed"]:
        raise OutputCheckFailed(f"{what} at {path} has no rows")
    return int(report["rows"])
