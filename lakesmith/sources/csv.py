"""CSV scans.

Landed files are CSV with a header line. Reading them under a fixed text schema
skips Spark's inference pass (one scan instead of two) and keeps every field as
the file holds it: no trimming, no case folding, no numeric coercion. Files from
before the ``tier`` column existed simply read ``tier`` as NULL, because a short
line is padded with NULLs and a long line is cut (PERMISSIVE mode).
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.joins import join_checked, small_side
from lakesmith.tables import CUSTOMER_FIELDS

# The text schema of a landed customer file, in column order.
CUSTOMER_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CUSTOMER_FIELDS])

# One CSV dialect for reading and writing: inner quotes are doubled, white space
# is kept as it is, NULL is written as an empty field.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    infer_schema: bool = False,
    source_column: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the header is not used for names and nothing is inferred.
    Without it, names come from the header and, when ``infer_schema`` is set,
    types from an extra pass over the data. ``source_column`` keeps the path of
    each row's file. Lines with too few fields are padded with NULLs and lines
    with too many are cut; no line is rejected.
    """
    reader = spark.read.options(**CSV_DIALECT).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", "true" if infer_schema else "false")
    df = reader.csv(path)
    if source_column:
        df = df.withColumn(source_column, F.col("_metadata.file_path"))
    return df


def read_landed_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType = CUSTOMER_CSV_SCHEMA,
    source_column: str | None = "source_file",
    recursive: bool = True,
) -> DataFrame:
    """Read landed customer files under the fixed text schema.

    Every field stays text; empty text and NULL both read as NULL. The file
    path is kept with each row so that rows can be traced to their drop.
    """
    df = read_csv(spark, path, schema=schema, source_column=source_column, recursive=recursive)
    cleaned = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in schema.fields}
    return df.withColumns(cleaned)


@contextmanager
def landed_by_header(spark: SparkSession, path: str | list[str], known: tuple[str, ...] = CUSTOMER_FIELDS) -> Iterator[DataFrame]:
    """CSV files whose columns differ in order and number, all as text, while the block runs.

    Values go to the column that their file's header names; a column that a file
    lacks is NULL, as is an empty field. The ``known`` columns come first and are
    always there; others follow in the order in which files bring them. The files are
    read once: their lines are kept on the executors' disks until the block ends, and
    each is parsed by the header of its own file.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .withColumn("at", F.monotonically_increasing_id())
        # A line of white space only is no record, and no header.
        .where(F.col("value").rlike("[^\\x00-\\x20]"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield _match_columns(lines, known)
    finally:
        lines.unpersist()


def _match_columns(lines: DataFrame, known: tuple[str, ...]) -> DataFrame:
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"), F.min("at").alias("header_at"))
    headers = [r["header"] for r in first.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()]
    names = [[n.strip() or f"_c{i}" for i, n in enumerate(next(csv.reader([h.removeprefix("\ufeff")])))] for h in headers]
    if not headers:
        return lines.select(*[F.lit(None).cast("string").alias(c) for c in known])
    fields = ", ".join(f"f{i} string" for i in range(max(map(len, names))))
    kinds = small_side(first.select("file", "header_at", F.array_position(F.lit(headers), F.col("header")).alias("kind")))
    parsed = (
        lines.join(kinds, "file")
        .where("at <> header_at")
        .select("kind", F.from_csv("value", fields, {k: v for k, v in CSV_DIALECT.items() if k != "header"}).alias("line"))
    )

    def column(name: str) -> Column:
        value = F.lit(None).cast("string")
        for kind, own in enumerate(names, 1):
            if name in own:
                value = F.when(F.col("kind") == kind, F.col(f"line.f{own.index(name)}")).otherwise(value)
        return F.when(value != "", value).alias(name)

    return parsed.select(*[column(c) for c in dict.fromkeys([*known, *[n for own in names for n in own]])])


def with_line_numbers(df: DataFrame, source_column: str = "source_file", out: str = "line_no") -> DataFrame:
    """Number the data lines of each file 1, 2, ... in file order.

    Within a scan task the rows of one file split arrive in file order with
    consecutive ids from ``monotonically_increasing_id``. A small per-split
    table (one row per split: its first id, its row count and the rows of the
    file's earlier splits) turns each id into a line number, so even a very
    large file is numbered in parallel, split by split. Call it directly on a
    scan, before any shuffle.
    """
    positioned = df.withColumns(
        {
            source_column: F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
            "_pos": F.monotonically_increasing_id(),
        }
    )
    splits = positioned.groupBy(source_column, "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(source_column).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = join_checked(positioned, offsets, [source_column, "_split"])
    line = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return numbered.withColumn(out, line.cast("int")).drop("_split", "_pos", "_first", "_before")
