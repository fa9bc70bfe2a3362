"""Table writes with overwrite and schema rules.

``write_table`` replaces a table folder. Three schema modes:

* ``replace``: the new rows define the schema.
* ``merge``: schema evolution. New columns are added; stored columns missing
  from the new rows are kept and read as NULL. A column whose type would change
  is rejected before anything is written.
* ``enforce``: new columns and changed types are rejected before anything is
  written; stored columns missing from the new rows are written as NULL.

The default format is Parquet. Parquet keeps no transaction log, so an
overwrite is not atomic: a reader during the write can see a partial table and
a failed write can leave one. With ``fmt="delta"`` (Delta jars on the
classpath) the same call gets Delta's atomic commit and its own schema checks.

Partitioned writes are rebalanced on the partition columns first, so each
partition is written by few tasks (few files) while a hot partition is still
split across tasks by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_MODES = ("replace", "merge", "enforce")


class SchemaConflict(ValueError):
    """A write would change a stored column's type or add a forbidden column."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file://"):
        p = p[len("file://") :]
    elif p.startswith("file:"):
        p = p[len("file:") :]
    return p


def _nested(a: str, b: str) -> bool:
    a, b = _norm(a), _norm(b)
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_disjoint(outputs: Iterable[str], inputs: Iterable[str] = ()) -> None:
    """Reject an output equal to or nested in another output or an input.

    Overwriting a folder that is also being read deletes the data being read,
    so the check runs before anything is written.
    """
    outputs = [o for o in outputs if o]
    inputs = [i for i in inputs if i]
    for i, out in enumerate(outputs):
        for other in outputs[i + 1 :]:
            if _nested(out, other):
                raise ValueError(f"output paths overlap: {out} and {other}")
        for src in inputs:
            if _nested(out, src):
                raise ValueError(f"output {out} overlaps input {src}")


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema of the table at ``path``, or None when there is no readable table."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def _type_conflicts(stored: T.StructType, new: T.StructType, skip: set[str]) -> list[str]:
    stored_types = {f.name: f.dataType for f in stored.fields}
    return [
        f"{f.name}: {stored_types[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in new.fields
        if f.name in stored_types and f.name not in skip and stored_types[f.name] != f.dataType
    ]


def align_to_schema(df: DataFrame, stored: T.StructType, mode: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Check ``df`` against a stored schema and return the rows to write.

    The result has the stored columns first (missing ones as typed NULLs), then
    any new columns (``merge`` only).
    """
    skip = set(partition_by)
    conflicts = _type_conflicts(stored, df.schema, skip)
    if conflicts:
        raise SchemaConflict("column types would change: " + ", ".join(conflicts))
    stored_names = [f.name for f in stored.fields]
    new_names = [c for c in df.columns if c not in stored_names]
    if mode == "enforce" and new_names:
        raise SchemaConflict("new columns are not allowed: " + ", ".join(new_names))
    present = set(df.columns)
    cols = [
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in stored.fields
    ]
    cols += [F.col(c) for c in new_names]
    return df.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    schema_mode: str = "replace",
    partition_overwrite: str = "static",
    inputs: Iterable[str] = (),
    rebalance: bool = True,
) -> None:
    """Replace the table at ``path`` with ``df``.

    ``partition_overwrite="static"`` replaces the whole table;
    ``"dynamic"`` replaces only the partitions present in ``df``. ``inputs``
    are paths the rows are read from; an overlapping output is rejected.
    """
    if schema_mode not in SCHEMA_MODES:
        raise ValueError(f"schema_mode must be one of {SCHEMA_MODES}")
    if partition_overwrite not in ("static", "dynamic"):
        raise ValueError("partition_overwrite must be 'static' or 'dynamic'")
    check_disjoint([path], inputs)
    spark = df.sparkSession
    writer_options: dict[str, str] = {"partitionOverwriteMode": partition_overwrite}
    if fmt == "delta":
        if schema_mode == "merge":
            writer_options["mergeSchema"] = "true"
    elif schema_mode != "replace":
        stored = stored_schema(spark, path, fmt)
        if stored is not None:
            df = align_to_schema(df, stored, schema_mode, partition_by)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("overwrite").options(**writer_options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
