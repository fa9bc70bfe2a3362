"""Parquet tables whose files are replaced in one switch.

A new version of a table is written beside the files in use, into a folder of its
own. One small log entry then makes it the table. A job that stops before the entry
leaves the table as it was; one that stops after it has done its work. Replaced files
stay in the store until its retention rules remove them, but are no longer read.

A table without a log is the plain folder. One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sinks.tables import stored_schema

# Spark passes over folders whose names begin with an underscore, so the plain
# folder can still be read as the version it was.
VERSIONS = "_versions"
LOG_SCHEMA = "version bigint, folder string"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/{VERSIONS}/log"


def version_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all versions of the table at ``path``, the one in use first."""
    path = path.rstrip("/")
    if stored_schema(spark, _log(path)) is None:
        return [path]
    entries = spark.read.schema(LOG_SCHEMA).parquet(_log(path)).orderBy(F.desc("version")).collect()
    return [f"{path}/{VERSIONS}/{r['folder']}" for r in entries] + [path]


def replace_files(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), notes: Mapping[str, DataFrame] | None = None) -> str:
    """Make the rows of ``df``, written as it is partitioned, the table at ``path``; returns their folder.

    ``notes`` are small tables about this version, which appear together with it (see ``notes_path``).
    """
    spark, folder = df.sparkSession, f"files-{uuid.uuid4().hex}"
    version = len(version_folders(spark, path))
    written = f"{path.rstrip('/')}/{VERSIONS}/{folder}"
    df.write.partitionBy(*partition_by).parquet(written)
    for name, note in (notes or {}).items():
        note.write.parquet(notes_path(written, name))
    switch_to(spark, path, version, folder)
    return written


def notes_path(folder: str, name: str) -> str:
    """Where a version's note is kept; readers of the table pass over it."""
    return f"{folder}/_notes/{name}"


def switch_to(spark: SparkSession, path: str, version: int, folder: str) -> None:
    """Enter a version into the table's log: one file, which appears whole or not at all."""
    spark.createDataFrame([(version, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(path))
