"""Per-drop-date row counts, each day closed two days after its end.

Whether a row counts depends on its own landing time alone, so neither the order
of files nor the size of micro-batches changes a count. Each batch adds its counts
under its own number; a batch that is run again replaces them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakesmith.streaming.ingest import landed_stream

# A day closes once landings are this far past its end.
CLOSE_AFTER = dt.timedelta(days=2)


def closing_time(close_after: dt.timedelta = CLOSE_AFTER):
    """The instant from which files for a row's drop date come too late. Days end at midnight UTC."""
    late = (dt.timedelta(days=1) + close_after).total_seconds()
    return F.timestamp_seconds(F.unix_date("drop_date") * 86_400 + F.lit(late))


def count_on_time(rows: DataFrame, close_after: dt.timedelta = CLOSE_AFTER) -> DataFrame:
    """Per drop date: rows that landed before it closed, and the latest landing of any row."""
    return rows.groupBy("drop_date").agg(
        F.count_if(F.col("landed_at") < closing_time(close_after)).alias("rows"), F.max("landed_at").alias("latest")
    )


def read_daily_counts(spark: SparkSession, counts_path: str, close_after: dt.timedelta = CLOSE_AFTER) -> DataFrame:
    """Counts of the days that are closed: some file has landed at or after their closing time."""
    counts = spark.read.parquet(counts_path)
    latest = counts.agg(F.max("latest")).first()[0]
    closed = counts.groupBy("drop_date").agg(F.sum("rows").alias("rows")).where(closing_time(close_after) <= F.lit(latest))
    return closed.where("rows > 0")


def start_daily_counts(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    close_after: dt.timedelta = CLOSE_AFTER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the counts behind ``read_daily_counts`` up to date as files land."""

    def add(batch: DataFrame, batch_id: int) -> None:
        count_on_time(batch, close_after).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    stream = landed_stream(spark, landing_path, schema, fmt, max_files_per_trigger).select("drop_date", "landed_at")
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
