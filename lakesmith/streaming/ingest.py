"""Streaming ingest of landed customer files.

The file source records every file it has taken in the checkpoint, and the
file sink commits each micro-batch to its own log, so a stopped and restarted
job neither loses nor repeats a file. Late files are just files: they are
ingested whenever they land. Landings may be Parquet files of landed rows or
the CSV files as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakesmith.functions.bands import age_category, salary_category
from lakesmith.functions.numbers import parse_number
from lakesmith.functions.stamps import month_label
from lakesmith.functions.text import blank_to_null
from lakesmith.sinks.tables import write_table
from lakesmith.sources.csv import CSV_DIALECT, CUSTOMER_CSV_SCHEMA
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA

DETAIL_PARTITIONS = ("city", "year_month")


# The drop date folder inside a landed file's key: .../YYYY-MM-DD/<file>.
_DATE_FOLDER = "/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def landed_stream(
    spark: SparkSession,
    landing_path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed files as a stream under a fixed schema, oldest files first.

    Parquet landings carry the landed-row columns (``CUSTOMER_ROWS_SCHEMA``).
    CSV landings are read under the fixed text schema; each row gets its
    file's path as ``object_key``, the drop date from the key's
    ``YYYY-MM-DD`` folder and the file's modification time as ``landed_at``;
    empty fields read as NULL.
    """
    # By default Spark skips files a week older than the newest one; none may be skipped here.
    reader = spark.readStream.format(fmt).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt != "csv":
        return reader.schema(schema or CUSTOMER_ROWS_SCHEMA).load(landing_path)
    schema = schema or CUSTOMER_CSV_SCHEMA
    raw = reader.schema(schema).options(**CSV_DIALECT).option("recursiveFileLookup", "true").load(landing_path)
    cleaned = raw.withColumns({f: F.when(F.col(f) != "", F.col(f)) for f in schema.fieldNames()})
    path = F.col("_metadata.file_path")
    return cleaned.withColumns(
        {
            "object_key": path,
            "drop_date": F.to_date(F.regexp_extract(path, _DATE_FOLDER, 1)),
            "landed_at": F.col("_metadata.file_modification_time"),
        }
    )


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def detail_rows(stream: DataFrame) -> DataFrame:
    """Streamed rows with their bands and the drop month."""
    return stream.withColumns(
        {
            "age_category": age_category("age"),
            "salary_category": salary_category("salary"),
            "year_month": month_label("drop_date"),
        }
    )


def start_drop_ingest(
    spark: SparkSession,
    landing_path: str,
    detail_path: str,
    checkpoint_path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed files to the detail table partitioned by city and year_month."""
    stream = landed_stream(spark, landing_path, schema, fmt, max_files_per_trigger)
    writer = (
        detail_rows(stream)
        # One task writes a city's month, so that a batch adds one file to it; a busy one is split.
        .hint("rebalance", *DETAIL_PARTITIONS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", detail_path)
        .partitionBy(*DETAIL_PARTITIONS)
    )
    return _trigger(writer, available_now, interval).start()


def city_stats_state(stream: DataFrame) -> DataFrame:
    """Running statistics per (city as landed, empty as NULL; age band)."""
    salary = parse_number("salary")
    return stream.groupBy(blank_to_null(F.col("city")).alias("city"), age_category("age").alias("age_category")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(salary).alias("avg_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
    )


def start_city_stats(
    spark: SparkSession,
    landing_path: str,
    stats_path: str,
    checkpoint_path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the statistics table current: the aggregation state lives in the
    checkpoint, and after each micro-batch the full result replaces the table
    (a replayed batch writes the same table again)."""
    stream = landed_stream(spark, landing_path, schema, fmt, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, stats_path)

    writer = (
        city_stats_state(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()
