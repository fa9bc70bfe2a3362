"""City statistics as files land, which take a drop's figures back when it is landed again.

Each batch adds the statistics of its files, not their rows, to a table of figures by
file. The published table is merged from those of each drop's highest try so far, so
minimum and maximum can move back and groups can disappear, and no file is read twice.
A batch that is run again replaces its own figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesmith.functions.bands import age_category
from lakesmith.functions.numbers import parse_number
from lakesmith.functions.paths import drop_key, try_number
from lakesmith.functions.text import blank_to_null
from lakesmith.operators.aggregates import merge_stats, partial_stats
from lakesmith.sinks.tables import write_table
from lakesmith.streaming.ingest import landed_stream


def stats_by_file(rows: DataFrame) -> DataFrame:
    """Mergeable salary statistics per landed file, city as landed (empty as NULL) and age band."""
    groups = ["object_key", blank_to_null(F.col("city")).alias("city"), age_category("age").alias("age_category")]
    return partial_stats(rows, groups, parse_number("salary"))


def stats_of_latest_tries(by_file: DataFrame) -> DataFrame:
    """Statistics per city and age band over the highest try of each drop."""
    tries = by_file.withColumns({"drop": drop_key("object_key"), "try": try_number("object_key")})
    latest = tries.withColumn("latest", F.max("try").over(Window.partitionBy("drop"))).where("try = latest")
    return merge_stats(latest, ["city", "age_category"])


def start_corrected_city_stats(
    spark: SparkSession,
    landing_path: str,
    stats_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish the statistics at ``stats_path`` after every batch; the figures by file
    are kept beside it, in ``<stats_path>_by_file``."""
    by_file = f"{stats_path}_by_file"

    def publish(batch: DataFrame, batch_id: int) -> None:
        added = stats_by_file(batch)
        added.write.mode("overwrite").parquet(f"{by_file}/batch={batch_id}")
        write_table(stats_of_latest_tries(batch.sparkSession.read.schema(added.schema).parquet(by_file)), stats_path)

    stream = landed_stream(spark, landing_path, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    writer = stream.select("object_key", "city", "age", "salary").writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
