"""The customer ETL job.

Landed customer CSV files (header, every field text) are read by their headers
without type inference, labelled with age and salary bands and a run stamp, and written
as the detail table partitioned by city and year_month, replacing it whole;
new input columns are added to the stored schema. The rows written are
counted from the Parquet footers of the written table. Per-city, per-age-band
salary statistics are then computed from the written detail table (a
column-pruned Parquet scan instead of a second CSV parse) and published,
replacing the statistics table under schema enforcement.

All schema and path checks run before anything is written. Run it with
``python -m lakesmith.plans.customer_etl --input-path ... --output-path ...``;
it exits non-zero on any failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.aggregates import city_stats
from lakesmith.operators.enrich import enrich_customers
from lakesmith.plans.sql_parts import city_stats_sql
from lakesmith.session import add_store_options, build_session, job_settings
from lakesmith.sinks.tables import align_to_schema, check_disjoint, stored_schema, write_table
from lakesmith.sources.csv import CUSTOMER_CSV_SCHEMA, landed_by_header, read_landed_csv
from lakesmith.sources.parquet import read_table

DETAIL_PARTITIONS = ("city", "year_month")
# Output columns of the statistics table.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("age_category", T.StringType()),
        T.StructField("customer_count", T.LongType(), False),
        T.StructField("avg_salary", T.DoubleType()),
        T.StructField("min_salary", T.DoubleType()),
        T.StructField("max_salary", T.DoubleType()),
    ]
)


@dataclass
class EtlResult:
    detail_path: str
    stats_path: str
    detail_rows: int
    stats: DataFrame


def stats_path_for(detail_path: str) -> str:
    """The statistics table's default place: a ``city_statistics`` sibling of the detail table."""
    parent = detail_path.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/city_statistics"


def _detail_schema(raw_schema: T.StructType) -> T.StructType:
    return T.StructType(
        [
            *raw_schema.fields,
            T.StructField("age_category", T.StringType()),
            T.StructField("salary_category", T.StringType()),
            T.StructField("processed_date", T.TimestampType()),
            T.StructField("year_month", T.StringType()),
        ]
    )


def read_detail(spark: SparkSession, detail_path: str, raw_schema: T.StructType = CUSTOMER_CSV_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """The detail table read with its known schema, so partition values such as
    a city '007' stay text."""
    stored = stored_schema(spark, detail_path, fmt)
    schema = _detail_schema(raw_schema)
    if stored is not None:
        known = {f.name for f in schema.fields}
        schema = T.StructType([*schema.fields, *[f for f in stored.fields if f.name not in known]])
    return read_table(spark, detail_path, fmt=fmt, schema=schema)


def detail_table_report(spark: SparkSession, detail_path: str) -> DataFrame:
    """One row on the detail table: its rows, (city, year_month) partitions and data files,
    counted from the rows it returns, so files that are no longer part of it don't count."""
    rows = read_detail(spark, detail_path).select(*DETAIL_PARTITIONS, F.input_file_name().alias("file"))
    per_file = rows.groupBy(*DETAIL_PARTITIONS, "file").agg(F.count(F.lit(1)).alias("rows"))
    per_partition = per_file.groupBy(*DETAIL_PARTITIONS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    zero = F.lit(0).cast("bigint")
    return per_partition.agg(
        F.coalesce(F.sum("rows"), zero).alias("rows"),
        F.count(F.lit(1)).alias("partitions"),
        F.coalesce(F.sum("files"), zero).alias("data_files"),
    )


def customer_etl(
    spark: SparkSession,
    input_path: str,
    detail_path: str,
    stats_path: str | None = None,
    run_ts: str | dt.datetime | None = None,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> EtlResult:
    """Run the job: landed CSV -> detail table -> statistics table.

    Columns are matched by each file's header, and columns beyond the known ones
    reach the detail table; with ``schema`` they are matched by position instead.
    Nothing is cleaned: repeats and retried files count. ``run_ts`` fixes the
    processing stamp (default: the clock, read once per write).
    """
    stats_path = stats_path or stats_path_for(detail_path)
    check_disjoint([detail_path, stats_path], [input_path])

    if schema is None:
        with landed_by_header(spark, input_path) as raw:
            _write_detail(raw, input_path, detail_path, stats_path, run_ts, fmt)
            schema = raw.schema
    else:
        _write_detail(read_landed_csv(spark, input_path, schema, source_column=None), input_path, detail_path, stats_path, run_ts, fmt)

    written = read_detail(spark, detail_path, schema, fmt)
    stats = city_stats(written.select("city", "age_category", "salary"))
    write_table(stats, stats_path, fmt, schema_mode="enforce", inputs=[detail_path])

    published = read_table(spark, stats_path, fmt=fmt)
    return EtlResult(detail_path, stats_path, written.count(), published)


def _write_detail(raw: DataFrame, input_path: str, detail_path: str, stats_path: str, run_ts: str | dt.datetime | None, fmt: str) -> None:
    """Check the rows against both stored tables, then replace the detail table."""
    spark = raw.sparkSession
    detail = enrich_customers(raw, run_ts)
    if fmt != "delta":
        stored_detail = stored_schema(spark, detail_path, fmt)
        if stored_detail is not None:
            align_to_schema(detail, stored_detail, "merge", DETAIL_PARTITIONS)
        stored_stats = stored_schema(spark, stats_path, fmt)
        if stored_stats is not None:
            align_to_schema(spark.createDataFrame([], STATS_SCHEMA), stored_stats, "enforce")

    write_table(detail, detail_path, fmt, partition_by=DETAIL_PARTITIONS, schema_mode="merge", inputs=[input_path])


# Reference SQL (DuckDB, over a view of the landed rows): the published statistics.
CUSTOMER_ETL_SQL = city_stats_sql()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Customer ETL: landed CSV to detail and statistics tables")
    parser.add_argument("--input-path", required=True, help="landed CSV file or folder")
    parser.add_argument("--output-path", required=True, help="detail table folder")
    parser.add_argument("--stats-path", default=None, help="statistics table folder (default: sibling city_statistics)")
    parser.add_argument("--run-ts", default=None, help="processing stamp, ISO format, UTC when no zone is given")
    add_store_options(parser)
    args = parser.parse_args(argv)
    active = spark = SparkSession.getActiveSession()
    try:
        spark = spark or build_session("customer-etl", conf=job_settings(args))
        result = customer_etl(spark, args.input_path, args.output_path, args.stats_path, args.run_ts, args.format)
        print(f"wrote {result.detail_rows} detail rows to {result.detail_path}; statistics in {result.stats_path}")
        return 0
    except Exception as exc:
        print(f"customer ETL failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if active is None and spark:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
