"""The daily schedule as one rerunnable Spark job.

For drop date D: land the drop's rows (highest try of each file) as one CSV
file with a header in the raw zone, run the customer ETL job on it with the
run's stamp, then check that the detail table has rows. A rerun of the same
day replaces the landing file and both tables, so it gives the same result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith import tables
from lakesmith.operators.drops import latest_tries
from lakesmith.operators.quality import OutputCheckFailed, table_report
from lakesmith.plans.customer_etl import customer_etl
from lakesmith.plans.settings import DAILY_DROP_DATE, DAILY_RUN_TS
from lakesmith.plans.sql_parts import age_band, kept_rows
from lakesmith.session import add_store_options, build_session, job_settings, new_run_dir
from lakesmith.sinks.csv import write_csv
from lakesmith.sources.parquet import read_table
from lakesmith.tables import CUSTOMER_FIELDS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("drop_date", T.DateType()),
        T.StructField("files", T.LongType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("detail_rows", T.LongType()),
        T.StructField("stats_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def lake_paths(lake_root: str, drop_date: dt.date) -> dict[str, str]:
    root = lake_root.rstrip("/")
    return {
        "landing": f"{root}/raw/customers/{drop_date.isoformat()}",
        "detail": f"{root}/processed/customers_processed",
        "stats": f"{root}/processed/city_statistics",
    }


def run_day(
    spark: SparkSession,
    rows: DataFrame,
    drop_date: dt.date,
    run_ts: str | dt.datetime | None,
    lake_root: str,
    fail_on_empty: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Land, process and check one drop date; returns a one-row run report.

    Raises ``OutputCheckFailed`` when the detail table has no rows (after
    writing the report's figures) unless ``fail_on_empty`` is false.
    """
    paths = lake_paths(lake_root, drop_date)
    day = latest_tries(rows.filter(F.col("drop_date") == F.lit(drop_date)))
    broken = F.concat_ws("", *CUSTOMER_FIELDS).rlike(r"[\r\n]")
    figures = day.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("object_key").alias("files"), F.count_if(broken).alias("broken")).first()
    input_rows, files = int(figures["n"]), int(figures["files"])
    if fail_on_empty and not input_rows:
        raise OutputCheckFailed(f"daily run for {drop_date}: no rows have landed; the tables stay as they are")
    if figures["broken"]:
        raise ValueError(f"daily run for {drop_date}: {figures['broken']} rows hold a line break, which a CSV line cannot")
    # One landing file for the day: a single writer task after a parallel plan.
    write_csv(day.select(*CUSTOMER_FIELDS), paths["landing"], files=1)
    result = customer_etl(spark, paths["landing"], paths["detail"], paths["stats"], run_ts=run_ts, fmt=fmt)
    stats_rows = result.stats.count()
    check = table_report(spark, paths["detail"], fmt).first()
    detail_rows, passed = int(check["rows"]), bool(check["passed"])
    report = spark.createDataFrame([(drop_date, files, input_rows, detail_rows, stats_rows, passed)], REPORT_SCHEMA)
    if detail_rows != input_rows:
        raise OutputCheckFailed(f"daily run for {drop_date}: {input_rows} rows came in, the detail table has {detail_rows}")
    if fail_on_empty and not passed:
        raise OutputCheckFailed(f"daily run for {drop_date}: the detail table has no rows")
    return report


def daily_customer_run(
    spark: SparkSession,
    tables_dir: str,
    drop_date: dt.date = DAILY_DROP_DATE,
    run_ts: str = DAILY_RUN_TS,
) -> DataFrame:
    """The daily run for one drop date, in a fresh lake folder; run twice to
    show that a rerun of the same day gives the same report and tables."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    lake_root = new_run_dir(spark, "daily-run")
    run_day(spark, rows, drop_date, run_ts, lake_root)
    return run_day(spark, rows, drop_date, run_ts, lake_root)


# Reference SQL (DuckDB, over the landed rows): the report of the daily run.
DAILY_CUSTOMER_RUN_SQL = f"""SELECT DATE '2024-06-14' AS drop_date, count(DISTINCT object_key) AS files, count(*) AS input_rows,
       count(*) AS detail_rows,
       (SELECT count(*) FROM (SELECT DISTINCT NULLIF(city, ''), {age_band()}
                              FROM {kept_rows("(SELECT * FROM customer_rows WHERE drop_date = DATE '2024-06-14')")})) AS stats_rows,
       count(*) > 0 AS passed
FROM {kept_rows("(SELECT * FROM customer_rows WHERE drop_date = DATE '2024-06-14')")}"""


def main(argv: list[str] | None = None) -> int:
    """Command line for a scheduler: one drop date per call; non-zero exit on failure."""
    parser = argparse.ArgumentParser(description="Daily customer run: land, process and check one drop date")
    parser.add_argument("--rows-path", required=True, help="table of landed customer rows")
    parser.add_argument("--drop-date", required=True, help="drop date, YYYY-MM-DD")
    parser.add_argument("--lake-root", required=True, help="root of the lake (raw/ and processed/ below it)")
    parser.add_argument("--run-ts", default=None, help="processing stamp (default: the clock)")
    add_store_options(parser)
    args = parser.parse_args(argv)
    active = spark = SparkSession.getActiveSession()
    try:
        spark = spark or build_session("daily-customer-run", conf=job_settings(args))
        rows = read_table(spark, args.rows_path)
        day = dt.date.fromisoformat(args.drop_date)
        report = run_day(spark, rows, day, args.run_ts, args.lake_root, fmt=args.format).first()
        print(f"daily run {day}: {report['detail_rows']} detail rows from {report['files']} files")
        return 0
    except Exception as exc:
        print(f"daily run failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if active is None and spark:
            spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
