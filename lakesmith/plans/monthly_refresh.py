"""Monthly rebuild of the detail table.

Each run enriches one drop month's landed rows as the customer ETL job does
(year_month is the drop month here, not the run clock) and replaces only the
(city, year_month) partitions it writes, using dynamic partition overwrite.
Runs may come in any order and any month may be rerun: a rerun writes the same
partitions again, so the table never holds duplicates or gaps.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith import tables
from lakesmith.functions.numbers import parse_id
from lakesmith.functions.stamps import in_month, month_label
from lakesmith.operators.enrich import enrich_customers
from lakesmith.plans.settings import RUN_TS
from lakesmith.plans.sql_parts import customer_id
from lakesmith.session import add_store_options, build_session, job_settings, new_run_dir
from lakesmith.sinks.tables import write_table
from lakesmith.sources.parquet import read_table

PARTITIONS = ("city", "year_month")
DETAIL_SCHEMA = T.StructType(
    [
        *tables.CUSTOMER_ROWS_SCHEMA.fields,
        T.StructField("age_category", T.StringType()),
        T.StructField("salary_category", T.StringType()),
        T.StructField("processed_date", T.TimestampType()),
        T.StructField("year_month", T.StringType()),
    ]
)


def refresh_month(
    rows: DataFrame, month: str, detail_path: str, run_ts: str | dt.datetime | None = None, fmt: str = "parquet"
) -> None:
    """Rebuild the partitions of drop month ``month`` (``yyyy-MM``)."""
    month_rows = rows.filter(in_month("drop_date", month))
    detail = enrich_customers(month_rows, run_ts).withColumn("year_month", month_label("drop_date"))
    write_table(detail, detail_path, fmt, partition_by=PARTITIONS, partition_overwrite="dynamic")


def drop_months(rows: DataFrame) -> list[str]:
    """The drop months present, as ``yyyy-MM`` (one small aggregate)."""
    return sorted(r[0] for r in rows.select(month_label("drop_date")).distinct().collect())


def detail_summary(detail: DataFrame) -> DataFrame:
    """Rows and distinct valid customer ids per (city, year_month)."""
    return detail.groupBy("city", "year_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(parse_id("id")).alias("customers")
    )


def monthly_detail_refresh(
    spark: SparkSession, tables_dir: str, order: Sequence[int] | None = None, run_ts: str = RUN_TS
) -> DataFrame:
    """Rebuild every drop month in a scrambled order, rerunning some months,
    then summarise the final table per (city, year_month)."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    months = drop_months(rows)
    path = new_run_dir(spark, "monthly-refresh")
    sequence = [months[i % len(months)] for i in (order or [])] or (months[1::2] + months[0::2] + months[:2])
    for month in sequence:
        refresh_month(rows, month, path, run_ts)
    return detail_summary(read_table(spark, path, schema=DETAIL_SCHEMA))


# Reference SQL (DuckDB, over the landed rows): the final table's summary.
MONTHLY_DETAIL_REFRESH_SQL = f"""SELECT NULLIF(city, '') AS city, strftime(drop_date, '%Y-%m') AS year_month, count(*) AS row_count,
       count(DISTINCT {customer_id()}) AS customers
FROM customer_rows GROUP BY 1, 2"""


def main(argv: list[str] | None = None) -> int:
    """Command line: rebuild one or more drop months of the detail table."""
    parser = argparse.ArgumentParser(description="Rebuild drop months of the customer detail table")
    parser.add_argument("--rows-path", required=True, help="table of landed customer rows")
    parser.add_argument("--detail-path", required=True, help="detail table folder")
    parser.add_argument("--month", action="append", required=True, help="drop month yyyy-MM (repeatable)")
    parser.add_argument("--run-ts", default=None, help="processing stamp (default: the clock)")
    add_store_options(parser)
    args = parser.parse_args(argv)
    active = spark = SparkSession.getActiveSession()
    try:
        spark = spark or build_session("monthly-detail-refresh", conf=job_settings(args))
        rows = read_table(spark, args.rows_path)
        for month in args.month:
            refresh_month(rows, month, args.detail_path, args.run_ts, args.format)
            print(f"rebuilt {month} in {args.detail_path}")
        return 0
    except Exception as exc:
        print(f"monthly refresh failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if active is None and spark:
            spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
