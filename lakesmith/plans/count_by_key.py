"""Template job: count a Parquet folder's rows by one column and write the counts.

Run it with ``python -m lakesmith.plans.count_by_key --input-path ... --output-path ... --key ...``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from lakesmith import tables
from lakesmith.operators.aggregates import count_by
from lakesmith.session import build_session, new_run_dir, store_settings
from lakesmith.sinks.tables import write_table
from lakesmith.sources.parquet import read_table


def count_by_key(spark: SparkSession, input_path: str, output_path: str, key: str) -> DataFrame:
    """Replace ``output_path`` with the rows per value of ``key``, exactly as stored.

    Fails before it writes when there is no such column or one path holds the other.
    """
    rows = read_table(spark, input_path)
    if key not in rows.columns:
        raise ValueError(f"{input_path} has no column {key}")
    write_table(count_by(rows, key), output_path, inputs=[input_path])
    return read_table(spark, output_path)


def count_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer rows per city as stored; run twice, the second run replaces the first."""
    source, output = tables.table_path(tables_dir, tables.CUSTOMER_ROWS), new_run_dir(spark, "count-by-key")
    count_by_key(spark, source, output, "city")
    return count_by_key(spark, source, output, "city")


# Reference SQL (DuckDB, over the landed rows).
CUSTOMERS_BY_CITY_SQL = "SELECT city, count(*) AS count FROM customer_rows GROUP BY 1"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Count a Parquet folder's rows by one column")
    parser.add_argument("--input-path", required=True)
    parser.add_argument("--output-path", required=True)
    parser.add_argument("--key", required=True, help="column to count by")
    parser.add_argument("--endpoint", default=None, help="S3-compatible store; credentials come from the environment")
    args = parser.parse_args(argv)
    active = SparkSession.getActiveSession()
    try:
        spark = active or build_session("count-by-key", conf=store_settings(args.endpoint))
        groups = count_by_key(spark, args.input_path, args.output_path, args.key).count()
        print(f"wrote {groups} counts to {args.output_path}")
        return 0
    except Exception as exc:
        print(f"count by key failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if active is None and SparkSession.getActiveSession():
            SparkSession.getActiveSession().stop()


if __name__ == "__main__":
    sys.exit(main())
