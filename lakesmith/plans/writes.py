"""Reports that exercise the table writes: each writes into a fresh folder
under the shared folder, replaces it as the write rules say, and returns what
it reads back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith import tables
from lakesmith.functions.bands import age_category
from lakesmith.functions.stamps import month_label
from lakesmith.operators.aggregates import city_stats, count_by
from lakesmith.plans.sql_parts import city_stats_sql
from lakesmith.session import new_run_dir
from lakesmith.sinks.csv import write_csv
from lakesmith.sinks.tables import write_table
from lakesmith.sources.csv import CUSTOMER_CSV_SCHEMA, read_landed_csv
from lakesmith.sources.parquet import read_table
from lakesmith.tables import CUSTOMER_FIELDS

# Drop dates of the two months written by the partitioned overwrite.
FIRST_MONTH = (dt.date(2024, 5, 1), dt.date(2024, 6, 1))
SECOND_MONTH = (dt.date(2024, 6, 1), dt.date(2024, 7, 1))
# Drop date from which landed files carry the tier column.
TIER_SINCE = dt.date(2024, 7, 1)
TIER_UNTIL = dt.date(2024, 8, 1)


def _between(df: DataFrame, bounds: tuple[dt.date, dt.date]) -> DataFrame:
    lo, hi = bounds
    return df.filter((F.col("drop_date") >= F.lit(lo)) & (F.col("drop_date") < F.lit(hi)))


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all input records, then replace them with the even record ids."""
    records = tables.load(spark, tables_dir, tables.INPUT_RECORDS)
    path = new_run_dir(spark, "parquet-overwrite")
    write_table(records, path)
    write_table(records.filter(F.col("record_id") % 2 == 0), path)
    return read_table(spark, path)


def partitioned_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write May's drops, then June's, laid out by city and year_month; the
    second write replaces the whole table. Rows per partition read back."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    path = new_run_dir(spark, "partitioned-overwrite")
    for bounds in (FIRST_MONTH, SECOND_MONTH):
        month = _between(rows, bounds).withColumn("year_month", month_label("drop_date"))
        write_table(month, path, partition_by=("city", "year_month"), partition_overwrite="static")
    schema = T.StructType([*tables.CUSTOMER_ROWS_SCHEMA.fields, T.StructField("year_month", T.StringType())])
    back = read_table(spark, path, schema=schema)
    return back.groupBy("city", "year_month").agg(F.count(F.lit(1)).alias("row_count"))


def schema_merge_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write (object_key, line_no, id, name) of the first half year, then
    replace the rows with (object_key, line_no, id, tier) of July under schema
    merging: ``tier`` is added and ``name`` stays, reading as NULL."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    path = new_run_dir(spark, "schema-merge")
    first = rows.filter(F.col("drop_date") < F.lit(TIER_SINCE)).select("object_key", "line_no", "id", "name")
    write_table(first, path)
    july = _between(rows, (TIER_SINCE, TIER_UNTIL)).select("object_key", "line_no", "id", "tier")
    write_table(july, path, schema_mode="merge")
    return read_table(spark, path).select("object_key", "line_no", "id", "name", "tier")


def _landed_stats(rows: DataFrame) -> DataFrame:
    return city_stats(rows.select("city", "salary", age_category("age").alias("age_category")))


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first half year's statistics, then replace them with the
    statistics of all rows under schema enforcement."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    path = new_run_dir(spark, "table-overwrite")
    write_table(_landed_stats(rows.filter(F.col("drop_date") < F.lit(TIER_SINCE))), path, schema_mode="enforce")
    write_table(_landed_stats(rows), path, schema_mode="enforce")
    return read_table(spark, path)


def csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the text fields as CSV (twice, the second replacing the first) and
    read them back under the text schema."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS).select(*CUSTOMER_FIELDS)
    path = new_run_dir(spark, "csv-write")
    write_csv(rows, path)
    write_csv(rows, path)
    return read_landed_csv(spark, path, CUSTOMER_CSV_SCHEMA, source_column=None, recursive=False)


def notebook_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the people table to a Parquet folder (twice, replacing it) and read it back."""
    people = tables.load(spark, tables_dir, tables.SAMPLE_PEOPLE)
    path = new_run_dir(spark, "notebook")
    write_table(people, path)
    write_table(people, path)
    return read_table(spark, path).select("id", "name", "age")


def category_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the input Parquet folder, count rows per category and replace the
    output Parquet folder with the counts (run twice); return the output."""
    input_path = tables.table_path(tables_dir, tables.INPUT_RECORDS)
    output = new_run_dir(spark, "category-count")
    for _ in range(2):
        counts = count_by(read_table(spark, input_path), "category")
        write_table(counts, output, inputs=[input_path])
    return read_table(spark, output)


# Reference SQL (DuckDB, over views named like the tables) stating what each
# write report reads back; the tests compare the reports with it.
PARQUET_OVERWRITE_SQL = "SELECT * FROM input_records WHERE record_id % 2 = 0"
PARTITIONED_OVERWRITE_SQL = """SELECT NULLIF(city, '') AS city, strftime(drop_date, '%Y-%m') AS year_month, count(*) AS row_count
FROM customer_rows WHERE drop_date >= DATE '2024-06-01' AND drop_date < DATE '2024-07-01' GROUP BY 1, 2"""
SCHEMA_MERGE_OVERWRITE_SQL = """SELECT object_key, line_no, id, CAST(NULL AS VARCHAR) AS name, tier
FROM customer_rows WHERE drop_date >= DATE '2024-07-01' AND drop_date < DATE '2024-08-01'"""
TABLE_OVERWRITE_SQL = city_stats_sql()
CSV_WRITE_SQL = """SELECT NULLIF(id, '') AS id, NULLIF(name, '') AS name, NULLIF(age, '') AS age,
       NULLIF(city, '') AS city, NULLIF(salary, '') AS salary, NULLIF(tier, '') AS tier
FROM customer_rows"""
NOTEBOOK_ROUND_TRIP_SQL = "SELECT id, name, age FROM sample_people"
CATEGORY_COUNT_JOB_SQL = "SELECT category, count(*) AS count FROM input_records GROUP BY 1"
