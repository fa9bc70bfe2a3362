"""Reports over the object store listing (and its link to the landed rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmith import tables
from lakesmith.operators import listing
from lakesmith.plans.settings import INVENTORY_PREFIX
from lakesmith.sources.inventory import file_inventory as inventory


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.LAKE_OBJECTS)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)


def file_inventory(spark: SparkSession, tables_dir: str, prefix: str = INVENTORY_PREFIX) -> DataFrame:
    """Objects, bytes and data files under ``prefix``, per bucket."""
    return inventory(_objects(spark, tables_dir), prefix)


def storage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and markers per bucket and zone."""
    return listing.storage_by_zone(_objects(spark, tables_dir))


def daily_storage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and objects written per day and zone, with running totals."""
    return listing.daily_storage_growth(_objects(spark, tables_dir))


def detail_partition_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-table partition values recovered from listed file keys."""
    return listing.detail_partition_values(_objects(spark, tables_dir))


def small_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-table partitions and their small files, per bucket."""
    return listing.small_file_report(_objects(spark, tables_dir))


def empty_drop_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed raw drop files that delivered no rows."""
    return listing.empty_drop_objects(_objects(spark, tables_dir), _rows(spark, tables_dir))


def unlisted_drop_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that the listing does not show."""
    return listing.unlisted_drop_objects(_rows(spark, tables_dir), _objects(spark, tables_dir))


def output_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail table's objects per bucket; raises when a bucket has none."""
    return listing.output_check(_objects(spark, tables_dir))


def stats_output_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail and statistics objects per bucket; raises when either is missing."""
    return listing.stats_output_check(_objects(spark, tables_dir))


# Reference SQL (DuckDB, over views named like the tables) stating what each
# report returns; the tests compare the reports with it.
_OBJECTS = "(SELECT bucket, key, any_value(size_bytes) AS size_bytes, any_value(last_modified) AS last_modified FROM lake_objects GROUP BY bucket, key)"
_DETAIL = "processed/customers_processed/"

FILE_INVENTORY_SQL = f"""SELECT bucket, count(*) AS objects, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE ends_with(key, '.parquet')) AS data_files
FROM {_OBJECTS} WHERE starts_with(key, '{_DETAIL}') GROUP BY bucket"""
STORAGE_BY_ZONE_SQL = f"""SELECT bucket, split_part(key, '/', 1) AS zone, count(*) AS objects, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS markers
FROM {_OBJECTS} GROUP BY 1, 2"""
DAILY_STORAGE_GROWTH_SQL = f"""SELECT *, CAST(sum(total_bytes) OVER (PARTITION BY bucket, zone ORDER BY day) AS BIGINT) AS cumulative_bytes
FROM (SELECT bucket, split_part(key, '/', 1) AS zone, CAST(timezone('UTC', last_modified) AS DATE) AS day,
             count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
      FROM {_OBJECTS} GROUP BY 1, 2, 3)"""
DETAIL_PARTITION_VALUES_SQL = f"""SELECT bucket,
       CASE WHEN substr(p[1], 6) = '__HIVE_DEFAULT_PARTITION__' THEN NULL ELSE replace(substr(p[1], 6), '%2F', '/') END AS city,
       substr(p[2], 12) AS year_month, count(*) AS files
FROM (SELECT bucket, string_split(substr(key, {len(_DETAIL) + 1}), '/') AS p FROM {_OBJECTS}
      WHERE starts_with(key, '{_DETAIL}') AND ends_with(key, '.parquet'))
WHERE len(p) >= 3 AND starts_with(p[1], 'city=') AND starts_with(p[2], 'year_month=')
GROUP BY 1, 2, 3"""
SMALL_FILE_REPORT_SQL = f"""SELECT bucket, regexp_extract(substr(key, {len(_DETAIL) + 1}), '^(.*)/[^/]*$', 1) AS partition,
       count(*) AS files, sum(size_bytes) AS total_bytes, count(*) FILTER (WHERE size_bytes < 1048576) AS small_files
FROM {_OBJECTS} WHERE starts_with(key, '{_DETAIL}') AND ends_with(key, '.parquet') GROUP BY 1, 2"""
EMPTY_DROP_OBJECTS_SQL = f"""SELECT bucket, key, size_bytes FROM {_OBJECTS}
WHERE starts_with(key, 'raw/customers/') AND ends_with(key, '.csv')
  AND 's3a://' || bucket || '/' || key NOT IN (SELECT object_key FROM customer_rows)"""
UNLISTED_DROP_OBJECTS_SQL = """SELECT object_key, count(*) AS rows FROM customer_rows
WHERE object_key NOT IN (SELECT 's3a://' || bucket || '/' || key FROM lake_objects) GROUP BY 1"""
OUTPUT_CHECK_SQL = f"""SELECT bucket, objects, objects > 0 AS passed FROM (
  SELECT bucket, count(*) FILTER (WHERE starts_with(key, '{_DETAIL}')) AS objects FROM {_OBJECTS} GROUP BY 1)"""
STATS_OUTPUT_CHECK_SQL = f"""SELECT bucket, detail_objects, stats_objects, detail_objects > 0 AND stats_objects > 0 AS passed FROM (
  SELECT bucket, count(*) FILTER (WHERE starts_with(key, '{_DETAIL}')) AS detail_objects,
         count(*) FILTER (WHERE starts_with(key, 'processed/city_statistics/')) AS stats_objects
  FROM {_OBJECTS} GROUP BY 1)"""
