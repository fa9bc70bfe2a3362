"""Reports over the landed customer rows.

Each function reads ``customer_rows`` from a tables folder. Row-level reports
keep the row key (object_key, line_no) so results can be joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmith import tables
from lakesmith.functions.bands import age_category, salary_category
from lakesmith.functions.stamps import run_stamp, utc_month
from lakesmith.operators import aggregates, approx, cities, customers, drops, duplicates, quality, segments
from lakesmith.operators.enrich import enrich_customers as enrich
from lakesmith.plans.settings import AS_OF, PREVIEW_ROWS, RUN_TS
from lakesmith.plans import sql_parts as sql

ROW_KEY = ("object_key", "line_no")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's age band."""
    return _rows(spark, tables_dir).select(*ROW_KEY, age_category("age").alias("age_category"))


def salary_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's salary band."""
    return _rows(spark, tables_dir).select(*ROW_KEY, salary_category("salary").alias("salary_category"))


def processed_stamp(spark: SparkSession, tables_dir: str, run_ts: str | None = RUN_TS) -> DataFrame:
    """Each landed row stamped with the processing instant."""
    return _rows(spark, tables_dir).select(*ROW_KEY, run_stamp(run_ts).alias("processed_date"))


def year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC landing month of each row as ``yyyy-MM``."""
    return _rows(spark, tables_dir).select(*ROW_KEY, utc_month("landed_at").alias("year_month"))


def enrich_customers(spark: SparkSession, tables_dir: str, run_ts: str | None = RUN_TS) -> DataFrame:
    """Every landed row and column with both bands, the stamp and its month."""
    return enrich(_rows(spark, tables_dir), run_ts)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of landed rows."""
    return aggregates.row_count(_rows(spark, tables_dir), "rows")


def city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per city as landed and age band, over every landed row."""
    rows = _rows(spark, tables_dir).select("city", "age", "salary")
    banded = rows.withColumn("age_category", age_category("age"))
    return aggregates.city_stats(banded)


def preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` landed rows by (object_key, line_no)."""
    return quality.preview(_rows(spark, tables_dir), n, list(ROW_KEY))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows as stored in their Parquet folder."""
    return _rows(spark, tables_dir)


def drop_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows without re-landed files and repeated lines."""
    return drops.drop_dedup(_rows(spark, tables_dir))


def drop_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows per landed file."""
    return drops.drop_row_counts(_rows(spark, tables_dir))


def late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed after the day they are for."""
    return drops.late_drops(_rows(spark, tables_dir))


def daily_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, retried files, rows and distinct customers per drop date."""
    return drops.daily_landing_volume(_rows(spark, tables_dir))


def retry_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retried drops and whether every try re-sent the same lines."""
    return drops.retry_consistency(_rows(spark, tables_dir))


def repeated_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files holding repeated lines, with the repeats de-duplication removes."""
    return drops.repeated_lines_by_file(_rows(spark, tables_dir))


def tier_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per drop month and loyalty tier since tiers were added."""
    return drops.tier_mix_by_month(_rows(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, unparsable and distinct values per landed text column."""
    return quality.column_profile(_rows(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows and files per drop date and reason."""
    return quality.quarantine_summary(_rows(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings and rows per normalised city."""
    return cities.city_name_variants(_rows(spark, tables_dir))


def current_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per normalised city and age band over current customers."""
    return cities.current_city_stats(_rows(spark, tables_dir))


def monthly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per drop month, normalised city and age band."""
    return cities.monthly_city_stats(_rows(spark, tables_dir))


def band_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers per normalised city, age band and salary band."""
    return cities.band_crosstab(_rows(spark, tables_dir))


def customer_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The current-customer table as it stood at ``as_of``."""
    return customers.snapshot_as_of(_rows(spark, tables_dir), as_of)


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per normalised city."""
    return approx.approx_distinct_customers_by_city(_rows(spark, tables_dir))


def approx_salary_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile salary per normalised city."""
    return approx.approx_salary_quantiles_by_city(_rows(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories holding at least one percent of the input records."""
    return approx.frequent_categories(tables.load(spark, tables_dir, tables.INPUT_RECORDS))


def category_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records per category as stored."""
    return aggregates.count_by(tables.load(spark, tables_dir, tables.INPUT_RECORDS), "category")




def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers who seem to be one person under several numbers."""
    return duplicates.duplicate_customers(_rows(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers in five segments of similar age and salary."""
    return segments.customer_segments(_rows(spark, tables_dir))


def city_band_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts and mean salaries by city and bands, with all subtotals."""
    return cities.city_band_cube(_rows(spark, tables_dir))


def version_at_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was on record for each customer when it was deleted."""
    return customers.version_at_deletion(_rows(spark, tables_dir), tables.load(spark, tables_dir, tables.CUSTOMER_DELETES))


# Reference SQL (DuckDB, over views named like the tables) stating what each
# report returns; the tests compare the reports with it.

AGE_BAND_SQL = f"SELECT object_key, line_no, {sql.age_band()} AS age_category FROM customer_rows"
SALARY_BAND_SQL = f"SELECT object_key, line_no, {sql.salary_band()} AS salary_category FROM customer_rows"
PROCESSED_STAMP_SQL = "SELECT object_key, line_no, TIMESTAMPTZ '2024-01-15 12:00:00+00' AS processed_date FROM customer_rows"
YEAR_MONTH_SQL = "SELECT object_key, line_no, strftime(timezone('UTC', landed_at), '%Y-%m') AS year_month FROM customer_rows"
ENRICH_CUSTOMERS_SQL = f"""SELECT *, {sql.age_band()} AS age_category, {sql.salary_band()} AS salary_category,
       TIMESTAMPTZ '2024-01-15 12:00:00+00' AS processed_date, '2024-01' AS year_month
FROM customer_rows"""
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM customer_rows"
CITY_STATS_SQL = sql.city_stats_sql()
CATEGORY_COUNT_SQL = "SELECT category, count(*) AS count FROM input_records GROUP BY 1"
PREVIEW_SQL = "SELECT * FROM customer_rows ORDER BY object_key, line_no LIMIT 10"
PARQUET_SCAN_SQL = "SELECT * FROM customer_rows"
DROP_DEDUP_SQL = f"""SELECT object_key, min(line_no) AS line_no, id, name, age, city, salary, tier
FROM {sql.kept_rows()} GROUP BY object_key, id, name, age, city, salary, tier"""
DROP_ROW_COUNTS_SQL = """SELECT object_key, max(drop_date) AS drop_date, count(*) AS rows, max(line_no) AS max_line_no
FROM customer_rows GROUP BY object_key"""
LATE_DROPS_SQL = f"""SELECT * FROM (
  SELECT object_key, max(drop_date) AS drop_date, max(landed_at) AS landed_at,
         CAST(date_diff('day', max(drop_date), {sql.utc_date('max(landed_at)')}) AS INT) AS days_late,
         count(*) AS rows
  FROM customer_rows GROUP BY object_key) WHERE days_late > 0"""
DAILY_LANDING_VOLUME_SQL = f"""SELECT drop_date, count(DISTINCT object_key) AS files,
       count(DISTINCT CASE WHEN {sql.TRY_NO} > 1 THEN object_key END) AS retried_files,
       count(*) AS rows, count(DISTINCT {sql.customer_id()}) AS customers
FROM customer_rows GROUP BY drop_date"""
RETRY_CONSISTENCY_SQL = f"""SELECT drop, max(drop_date) AS drop_date, count(*) AS tries, min(rows) AS min_rows, max(rows) AS max_rows,
       count(DISTINCT (rows, fp)) = 1 AS consistent
FROM (SELECT object_key, {sql.DROP_KEY} AS drop, max(drop_date) AS drop_date, count(*) AS rows,
             bit_xor(hash(line_no, id, name, age, city, salary, tier)) AS fp
      FROM customer_rows GROUP BY object_key)
GROUP BY drop HAVING count(*) > 1"""
REPEATED_LINES_BY_FILE_SQL = """SELECT object_key, sum(n) AS rows, count(*) AS distinct_lines, sum(n) - count(*) AS repeated_lines
FROM (SELECT object_key, count(*) AS n FROM customer_rows GROUP BY object_key, id, name, age, city, salary, tier)
GROUP BY object_key HAVING sum(n) > count(*)"""
TIER_MIX_BY_MONTH_SQL = f"""SELECT strftime(drop_date, '%Y-%m') AS year_month, NULLIF(lower({sql.trimmed('tier')}), '') AS tier,
       count(*) AS rows
FROM {sql.kept_rows("(SELECT * FROM customer_rows WHERE drop_date >= DATE '2024-07-01')")} GROUP BY 1, 2"""


def _profile_part(name: str, pattern: str | None) -> str:
    t = sql.trimmed(name)
    invalid = f"count(*) FILTER (WHERE {t} <> '' AND NOT regexp_full_match({t}, {pattern}))" if pattern else "0"
    return f"""SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS null_count,
       count(*) FILTER (WHERE {name} IS NOT NULL AND {t} = '') AS blank_count,
       CAST({invalid} AS BIGINT) AS invalid_count, count(DISTINCT {name}) AS distinct_values
FROM customer_rows"""


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(n, p)
    for n, p in [("id", sql.ID_RE), ("name", None), ("age", sql.NUMBER_RE), ("city", None), ("salary", sql.NUMBER_RE), ("tier", None)]
)
QUARANTINE_SUMMARY_SQL = f"""SELECT drop_date, reason, count(*) AS rows, count(DISTINCT object_key) AS files
FROM (SELECT drop_date, object_key, {sql.rejection_reason()} AS reason FROM customer_rows)
WHERE reason IS NOT NULL GROUP BY 1, 2"""
CITY_NAME_VARIANTS_SQL = f"""SELECT ck AS city_key, count(DISTINCT city) AS variants, count(*) AS rows
FROM (SELECT city, {sql.city_key()} AS ck FROM customer_rows) WHERE ck IS NOT NULL GROUP BY ck"""
CURRENT_CITY_STATS_SQL = f"""SELECT {sql.city_key()} AS city, {sql.age_band()} AS age_category, count(*) AS customer_count,
       avg({sql.number('salary')}) AS avg_salary, min({sql.number('salary')}) AS min_salary,
       max({sql.number('salary')}) AS max_salary
FROM {sql.current_rows()} GROUP BY 1, 2"""
MONTHLY_CITY_STATS_SQL = f"""SELECT strftime(drop_date, '%Y-%m') AS year_month, {sql.city_key()} AS city, {sql.age_band()} AS age_category,
       count(*) AS row_count, avg({sql.number('salary')}) AS avg_salary, min({sql.number('salary')}) AS min_salary,
       max({sql.number('salary')}) AS max_salary
FROM (SELECT DISTINCT object_key, drop_date, id, name, age, city, salary, tier FROM {sql.kept_rows()})
GROUP BY 1, 2, 3"""
BAND_CROSSTAB_SQL = f"""SELECT {sql.city_key()} AS city, {sql.age_band()} AS age_category, {sql.salary_band()} AS salary_category,
       count(*) AS customers
FROM {sql.current_rows()} GROUP BY 1, 2, 3"""
CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""SELECT cid AS id, name, age, city, salary, tier, drop_date
FROM {sql.current_rows("(SELECT * FROM customer_rows WHERE landed_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00')")}"""
DUPLICATE_CUSTOMERS_SQL = f"""WITH keyed AS (
  SELECT cid, {sql.city_key()} AS ck, {sql.number('age')} AS a,
         list_aggregate(list_sort(list_filter(regexp_split_to_array(lower(nfc_normalize(name)), '[, \\t\\n\\r\\f\\v]+'), lambda w: w <> '')), 'string_agg', ' ') AS nk
  FROM {sql.current_rows()}),
runs AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY nk, ck ORDER BY a, cid ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, COALESCE(a - lag(a) OVER (PARTITION BY nk, ck ORDER BY a, cid) > 1, true) AS begins
        FROM keyed WHERE nk <> '' AND ck IS NOT NULL AND a IS NOT NULL))
SELECT cid AS id, group_id FROM (
  SELECT cid, min(cid) OVER (PARTITION BY nk, ck, run) AS group_id, count(*) OVER (PARTITION BY nk, ck, run) AS n FROM runs)
WHERE n > 1"""
CITY_BAND_CUBE_SQL = f"""SELECT concat_ws(',', CASE WHEN grouping(c) = 0 THEN 'city' END, CASE WHEN grouping(a) = 0 THEN 'age_category' END,
                 CASE WHEN grouping(s) = 0 THEN 'salary_category' END) AS level,
       c AS city, a AS age_category, s AS salary_category, count(*) AS customers, avg(n) AS avg_salary
FROM (SELECT {sql.city_key()} AS c, {sql.age_band()} AS a, {sql.salary_band()} AS s, {sql.number('salary')} AS n FROM {sql.current_rows()})
GROUP BY CUBE (c, a, s)"""
