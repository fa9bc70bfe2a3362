"""City-keyed reports.

City keys fold case, surrounding white space and Unicode composition. The key
needs Unicode normalisation, which is evaluated in the JVM through ICU. To keep
that call off the per-row path, each report first aggregates by the city text
as landed (partial aggregates combine map-side), then keys the few distinct
spellings and merges their partial results per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.bands import SALARY_BOUNDS, SALARY_LABELS, age_category, band
from lakesmith.functions.numbers import parse_number
from lakesmith.functions.stamps import month_label
from lakesmith.functions.text import city_key
from lakesmith.operators.aggregates import merge_stats, partial_stats
from lakesmith.operators.customers import current_rows
from lakesmith.operators.drops import dedup_lines, latest_tries


def city_name_variants(rows: DataFrame) -> DataFrame:
    """Per city key: distinct raw spellings and rows; NULL and empty keys left out."""
    per_text = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_text.withColumn("city_key", city_key("city")).filter(F.col("city_key").isNotNull())
    return keyed.groupBy("city_key").agg(
        F.count("city").alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )


def keyed_city_stats(
    rows: DataFrame, extra_keys: tuple[str, ...] = (), count_name: str = "customer_count"
) -> DataFrame:
    """Salary statistics per (extra key columns, city key, age band)."""
    partial = partial_stats(
        rows,
        [*extra_keys, F.col("city").alias("raw_city"), age_category("age").alias("age_category")],
        parse_number("salary"),
        count_name,
    )
    keyed = partial.withColumn("city", city_key("raw_city"))
    return merge_stats(keyed, [*extra_keys, "city", "age_category"], count_name)


def current_city_stats(rows: DataFrame) -> DataFrame:
    """Statistics per normalised city and age band over current customers, one
    row per customer."""
    return keyed_city_stats(current_rows(rows, ("age", "city", "salary"))).select(
        "city", "age_category", "customer_count", "avg_salary", "min_salary", "max_salary"
    )


def monthly_city_stats(rows: DataFrame) -> DataFrame:
    """Statistics per drop month, normalised city and age band over
    de-duplicated rows (highest tries, repeated lines once)."""
    lines = dedup_lines(latest_tries(rows)).withColumn("year_month", month_label("drop_date"))
    stats = keyed_city_stats(lines, extra_keys=("year_month",), count_name="row_count")
    return stats.select("year_month", "city", "age_category", "row_count", "avg_salary", "min_salary", "max_salary")


def city_band_cube(rows: DataFrame) -> DataFrame:
    """Current customers and their mean salary by normalised city, age band and salary
    band, with all subtotals and the grand total. ``level`` names the columns a row is
    grouped by, so that a city without a name differs from all cities together."""
    by = ["city", "age_category", "salary_category"]
    salary = parse_number("salary")
    bands = [age_category("age").alias("age_category"), band(salary, SALARY_BOUNDS, SALARY_LABELS).alias("salary_category")]
    partial = partial_stats(current_rows(rows, ("age", "city", "salary")), [F.col("city").alias("raw_city"), *bands], salary)
    grouped = partial.withColumn("city", city_key("raw_city")).cube(*by)
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by])
    return grouped.agg(
        level.alias("level"), F.sum("customer_count").alias("customers"), (F.sum("_sum") / F.sum("_n")).alias("avg_salary")
    ).select("level", *by, "customers", "avg_salary")


def band_crosstab(rows: DataFrame) -> DataFrame:
    """Current customers per normalised city, age band and salary band."""
    cur = current_rows(rows, ("age", "city", "salary"))
    per_text = cur.groupBy(
        F.col("city").alias("raw_city"),
        age_category("age").alias("age_category"),
        band(parse_number("salary"), SALARY_BOUNDS, SALARY_LABELS).alias("salary_category"),
    ).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_text.withColumn("city", city_key("raw_city"))
    return keyed.groupBy("city", "age_category", "salary_category").agg(
        F.sum("n").cast("bigint").alias("customers")
    )
