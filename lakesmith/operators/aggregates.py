"""Aggregations: row counts, grouped salary statistics and category counts.

Every aggregate here is decomposable (count, sum, min, max), so Spark computes
a partial aggregate before the single shuffle on the grouping keys. A hot key
is therefore reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.text import blank_to_null
from lakesmith.operators.enrich import numeric_value


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per value of ``key`` (NULL is one value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: Column,
    count_name: str = "customer_count",
) -> DataFrame:
    """Per group: the row count and the mean, minimum and maximum of ``value``
    (NULLs skipped; NULL when a group has no value)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(value).alias("avg_salary"),
        F.min(value).alias("min_salary"),
        F.max(value).alias("max_salary"),
    )


def partial_stats(df: DataFrame, keys: Sequence[str | Column], value: Column, count_name: str = "customer_count") -> DataFrame:
    """Mergeable statistics per group: rows, sum and count of values, min, max."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_n"),
        F.min(value).alias("min_salary"),
        F.max(value).alias("max_salary"),
    )


def merge_stats(partials: DataFrame, keys: Sequence[str | Column], count_name: str = "customer_count") -> DataFrame:
    """Combine ``partial_stats`` rows per group into final statistics."""
    return partials.groupBy(*keys).agg(
        F.sum(count_name).cast("bigint").alias(count_name),
        (F.sum("_sum") / F.sum("_n")).alias("avg_salary"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )


def city_stats(
    df: DataFrame,
    city: str = "city",
    age_category: str = "age_category",
    salary: str = "salary",
) -> DataFrame:
    """Salary statistics per (city as landed, empty text as NULL; age band):
    ``customer_count``, ``avg_salary``, ``min_salary``, ``max_salary``.

    Expects a banded table (see ``enrich_customers``); salaries given as text
    are parsed as numbers, junk counting as NULL.
    """
    value = numeric_value(df, salary).cast("double")
    city_col = blank_to_null(F.col(city)) if dict(df.dtypes)[city] == "string" else F.col(city)
    return group_stats(df, [city_col.alias("city"), F.col(age_category).alias("age_category")], value)

