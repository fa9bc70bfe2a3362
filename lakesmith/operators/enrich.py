"""Enrichment of customer rows: age and salary bands, the processing stamp and
its month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.bands import AGE_BOUNDS, AGE_LABELS, SALARY_BOUNDS, SALARY_LABELS, band
from lakesmith.functions.numbers import parse_number
from lakesmith.functions.stamps import run_stamp, utc_month


def numeric_value(df: DataFrame, name: str) -> Column:
    """A column as a number: numeric columns as they are, text parsed as a number."""
    if isinstance(df.schema[name].dataType, T.NumericType):
        return F.col(name)
    return parse_number(name)


def add_age_band(df: DataFrame, age: str = "age", out: str = "age_category") -> DataFrame:
    """Append the age band: Young under 30, Middle under 50, else Senior."""
    return df.withColumn(out, band(numeric_value(df, age), AGE_BOUNDS, AGE_LABELS))


def add_salary_band(df: DataFrame, salary: str = "salary", out: str = "salary_category") -> DataFrame:
    """Append the salary band: Low under 40000, Medium under 70000, else High."""
    return df.withColumn(out, band(numeric_value(df, salary), SALARY_BOUNDS, SALARY_LABELS))


def add_stamp(df: DataFrame, run_ts: str | dt.datetime | None = None, out: str = "processed_date") -> DataFrame:
    """Append the processing instant, one value for the whole write."""
    return df.withColumn(out, run_stamp(run_ts))


def add_month(df: DataFrame, ts: str | Column, out: str = "year_month") -> DataFrame:
    """Append a timestamp's UTC month as ``yyyy-MM``."""
    return df.withColumn(out, utc_month(ts))


def enrich_customers(
    df: DataFrame,
    run_ts: str | dt.datetime | None = None,
    age: str = "age",
    salary: str = "salary",
) -> DataFrame:
    """Keep every row and column; append (or replace) ``age_category``,
    ``salary_category``, ``processed_date`` and ``year_month`` in one projection.

    ``year_month`` is the month of the processing stamp in UTC, not of the data.
    """
    stamp = run_stamp(run_ts)
    return df.withColumns(
        {
            "age_category": band(numeric_value(df, age), AGE_BOUNDS, AGE_LABELS),
            "salary_category": band(numeric_value(df, salary), SALARY_BOUNDS, SALARY_LABELS),
            "processed_date": stamp,
            "year_month": utc_month(stamp),
        }
    )
