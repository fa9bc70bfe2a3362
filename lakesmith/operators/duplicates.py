"""People who are registered under several customer numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_number
from lakesmith.functions.text import blank_to_null, city_key, nfc
from lakesmith.operators.customers import current_rows


def name_key(name: Column | str) -> Column:
    """The words of a name in any order: composed Unicode, lower case, commas as spaces."""
    words = F.split(F.lower(nfc(name)), "[, \\t\\n\\r\\f\\x0b]+")
    return blank_to_null(F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " "))


def duplicate_customers(rows: DataFrame) -> DataFrame:
    """(id, group_id) of current customers with equal names and cities whose ages
    differ by at most a year, directly or through others; group_id is the least id.

    Customers of equal name, city and age are counted first, so that however many
    share a name, only its different ages are put in order.
    """
    current = current_rows(rows, ("name", "age", "city"))
    keyed = current.select("cid", name_key("name").alias("name"), city_key("city").alias("city"), parse_number("age").alias("age")).dropna()
    ages = keyed.groupBy("name", "city", "age").agg(F.min("cid").alias("least"), F.count(F.lit(1)).alias("n"))
    by_age = Window.partitionBy("name", "city").orderBy("age")
    begins = F.coalesce(F.col("age") - F.lag("age").over(by_age) > 1, F.lit(True))
    numbered = ages.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(by_age))
    run = Window.partitionBy("name", "city", "run")
    groups = numbered.withColumns({"group_id": F.min("least").over(run), "size": F.sum("n").over(run)}).where("size > 1")
    return keyed.join(groups.select("name", "city", "age", "group_id"), ["name", "city", "age"]).select(F.col("cid").alias("id"), "group_id")
