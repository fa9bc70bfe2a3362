"""Deterministic sample customers, generated in parallel.

Each column is a function of the row number, so any ``n`` can be produced by
``spark.range`` without a driver-side table. ``id`` and ``salary`` are 64-bit
so that large ``n`` does not overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The three sample cities, cycled by row number.
SAMPLE_CITIES = ("Bangkok", "Chiang Mai", "Phuket")


def generate_customers(
    spark: SparkSession,
    n: int = 1000,
    cities: Sequence[str] = SAMPLE_CITIES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Customers 1..n: ``name`` Customer_i, ``age`` 20 + i % 50, ``city``
    cycling through ``cities``, ``salary`` 30000 + 100 * i."""
    ids = spark.range(1, n + 1, numPartitions=num_partitions).withColumnRenamed("id", "i")
    i = F.col("i")
    city_list = F.array(*[F.lit(c) for c in cities])
    return ids.select(
        i.alias("id"),
        F.concat(F.lit("Customer_"), i.cast("string")).alias("name"),
        (F.lit(20) + i % 50).cast("int").alias("age"),
        F.element_at(city_list, ((i - 1) % len(cities) + 1).cast("int")).alias("city"),
        (F.lit(30000) + F.lit(100) * i).alias("salary"),
    )
