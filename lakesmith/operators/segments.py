"""Segments of customers who are alike in age and salary."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_number
from lakesmith.operators.customers import current_rows

#: Clusterings from different first centres, of which the tightest is used.
TRIES = 6
#: Different points that one task goes through in each pass.
TASK_POINTS = 50_000


def customer_segments(rows: DataFrame, k: int = 5, tries: int = TRIES) -> DataFrame:
    """(id, segment) of current customers aged 0 to 120 with a salary from 1 to 1,000,000.

    Customers are divided into ``k`` segments by k-means over age and the logarithm of
    salary, both scaled to mean 0 and variance 1. Customers of equal age and salary are
    one weighted point while centres are sought, so each pass reads far fewer rows. Up
    to ``k`` different points are a segment each.
    """
    current = current_rows(rows, ("age", "salary")).select(F.col("cid").alias("id"), parse_number("age").alias("age"), parse_number("salary").alias("salary"))
    current = current.where("age between 0 and 120 and salary between 1 and 1000000")
    points = current.groupBy("age", "salary").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        weighted = [(c, F.sum(F.col("n") * v), F.sum(F.col("n") * v * v)) for c, v in (("age", F.col("age")), ("pay", F.ln("salary")))]
        different, total, *sums = points.agg(F.count(F.lit(1)), F.sum("n"), *[s for _, a, b in weighted for s in (a, b)]).first()
        if different <= k:
            own = [F.when((F.col("age") == p["age"]) & (F.col("salary") == p["salary"]), i) for i, p in enumerate(points.collect())]
            return current.select("id", F.coalesce(*own, F.lit(0)).alias("segment"))
        scaled = []
        for value, (first, second) in zip((F.col("age"), F.ln("salary")), (sums[:2], sums[2:])):
            mean = first / total
            scaled.append((value - mean) / ((max(second / total - mean * mean, 0.0) ** 0.5) or 1.0))
        features = array_to_vector(F.array(*scaled))
        search = KMeans(k=k, maxIter=200, tol=1e-5, weightCol="n", predictionCol="segment")
        # A search makes hundreds of passes, so points are put together in few tasks.
        placed = points.repartition(-(-different // TASK_POINTS)).withColumn("features", features)
        models = [search.copy().setSeed(seed).fit(placed) for seed in range(tries)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        return best.transform(current.withColumn("features", features)).select("id", "segment")
    finally:
        points.unpersist()
