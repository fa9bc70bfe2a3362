"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few dimensions by Gaussian (stable) projections and
indexed there by a k-d tree. A search verifies leaf after leaf, nearest first, and
stops when a chi-square test says that a nearer vector is unlikely to be left.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored
from lakesmith.tables import load

PROJECTED = 6
#: Vectors of a leaf are verified by one matrix product.
LEAF_VECTORS = 512
#: Chance that a true neighbour is verified before a search stops.
CONFIDENCE = 0.98
#: Distinct vectors in a shard of the index, and distinct query vectors searched together, about.
SHARD_VECTORS, QUERY_VECTORS = 8192, 4096


def chi_square_quantile(chance: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(chance) * math.sqrt(part)) ** 3


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until leaves are small."""
    due, leaves = [np.arange(len(points))], []
    while due:
        own = due.pop()
        if len(own) <= LEAF_VECTORS:
            leaves.append(own)
            continue
        d = np.argmax(np.ptp(points[own], axis=0))
        own = own[np.argpartition(points[own, d], len(own) // 2)]
        due += [own[: len(own) // 2], own[len(own) // 2 :]]
    return leaves


def keep_best(scores: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their places, in any order; of equal scores the lowest places."""
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(scores, best, 1).min(axis=1, keepdims=True)
    tied = (scores >= least).sum(axis=1) > k
    best[tied] = np.lexsort((places[tied], -scores[tied]), axis=1)[:, :k]
    return np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)


def search(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, places and inner products of its ``k`` best vectors found. Inner products become distances by one more dimension
    that gives all vectors the same length."""
    k = min(k, len(vectors))
    longest = (vectors**2).sum(axis=1).max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))])
    aims = queries * (math.sqrt(longest) / np.linalg.norm(queries, axis=1))[:, None]
    plane = np.random.default_rng(3).standard_normal((lifted.shape[1], PROJECTED))
    low_points, low_aims = lifted @ plane, aims @ plane[:-1]
    leaves = kd_leaves(low_points)
    low, high = (np.stack([f(low_points[own], axis=0) for own in leaves]) for f in (np.min, np.max))
    away = np.zeros((len(queries), len(leaves)))
    for d in range(PROJECTED):
        a = low_aims[:, d, None]
        away += np.maximum(np.maximum(low[:, d] - a, a - high[:, d]), 0) ** 2
    order = np.argsort(away, axis=1)
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)
    score = np.full((len(queries), k), -np.inf)
    place = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        kth = 2 * longest - 2 * score[active].min(axis=1) * math.sqrt(longest) / np.linalg.norm(queries[active], axis=1)
        going = ~(away[active, leaf] > limit * np.maximum(kth, 0))
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            some, own = active[leaf == one], leaves[one]
            scores = np.concatenate([score[some], queries[some] @ vectors[own].T], axis=1)
            places = np.concatenate([place[some], np.broadcast_to(own, (len(some), len(own)))], axis=1)
            score[some], place[some] = keep_best(scores, places, k)
    return place, np.einsum("qd,qkd->qk", queries, vectors[place])


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for each query, its own id left out.

    Both tables have vec_id and embedding. Vectors without a direction, without an id,
    or of another length than most take no part. Equal vectors are searched as one,
    with their ``k + 1`` least ids, which are all that can be among the nearest.
    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fits = F.size("embedding") == (length["n"] if length else 0)
    place = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    least = rows.where(fits).withColumn("place", place).where(F.col("place") <= k + 1)
    known = stored(least.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull() & fits).select(F.col("vec_id").alias("query_id"), "embedding")
    aims = stored(asked.select("embedding").distinct(), "queries")

    shards, blocks = (max(1, math.ceil(t.count() / n)) for t, n in ((known, SHARD_VECTORS), (aims, QUERY_VECTORS)))
    every = {"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    dealt = known.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).withColumn("block", every["block"])
    asking = aims.withColumn("block", F.pmod(F.xxhash64("embedding"), F.lit(blocks)).cast("int")).withColumn("shard", every["shard"])

    def find(index: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(some):
            return pd.DataFrame({"embedding": [], "found": []})
        index = index.iloc[np.argsort([ids[0] for ids in index["ids"]])]
        base, aim = (np.stack(t["embedding"].to_list()).astype(np.float64) for t in (index, some))
        ids = index["ids"].to_list()
        places, scores = search(base, aim, k + 1)
        found = [[{"score": s, "vec_id": int(i)} for p, s in zip(*row) if p >= 0 for i in ids[p]] for row in zip(places, scores)]
        return pd.DataFrame({"embedding": some["embedding"], "found": found})

    pairs = dealt.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
    found = pairs.applyInPandas(find, "embedding array<float>, found array<struct<score:double,vec_id:long>>")
    ranked = (
        found.select("embedding", F.inline("found"))
        .withColumn("place", F.row_number().over(W.partitionBy("embedding").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    listed = asked.join(ranked, "embedding").select("query_id", F.posexplode(others).alias("rank", "hit"))
    return listed.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
