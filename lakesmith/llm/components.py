"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored


def _point_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Let the neighbours of each node point to the least of them. ``both_ways``
    looks at all neighbours but moves only the larger ones; otherwise only at the
    smaller ones, and the node itself moves too."""
    sides = edges.select(F.col("node").alias("at"), F.col("root").alias("near"))
    if both_ways:
        sides = sides.union(edges.select("root", "node"))
    least = sides.groupBy("at").agg(F.min("near").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    moved = sides.join(least, "at")
    if both_ways:
        moved = moved.where("near > at").select(F.col("near").alias("node"), F.col("least").alias("root"))
    else:
        moved = moved.select(F.col("near").alias("node"), F.col("least").alias("root")).union(least.select("at", "least"))
    return moved.where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (node, root: two ids) to (node, root), root being the least id of
    node's component. Least ids have no row. The number of passes grows with the
    logarithm of the longest path; each pass is stored in the shared folder."""
    edges = stored(edges.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "edges")
    last, state = None, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    while state != last:
        last = state
        edges = stored(_point_to_least(_point_to_least(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return edges
