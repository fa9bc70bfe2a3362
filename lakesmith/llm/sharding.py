"""Shards of near equal size by k-d tree partitioning.

The space of document properties is cut again and again at the weighted median of
its widest dimension. Medians come from weight sums over bins, refined until they
are exact enough; only these sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored
from lakesmith.tables import load

BINS = 2048
REFINEMENTS = 2
#: A group of copies is large if fewer than so many of its size fill a shard.
LARGE_GROUPS = 16
#: Rows that are numbered together, about.
RUN_ROWS = 2000


def _of_node(values: list) -> Column:
    """The value listed for a row's node."""
    return F.element_at(F.lit(values), F.col("node") + 1)


def kd_shards(points: DataFrame, dimensions: list[str], weight: str, room: list[float]) -> DataFrame:
    """Add ``shard`` to rows whose ``dimensions`` are doubles; shard ``i`` gets a share
    of all weight in proportion to ``room[i]``.

    A cut gives each side half of its shards and the weight that they have room for.
    Rows that agree in all dimensions share a shard.
    """
    value = F.array(*dimensions)
    sides = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]
    whole = points.agg(*sides).first()
    placed, due = points.withColumn("node", F.lit(0)), [list(range(len(room)))]
    while any(len(own) > 1 for own in due):
        boxes = {r["node"]: r for r in placed.groupBy("node").agg(F.sum(weight).alias("total"), *sides).collect()}
        cuts = [{"d": 0, "low": 0.0, "high": 0.0, "below": 0, "upto": 0, "goal": 0.0} for _ in due]
        for node, box in boxes.items():
            widths = [(box[f"max_{d}"] - box[f"min_{d}"]) / ((whole[f"max_{d}"] - whole[f"min_{d}"]) or 1) for d in dimensions]
            d = widths.index(max(widths))
            low = box[f"min_{dimensions[d]}"]
            # The least value lies just above the lower end, so that every bin excludes its lower end.
            cuts[node] |= {"d": d, "low": low - abs(low) * 1e-9 - 1e-9, "high": box[f"max_{dimensions[d]}"], "upto": box["total"]}
            own = due[node]
            cuts[node]["goal"] = box["total"] * sum(room[i] for i in own[: len(own) // 2]) / sum(room[i] for i in own)
        for _ in range(REFINEMENTS):
            low, high = (_of_node([float(c[k]) for c in cuts]) for k in ("low", "high"))
            at = F.element_at(value, _of_node([c["d"] + 1 for c in cuts]))
            inside = placed.select("node", weight, at.alias("at"), low.alias("low"), high.alias("high")).where("at > low and at <= high")
            bins = F.least(F.greatest(F.ceil((F.col("at") - F.col("low")) / (F.col("high") - F.col("low")) * BINS), F.lit(1)), F.lit(BINS))
            sums = inside.groupBy("node", bins.alias("bin")).agg(F.sum(weight).alias("w"), F.max("at").alias("top")).collect()
            for r in sorted(sums, key=lambda r: (r["node"], r["bin"])):
                c = cuts[r["node"]]
                found = c.setdefault("next", {"low": c["low"], "high": c["high"], "below": c["below"], "upto": c["below"]})
                if found["upto"] < c["goal"] or found["upto"] == c["below"]:
                    previous = found["high"] if found["upto"] > c["below"] else c["low"]
                    found.update(low=previous, high=r["top"], below=found["upto"], upto=found["upto"] + r["w"])
            for c in cuts:
                c.update(c.pop("next", {}))
        following = []
        for node, (c, own) in enumerate(zip(cuts, due)):
            total = boxes[node]["total"] if node in boxes else 0
            lower = c["below"] and (c["goal"] - c["below"] < c["upto"] - c["goal"] or c["upto"] >= total)
            c["cut"] = float("inf") if len(own) < 2 else c["low"] if lower else c["high"]
            following += [own[: len(own) // 2], own[len(own) // 2 :]] if len(own) > 1 else [own, []]
        right = F.element_at(value, _of_node([c["d"] + 1 for c in cuts])) > _of_node([float(c["cut"]) for c in cuts])
        placed, due = stored(placed.withColumn("node", F.col("node") * 2 + right.cast("int")), "shards"), following
    return placed.withColumn("shard", _of_node([own[0] if own else 0 for own in due])).drop("node")


def number_within(rows: DataFrame, group: str, key: Column) -> DataFrame:
    """Add ``slot``: 0, 1, ... within each group without gaps. Groups are numbered in
    runs by a hash of ``key``, so that no task holds a whole group."""
    runs = max(1, rows.count() // RUN_ROWS)
    cut = rows.withColumn("run", F.pmod(F.xxhash64(key), F.lit(runs)))
    counts = cut.groupBy(group, "run").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(W.partitionBy(group).orderBy("run").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(group, "run", before.alias("before"))
    numbered = cut.withColumn("place", F.row_number().over(W.partitionBy(group, "run").orderBy(key)))
    return numbered.join(offsets, [group, "run"]).withColumn("slot", F.col("before") + F.col("place") - 1).drop("run", "before", "place")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents over shards of near equal bytes.

    Returns doc_id, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and
    ``slot``. Equal texts share a shard, unless their copies outweigh a whole one; those
    are spread by doc_id. Large groups of copies are placed first, each in the emptiest
    shard. The tree then divides all else by checksum and length, so that it fills the
    room they leave. Null texts are empty; no documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.groupBy("text_crc32").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    # At most LARGE_GROUPS groups a shard weigh so much.
    large = groups.where((F.col("n") > 1) & (F.col("size") > share / LARGE_GROUPS)).orderBy(F.desc("size"), "text_crc32").collect()
    room, home = [share] * shards, {}
    for group in large:
        if group["size"] <= share:
            home[group["text_crc32"]] = room.index(max(room))
            room[home[group["text_crc32"]]] -= group["size"]
    own = F.xxhash64("doc_id") / F.lit(2.0**32) + F.lit(2.0**31)
    spread = F.col("text_crc32").isin([g["text_crc32"] for g in large if g["text_crc32"] not in home])
    points = rows.where(~F.col("text_crc32").isin(list(home))).withColumns(
        {"length": F.log2("size"), "content": F.when(spread, own).otherwise(F.col("text_crc32").cast("double"))}
    )
    columns = ["doc_id", "size", "text_crc32"]
    placed = kd_shards(points, ["content", "length"], "size", [max(r, share / 1000) for r in room]) if share else rows.withColumn("shard", F.lit(0))
    placed = placed.select(*columns, F.col("shard").cast("int").alias("shard"))
    if home:
        at = F.array_position(F.lit(list(home)), F.col("text_crc32")).cast("int")
        together = rows.where(F.col("text_crc32").isin(list(home))).select(*columns, F.element_at(F.lit(list(home.values())), at).cast("int").alias("shard"))
        placed = placed.union(together)
    return number_within(placed, "shard", F.struct("doc_id", "text_crc32", "size"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
