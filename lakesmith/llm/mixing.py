"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target share of words. Its documents are dealt over shards
of similar size; equal blocks of words then go to the shards with the highest
quotients, and each shard fills its quota with documents in a seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored
from lakesmith.tables import load

#: Words in a block, the unit that is apportioned.
BLOCK_WORDS = 64
#: Words in a shard of a source, about.
SHARD_WORDS = 1 << 18


def word_count(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add each source's weight and target to a small table of (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together
    they aim at ``share`` of all words; a target stops at ``most`` times its
    source's size, and the rest is shared anew by weight among the others.
    """
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = stored(
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")),
        "sources",
    )
    limit = F.col("source_size") * most
    rate, last = 0.0, None
    while rate != last:
        last = rate
        full = F.col("weight") * rate > limit
        total, held, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if open_weight:
            rate = (share * total - held) / open_weight
    return weighted.withColumn("target", F.least(limit, F.col("weight") * rate))


def apportion(parties: DataFrame, wanted: str, seats: int, order: list[str]) -> DataFrame:
    """Give ``seats`` whole seats to the rows with the highest quotients
    ``wanted / (2 * seats held + 1)``; equal quotients go by ``order``. Adds ``seats``.

    All rows are counted at once for many divisors, until the divisor is narrow
    enough that the few seats left go to the next quotients one by one.
    """

    def held(divisor: float) -> Column:
        return F.floor(F.col(wanted) / divisor + 0.5)

    rows, total, largest = parties.agg(F.count("*"), F.sum(wanted), F.max(wanted)).first()
    if not seats or not total:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    low = total / (seats + rows)
    high = max(total / (seats - rows / 2), low * 2) if seats > rows / 2 else 3 * largest
    for _ in range(4):
        steps = [low + (high - low) * i / 32 for i in range(33)]
        counts = parties.agg(*[F.sum(held(d)) for d in steps]).first()
        at = next((i for i, n in enumerate(counts) if n <= seats), 32)
        low, high, given = steps[max(at - 1, 0)], steps[at], counts[at]
    first = parties.withColumn("seats", held(high).cast("long"))
    if given >= seats:
        return first
    next_quotient = F.col(wanted) / (2 * F.col("seats") + 1)
    extra = first.orderBy(next_quotient.desc(), *[F.asc_nulls_last(c) for c in order]).limit(int(seats - given))
    same = reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in order])
    joined = first.alias("a").join(extra.select(*order).alias("b").withColumn("more", F.lit(1)), same, "left")
    return joined.select("a.*", F.coalesce("more", F.lit(0)).alias("more")).withColumn("seats", F.col("seats") + F.col("more")).drop("more")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` has doc_id and source. Returns ``doc`` (all of its columns as a
    struct), ``size``, and the ``source_size``, ``target`` and ``taken`` words. A
    document is taken whole, once or more often, but for one per shard that is
    taken in part. Documents without words are never taken. Rows that are equal in
    id and size are interchangeable.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), size.alias("size"))
    rows = rows.select("doc", "size", F.col("doc.source").alias("source"))
    sources = stored(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).withColumn(
            "shards", F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS)
        ),
        "targets",
    )
    place = F.xxhash64(F.lit(seed), "doc.doc_id")
    dealt = (
        rows.alias("r")
        .join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("r.*", "source_size", "target", F.pmod(F.xxhash64(place), "shards").alias("shard"), place.alias("place"))
    )
    shards = stored(
        dealt.groupBy("source", "shard").agg(
            F.sum("size").alias("shard_size"), F.sum(F.col("target") * F.col("size") / F.greatest("source_size", F.lit(1))).alias("wanted")
        ),
        "shards",
    )
    total = shards.agg(F.sum("wanted")).first()[0] or 0.0
    quotas = apportion(shards, "wanted", round(total / BLOCK_WORDS), ["source", "shard"]).select(
        F.col("source").alias("of_source"),
        F.col("shard").alias("of_shard"),
        "shard_size",
        F.least(F.col("seats") * BLOCK_WORDS, F.floor(F.col("shard_size") * most)).alias("quota"),
    )
    before = W.partitionBy("source", "shard").orderBy("place", "doc.doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
    whole = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("quota") - whole * F.col("shard_size")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    return joined.select("doc", "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as it was taken, a part of over half as a whole."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, 150% of all words, each source at most twice."""
    sizes = load(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(stored(sizes, "sizes"), F.col("size"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "doc.source")
