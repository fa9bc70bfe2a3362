"""Document fingerprints by winnowing, in Spark's own functions throughout.

Every run of five words has a hash. Of each window of hashes the least is kept
(the rightmost of equals) with its position, so any passage of ``WINDOW + GRAM - 1``
words that two texts share leaves at least one hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakesmith.tables import load

GRAM = 5
WINDOW = 8
#: Positions take the lower 31 bits of a fingerprint's entries, counted down so that the rightmost is least.
POSITION_BITS = 31
#: Documents that are ordered together, about, and the most ranges of ids to order them in.
RANGE_ROWS = 256
MOST_RANGES = 128 * 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: str | Column) -> Column:
    """Winnowed entries of a text, in order: hash (upper bits) and position. A text of
    fewer than five words has one entry, a null or empty one none."""
    split = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    words = F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w))

    def entries(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (GRAM - 1), F.lit(1)))
        low = F.lit((1 << 32) - 1)
        last = F.lit((1 << POSITION_BITS) - 1)
        return F.transform(
            starts, lambda i: F.shiftleft(F.xxhash64(F.slice(hashes, i, GRAM)).bitwiseAND(low), POSITION_BITS).bitwiseOR(last - i)
        )

    def least_of_two(step: int) -> Callable[[Column], Column]:
        """The lesser of each entry and the one ``step`` places on."""
        return lambda a: F.transform(a, lambda x, i: F.least(x, F.get(a, i + step)))

    def least_of_windows(grams: Column) -> Column:
        least, reach = grams, 1
        while reach < WINDOW:
            step = min(reach, WINDOW - reach)
            least = let(least, least_of_two(step))
            reach += step
        return F.array_distinct(F.slice(least, 1, F.greatest(F.size(grams) - (WINDOW - 1), F.lit(1))))

    empty = F.array().cast("array<bigint>")
    return let(words, lambda h: F.when(F.size(h) == 0, empty).otherwise(let(entries(h), least_of_windows)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 for two empty ones."""

    def hashes(entries: str | Column) -> Column:
        return F.transform(entries, lambda x: F.shiftright(x, POSITION_BITS))

    def share(both: Column) -> Column:
        common, all_ = F.size(F.array_intersect(both[0], both[1])), F.size(F.array_union(both[0], both[1]))
        return F.when(all_ == 0, 1.0).otherwise(common / F.greatest(all_, F.lit(1)))

    return let(F.array(hashes(a), hashes(b)), share)


def with_next(docs: DataFrame, prepared: dict[str, Column]) -> DataFrame:
    """Pair each document with the next by ascending doc_id, the last with the first.

    Returns doc_id, text and ``prepared`` columns, and each of these but doc_id again
    as ``next_...``. Ids are cut into ranges at quantiles; the first document of a
    range also stands at the end of the range before. Null ids come last.
    """
    rows, least = docs.agg(F.count("*"), F.min("doc_id")).first()
    ranges = max(1, min(MOST_RANGES, rows // RANGE_ROWS))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 20 * ranges)).first()[0] if steps and least is not None else []
    cuts = sorted({c for c in cuts or [] if c > least})
    width = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    last = F.lit(len(cuts))
    if cuts:
        # Two short searches, over the blocks' first cuts and then within a block, find a row's range.
        block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda c: c <= F.col("doc_id")))
        cut_lists = F.lit(blocks)
        within = F.size(F.filter(F.element_at(cut_lists, F.greatest(F.col("block"), F.lit(1))), lambda c: c <= F.col("doc_id")))
        placed = docs.select("doc_id", "text", block.alias("block"))
        at = F.when(F.col("doc_id").isNull(), last).when(F.col("block") == 0, 0).otherwise((F.col("block") - 1) * width + within)
        placed = placed.withColumn("range", at)
        opens = F.array_contains(F.lit(cuts), F.col("doc_id")) if len(cuts) < 64 else F.array_contains(
            F.element_at(cut_lists, F.greatest(F.col("block"), F.lit(1))), F.col("doc_id")
        )
    else:
        placed, opens = docs.select("doc_id", "text", F.lit(0).alias("range")), F.lit(False)
    first = F.col("doc_id").eqNullSafe(F.lit(least))

    def stand(place: Column, lap: int, own: bool) -> Column:
        return F.struct(place.alias("range"), F.lit(lap).alias("lap"), F.lit(own).alias("own"))

    places = F.array_compact(
        F.array(stand(F.col("range"), 0, True), F.when(opens, stand(F.col("range") - 1, 0, False)), F.when(first, stand(last, 1, False)))
    )
    order = ["lap", F.asc_nulls_last("doc_id"), "tie"]
    dealt = (
        placed.select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.*", F.xxhash64("text").alias("tie"))
        .repartition("range")
        .sortWithinPartitions("range", *order)
        .withColumns(prepared)
    )
    follow = W.partitionBy("range").orderBy(*order)
    names = ["text", *prepared]
    paired = dealt.select("own", "doc_id", *names, *[F.lead(c).over(follow).alias(f"next_{c}") for c in names])
    return paired.where("own").drop("own")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and again after its last quarter gave way to the
    beginning of the next document; compare both with each other and with the next."""
    docs = load(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    paired = with_next(docs, {"entries": fingerprint("text")}).select(
        "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "entries", "next_entries"
    )
    marked = paired.withColumn("edited_entries", fingerprint("edited"))

    def written(entries: str) -> Column:
        return F.array_join(F.transform(entries, F.hex), " ")

    return marked.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("entries").alias("fingerprint"),
        written("edited_entries").alias("edited_fingerprint"),
        likeness("entries", "edited_entries").alias("near_edited"),
        likeness("entries", "next_entries").alias("near_next"),
    )
