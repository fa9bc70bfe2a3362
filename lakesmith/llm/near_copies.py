"""Join documents whose sets of word n-grams are alike (Jaccard similarity).

MinHash bands find the texts worth comparing; full n-gram sets decide. Equal
texts count as one throughout, so a passage copied a million times is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.components import connected_components
from lakesmith.llm.shared import stored
from lakesmith.llm.text import ngram_hashes, span_hashes, text_slices, word_hashes
from lakesmith.tables import load

#: Texts and bytes of a block, about; blocks of a large group are compared pair by pair.
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 22


def choose_bands(similarity: float, recall: float, most_hashes: int = 192) -> tuple[int, int]:
    """Bands and rows per band: as many rows as possible (fewest chance matches)
    for which texts of just this similarity share a band with probability ``recall``."""
    best = (most_hashes, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def signatures(words: np.ndarray, first: np.ndarray, n: int, bands: int, rows: int) -> np.ndarray:
    """For each text with words, one hash per band of its least n-gram hashes."""
    grams, first_gram = ngram_hashes(words, first, n)
    starts = first_gram[:-1][np.diff(first_gram) > 0]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    least = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(factors, shifts)], axis=1)
    edges = np.arange(len(starts) * bands) * rows
    return span_hashes(least.astype(np.uint64).ravel(), edges, edges + rows).reshape(len(starts), bands)


def text_keys(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, bytes, text_key, bands): equal word sequences have equal keys; texts without words have neither."""

    @F.arrow_udf("struct<text_key:bigint,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        keys, signs, known = [np.zeros(0, np.int64)], [np.zeros((0, bands), np.int64)], [np.zeros(0, bool)]
        for _, _, data, offsets in text_slices(texts):
            words, first = word_hashes(data, offsets)
            filled = np.diff(first) > 0
            key, sign_ = np.zeros(len(filled), np.int64), np.zeros((len(filled), bands), np.int64)
            if filled.any():
                key[filled] = span_hashes(words, first[:-1][filled], first[1:][filled]).view(np.int64)
                sign_[filled] = signatures(words, first, n, bands, rows).view(np.int64)
            keys.append(key), signs.append(sign_), known.append(filled)
        absent = pa.array(~np.concatenate(known))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(np.concatenate(signs).ravel()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(keys)), lists], ["text_key", "bands"], mask=absent)

    return docs.select("doc_id", F.octet_length("text").cast("long").alias("bytes"), sign("text").alias("s")).select("doc_id", "bytes", "s.*")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Whole groups of rows from batches that are sorted by ``keys`` (whole numbers)."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)
        rest = batch.take(pa.array(np.arange(edges[-1], batch.num_rows)))
    if rest is not None and rest.num_rows:
        yield rest


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        marks = np.zeros((len(sets), width), np.float32)
        marks[owner[a:b], column[a:b] - start] = 1
        shared += marks @ marks.T
    return shared


def compare_block(group: pa.RecordBatch, n: int, similarity: float) -> pa.RecordBatch:
    """Links among the texts of one block, or between two blocks: for each text the
    number of documents it is linked to, and the least text it is connected with."""
    keys, once = np.unique(group.column("text_key").to_numpy(), return_index=True)
    copies, block, low, high = (group.column(c).to_numpy()[once] for c in ("copies", "block", "low", "high"))
    sets = []
    for _, _, data, offsets in text_slices(group.column("text")):
        grams, first = ngram_hashes(*word_hashes(data, offsets), n)
        sets += [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
    sets = [sets[i] for i in once]
    size = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets).astype(np.float64)
    linked = shared >= similarity * (size[:, None] + size - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if low[0] != high[0]:
        linked &= block[:, None] != block
    root, last = keys, None
    while last is None or (root != last).any():
        last = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
    return pa.record_batch([pa.array(keys), pa.array(linked @ copies), pa.array(root)], ["text_key", "links", "root"])


def link_near_copies(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.995) -> DataFrame:
    """Link documents whose sets of ``n``-word runs have at least this Jaccard similarity.

    ``docs`` has doc_id and text. Returns one row per document: doc_id, ``class_id``
    (the least doc_id among all documents connected by links) and ``links`` (how many
    documents it is linked to, exact copies among them), with the text's key and
    whether this is the document that ``stays`` when its class is cut to one. Letter case (ASCII) and white
    space do not count. Texts of fewer than ``n`` words are compared as a whole; texts
    without words have no links and are their own class.
    """
    bands, rows = choose_bands(similarity, recall)
    keyed = stored(text_keys(docs, n, bands, rows), "text-keys")
    texts = stored(
        keyed.where("text_key is not null")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("bands").alias("bands"), F.max("bytes").alias("bytes")),
        "texts",
    )
    banded = texts.select("text_key", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("text_key").alias("root"), F.count("*").alias("n")).where("n > 1")
    together = connected_components(banded.join(buckets, ["band", "value"]).select(F.col("text_key").alias("node"), "root"))

    members = together.select(F.col("node").alias("text_key"), "root").union(together.select("root", "root").distinct())
    members = members.join(texts.select("text_key", "first_id", "copies", "bytes"), "text_key")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).alias("blocks")
    members = stored(
        members.join(members.groupBy("root").agg(blocks), "root")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int")),
        "members",
    )
    wanted = members.withColumnRenamed("text_key", "of_key").hint("shuffle_hash")
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    compared = (
        text_keys_only(docs)
        .join(wanted, (F.col("text_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("root", "text_key", "text", "copies", "block", other.alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high", "text_key")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting = [], 0
        for group in groups_of(batches, ["root", "low", "high"]):
            out.append(compare_block(group, n, similarity))
            waiting += out[-1].num_rows
            if waiting > 10_000:
                yield pa.concat_batches(out)
                out, waiting = [], 0
        if out:
            yield pa.concat_batches(out)

    links = stored(compared.mapInArrow(compare, "text_key long, links long, root long"), "links")
    joined = connected_components(links.select(F.col("text_key").alias("node"), "root")).withColumnRenamed("node", "text_key")
    counted = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = stored(
        texts.select("text_key", "first_id", "copies")
        .join(joined, "text_key", "left")
        .join(counted, "text_key", "left")
        .select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "classes",
    )
    known_first = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
    least = classes.groupBy("root").agg(F.min(known_first).alias("least"))
    named = classes.join(least, "root").select(
        "text_key", F.col("least.first_id").alias("class_id"), "links", F.when(F.col("least.text_key") == F.col("text_key"), F.struct("first_id")).alias("first")
    )
    return keyed.join(named, "text_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        "text_key",
        (F.col("text_key").isNull() | (F.col("first").isNotNull() & F.col("first.first_id").eqNullSafe(F.col("doc_id")))).alias("stays"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-copy class: the one of least doc_id.

    Rows repeated with their id and text count as copies, and one of them stays.
    Texts without words all stay.
    """
    linked = link_near_copies(docs).where("text_key is not null")
    fate = linked.groupBy("text_key", "doc_id").agg(F.max("stays").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1")
    fate = stored(fate.select(F.col("text_key").alias("of_key"), F.col("doc_id").alias("of_id"), "stays"), "fates").hint("shuffle_hash")
    keyed = text_keys_only(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = (F.col("text_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    kept = stored(keyed.join(fate, same, "left").where("stays is null or stays").select("doc", "doc_id", "text_key", "stays"), "kept")
    once = kept.where("stays is null").select("doc.*")
    repeated = kept.where("stays").groupBy("doc_id", "text_key").agg(F.min("doc").alias("doc"))
    return once.union(repeated.select("doc.*"))


def text_keys_only(docs: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, text, text_key) and ``more``; texts without words share one key."""

    @F.arrow_udf("bigint")
    def key(texts: pa.Array) -> pa.Array:
        keys = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(texts):
            words, first = word_hashes(data, offsets)
            keys.append(span_hashes(words, first[:-1], first[1:]).view(np.int64))
        return pa.array(np.concatenate(keys))

    return docs.select("doc_id", "text", key("text").alias("text_key"), *more)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy class and number of links of every document: five words, similarity 0.8."""
    return link_near_copies(load(spark, tables_dir, "documents")).select("doc_id", "class_id", "links")
