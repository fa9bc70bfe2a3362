"""Ranked lexical search: the best documents for each of a set of queries.

A document is a vector of term impacts. The vectors are ordered by length into
buckets, longest first. With the score that a query's last place needs known from
the longest vectors, the Cauchy-Schwarz inequality passes over whole buckets, and a
bound from a few of the query's coordinates passes over most documents of the others.
The rest are scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakesmith.llm.shared import stored
from lakesmith.llm.text import LOWER, find_spans, span_hashes, text_slices
from lakesmith.tables import load

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Distinct terms and queries that are searched together, at most; more queries go in several passes.
PASS_TERMS = 200_000
#: Share of all documents whose vectors, the longest, give the first thresholds.
LONGEST = 1 / 16
#: Rare terms of a query that bound the score of a document before the others are added.
FOCUS_TERMS = 8
#: Documents of a bucket.
BUCKET_DOCUMENTS = 4096


class Queries(NamedTuple):
    """Queries as numbers of terms: query ``i`` has ``terms[first[i]:first[i + 1]]``."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms of a run of texts, and each text's first term (and the end)."""
    for _, _, data, offsets in text_slices(column):
        begins, ends, first = find_spans(TERM[data], offsets)
        yield span_hashes(LOWER[data], begins, ends), first


def query_passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries (id, text) in runs of at most ``PASS_TERMS`` terms (one query may have more)."""

    def run(rows: list) -> Queries:
        vocabulary, number = np.unique(np.concatenate([terms for _, terms in rows]), return_inverse=True)
        return Queries([i for i, _ in rows], vocabulary, number, np.cumsum([0, *(len(t) for _, t in rows)]))

    rows, size = [], 0
    for row in queries.groupBy("id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toLocalIterator():
        terms = [hashes for hashes, _ in term_hashes(pa.array([row["text"]], pa.string()))]
        terms = np.unique(np.concatenate(terms))
        if not len(terms):
            continue
        if rows and size + len(terms) > PASS_TERMS:
            yield run(rows)
            rows, size = [], 0
        rows.append((row["id"], terms))
        size += len(terms)
    if rows:
        yield run(rows)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and which terms of
    the vocabulary (by number) occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n:bigint,terms:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        known, parts = shared.value, [_counted(np.zeros(0, np.int64), *[np.zeros(0, np.int64)] * 3)]
        for hashes, first in term_hashes(texts):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = np.flatnonzero(known[at] == hashes)
            owner = np.searchsorted(first, found, side="right") - 1
            pairs, seen = np.unique(owner * len(known) + at[found], return_counts=True)
            parts.append(_counted(np.diff(first), np.bincount(pairs // len(known), minlength=len(first) - 1), pairs % len(known), seen))
        return pa.concat_arrays(parts)

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")


def _counted(n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (terms, counts)]
    return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), *lists], ["n", "terms", "counts"])


class Bucket:
    """Documents with their impacts, ordered by term: the whole numbers that scores add up."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, docs: int, terms: int):
        self.size = batch.num_rows
        n = batch.column("n").to_numpy()
        lists = batch.column("terms")
        self.sizes = lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(self.size), self.sizes)
        term = lists.flatten().to_numpy().astype(np.int64)
        tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
        m = 50 + (50 * n * docs) // terms
        self.impact = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[owner]))
        self.length2 = np.bincount(owner, self.impact.astype(np.float64) ** 2, self.size)
        self.owner, self.term = owner, term

    def by_term(self, vocabulary: int) -> None:
        order = np.argsort(self.term, kind="stable")
        self.owner, self.impact = self.owner[order], self.impact[order]
        self.first = np.searchsorted(self.term[order], np.arange(vocabulary + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.first[term], self.first[term + 1]
        return self.owner[a:b], self.impact[a:b]

    def best(self, terms: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (and above 0), with their scores. ``terms``: rarest first."""
        none = np.zeros(0, np.int64)
        # By Cauchy-Schwarz, a score is at most the vector's length times the root of the number of terms.
        if math.sqrt(len(terms) * self.length2.max(initial=0)) * (1 + 1e-9) < least:
            return none, none
        score, rest = np.zeros(self.size, np.int64), self.length2.copy()
        for term in terms[:FOCUS_TERMS]:
            owner, impact = self.postings(term)
            score[owner] += impact
            rest[owner] -= impact.astype(np.float64) ** 2
        others = terms[FOCUS_TERMS:]
        bound = score + np.sqrt(len(others) * np.maximum(rest, 0)) * (1 + 1e-6) + 1
        survives = bound >= least
        if survives.any():
            for term in others:
                owner, impact = self.postings(term)
                stays = survives[owner]
                score[owner[stays]] += impact[stays]
        found = np.flatnonzero(survives & (score > 0) & (score >= least))
        return found, score[found]


def search_buckets(vectors: DataFrame, queries: Queries, weights: np.ndarray, docs: int, terms: int, least: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): each task's ``k`` best documents per query that score at
    least ``least``. ``query`` is the query's number. Rows come longest vector first."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries._replace(ids=None, vocabulary=queries.vocabulary[:0]), weights, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, _, numbers, first), weights, given = shared.value
        least = given.copy()
        found = [pa.table({"query": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})] * len(least)
        rarest = [t[np.argsort(-weights[t], kind="stable")] for t in np.split(numbers, first[1:-1])]
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_DOCUMENTS):
                part = batch.slice(start, BUCKET_DOCUMENTS)
                bucket = Bucket(part, weights, docs, terms)
                bucket.by_term(len(weights))
                for query, own in enumerate(rarest):
                    at, score = bucket.best(own, least[query])
                    if not len(at):
                        continue
                    more = pa.table({"query": np.full(len(at), query), "doc_id": part.column("doc_id").take(pa.array(at)), "score": score})
                    ordered = pa.concat_tables([found[query], more]).sort_by([("score", "descending"), ("doc_id", "ascending")])
                    found[query] = ordered.slice(0, k).combine_chunks()
                    if found[query].num_rows == k:
                        least[query] = max(least[query], found[query].column("score")[k - 1].as_py())
        for table in found:
            yield from table.to_batches()

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def vector_lengths(vectors: DataFrame, weights: np.ndarray, docs: int, terms: int) -> DataFrame:
    """Add ``length``, the vector's Euclidean length."""
    shared = vectors.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def length(n: pa.Array, numbers: pa.Array, counts: pa.Array) -> pa.Array:
        batch = pa.record_batch([n, numbers, counts], ["n", "terms", "counts"])
        return pa.array(np.sqrt(Bucket(batch, shared.value, docs, terms).length2))

    return vectors.withColumn("length", length("n", "terms", "counts"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of highest score for each query: id, rank (from 1), doc_id, score.

    ``docs`` has doc_id (whole numbers) and text, ``queries`` id and text. Texts of
    queries with the same id are one query. A score sums, over the query's distinct
    terms, the term's weight (rarer terms weigh more) times its saturated count in the
    document; long documents count less. Equal scores rank by ascending doc_id, null
    last. Documents that share no term with a query are not returned; queries and
    documents without terms have no rows.
    """
    spark, results = docs.sparkSession, []
    for part in query_passes(queries):
        vectors = stored(count_terms(docs, part.vocabulary).where("n > 0"), "term-counts")
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            continue
        # Bounded by the terms of this pass.
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        df = np.zeros(len(part.vocabulary), np.int64)
        for term, count in held:
            df[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)
        ordered = vector_lengths(vectors.where("size(terms) > 0"), weights, n_docs, n_terms)
        ordered = stored(ordered.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length")), "term-vectors")
        cut = ordered.agg(F.percentile_approx("length", 1 - LONGEST, 1000)).first()[0] or 0.0
        nothing = np.zeros(len(part.ids))
        longest = search_buckets(ordered.where(F.col("length") >= cut), part, weights, n_docs, n_terms, nothing, k)
        place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        least = nothing.copy()
        for query, score in longest.withColumn("place", place).where(F.col("place") == k).select("query", "score").collect():
            least[query] = score
        found = search_buckets(ordered, part, weights, n_docs, n_terms, least, k)
        ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(part.ids)), f"query long, id {queries.schema['id'].dataType.simpleString()}")
        results.append(stored(ranked.join(F.broadcast(names), "query").select("id", "rank", "doc_id", "score"), "ranked"))
    if not results:
        return queries.select("id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    first, *others = results
    for other in others:
        first = first.union(other)
    return first


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = load(spark, tables_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    return rank_documents(load(spark, tables_dir, "documents"), items).withColumnRenamed("id", "item_id")
