"""Quality classifier: gradient-boosted histogram trees over document statistics.

Trees are grown on binned statistics of a bounded sample of labelled documents
and flattened into arrays, so that a whole batch of texts walks all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.text import WHITE, find_spans, ngram_hashes, mix, span_hashes, text_slices, word_hashes
from lakesmith.tables import load

#: Most labelled documents that a classifier is fitted on.
TRAINING_DOCUMENTS = 20_000

#: Kinds of bytes whose share in a text is a statistic.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "mark": b"!?",
    "quote": b"\"'()-",
    "rule": b"|_=~/\\",
    "symbol": b"#$%&*+<>@[]^`{}",
    "white": b" \t\v\f\r",
    "line": b"\n",
}


def _kind_masks() -> list[np.ndarray]:
    codes = np.arange(256)
    return [np.isin(codes, list(members)) for members in BYTE_KINDS.values()] + [codes >= 128]


KIND_MASKS = _kind_masks()


def _repeated_share(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the share of its hashes that occurred in it before."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    _, earliest = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return 1 - np.bincount(owner[earliest], minlength=len(counts)) / np.maximum(counts, 1)


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: its length, the share of each kind of
    byte, word lengths, and how much of its words, word triples and lines repeats."""
    size = np.diff(offsets)
    columns = [np.log1p(size)]
    for mask in KIND_MASKS:
        seen = np.concatenate([[0], np.cumsum(mask[data])])
        columns.append((seen[offsets[1:]] - seen[offsets[:-1]]) / np.maximum(size, 1))
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    columns += [np.log1p(count), size / np.maximum(count, 1), _repeated_share(words, first)]
    columns.append(_repeated_share(*ngram_hashes(words, first, 3)))
    begins, ends, first_line = find_spans(data != 10, offsets)
    columns += [_repeated_share(span_hashes(data.astype(np.uint64), begins, ends), first_line)]
    columns.append(count / np.maximum(np.diff(first_line), 1))
    return np.stack(columns, axis=1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    parts = [document_statistics(data, offsets) for _, _, data, offsets in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(KIND_MASKS) + 7))


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: node i has children 2i+1 and 2i+2.

    ``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is (trees, leaves).
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        depth = int(np.log2(self.leaf.shape[1])) if self.leaf.size else 0
        trees = np.arange(len(self.leaf))
        for start in range(0, len(rows), 4096) if depth else ():
            block = rows[start : start + 4096]
            node = np.zeros((len(block), len(trees)), np.int64)
            at = np.arange(len(block))[:, None]
            for _ in range(depth):
                node = 2 * node + 1 + (block[at, self.feature[trees, node]] > self.threshold[trees, node])
            total[start : start + 4096] += self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 2.0
) -> BoostedTrees:
    """Boost trees on logistic loss. Without rows of both labels the score is the
    smoothed share of label 1 (one half for no rows)."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    width = rows.shape[1]
    inner = 2**depth - 1
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not trees:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    total = np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes = 2**level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (
                np.bincount(cell, np.repeat(w, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                for w in (slope, curve)
            )
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // bins, best % bins
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            own = nodes - 1 + np.arange(nodes)
            model.feature[t, own] = feature
            model.threshold[t, own] = np.where(split, edges[feature, np.minimum(cut, bins - 2)], np.inf)
            node = 2 * node + ((binned[np.arange(len(rows)), feature[node]] > cut[node]) & split[node])
        g, h = (np.bincount(node, w, inner + 1) for w in (slope, curve))
        model.leaf[t] = rate * g / (h + l2)
        total += model.leaf[t][node]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Fit on up to ``most`` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1, null:
    unlabelled). Of repeated labels the mean decides, half counting as 1.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", statistics("text").alias("row"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.min("row").alias("row"))
        .orderBy("doc_id")
        .toPandas()
    )
    rows = np.stack(known["row"].to_list()) if len(known) else np.zeros((0, len(KIND_MASKS) + 7))
    return fit_trees(rows, known["label"].to_numpy(float))


def quality_score(text: str | Column, model: BoostedTrees) -> Column:
    """Probability that a text is of good quality; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of one in three ids are held out from the fit."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs, load(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
