"""Stretches of a text that repeat the same few words over and over.

A dictionary of basic factors names every run of 1, 2, 4, ... words so that equal
runs have equal names. Where a run occurs again within twice its length, and again
after the same distance, that distance is proposed as a period; the names also tell
how far the repetition reaches to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run of words that counts as periodic, and how often its period must fit into it.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words that are worked on together, about.
BATCH_WORDS = 1 << 17

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def name_factors(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of all factors of 1, 2, 4, ... words, and the proposed periods.

    ``names[k][i]`` is the name of the ``2**k`` words from place i on. Equal factors
    have equal names; one that occurs once (or passes the end) has a name of its own.
    Proposals are rows of (place, period), one for each unbroken row of places.
    """
    size = len(words)
    own = np.arange(size, dtype=np.int64)
    key, places = words, own
    names, proposals = [], []
    while len(places):
        length = 1 << len(names)
        order = np.argsort(key, kind="stable")
        key, places = key[order], places[order]
        same = key[1:] == key[:-1]
        gap = np.where(same, places[1:] - places[:-1], 0)
        steady = np.flatnonzero((gap[1:] == gap[:-1]) & (gap[1:] > 0) & (gap[1:] <= 2 * length))
        if len(steady):
            found = np.zeros(size, np.int64)
            found[places[steady]] = gap[steady]
            first = np.flatnonzero((found > 0) & (found != np.concatenate([[0], found[:-1]])))
            proposals.append(np.stack([first, found[first]], axis=1))
        again = np.zeros(len(places), bool)
        again[1:] = same
        again[:-1] |= same
        # Equal factors take the place of their first occurrence as their name.
        first_of = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(places)), 0))
        name = own.copy()
        name[places] = places[first_of]
        names.append(name)
        shared = np.zeros(size + length, bool)
        shared[places[again]] = True
        places = np.flatnonzero(shared[:size] & shared[length:])
        key = name[places] * size + name[places + length]
    return names, np.concatenate(proposals) if proposals else np.zeros((0, 2), np.int64)


def reach(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on (``step`` 1) or before them (-1)."""
    size, total = len(names[0]), np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        length = 1 << level
        left, right = (a + total, b + total) if step > 0 else (a - total - length, b - total - length)
        inside = (left >= 0) & (right + length <= size)
        agree = inside & (names[level][np.where(inside, left, 0)] == names[level][np.where(inside, right, 0)])
        total += agree * length
    return total


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all periodic runs, by start, then period.
    ``words`` are whole numbers, equal for equal words."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    names, proposals = name_factors(words)
    place, period = proposals.T
    start = place - reach(names, place, place + period, -1)
    length = place + period + reach(names, place, place + period, 1) - start
    runs = np.stack([start, period, length], axis=1)
    return np.unique(runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)[:, [0, 2, 1]]


def _word_batches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    batch, size = [], 0
    for text in texts:
        # bytes.split() cuts at just the six ASCII white-space characters.
        batch.append((text.as_py() or "").encode().split())
        size += len(batch[-1])
        if size >= BATCH_WORDS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def collapse_texts(batch: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """For texts given as lists of words: each text's number of words and of runs, all
    runs, and the texts with every run cut to its first period."""
    counts = np.array([len(words) for words in batch])
    ends = np.cumsum(counts)
    words = [word for text in batch for word in text]
    codes, known = pd.factorize(np.array(words, object))
    # The text's number is part of a word's, so that nothing repeats from one text to the next.
    runs = find_runs(np.repeat(np.arange(len(batch)), counts) * max(len(known), 1) + codes)
    text = np.searchsorted(ends, runs[:, 0], side="right")
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    changed = np.zeros(len(batch), bool)
    changed[text] = True
    out = []
    for i, end in enumerate(ends):
        stay = kept[end - counts[i] : end]
        out.append(b" ".join([w for w, k in zip(batch[i], stay) if k] if changed[i] else batch[i]))
    runs[:, 0] -= (ends - counts)[text]
    return counts, np.bincount(text, minlength=len(batch)), runs, out


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the periodic runs of each text and cut them to one period.

    A run is a stretch of words in which words one period apart are equal, of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, with the smallest such period
    and as long as it can be. Adds ``n_words``, ``runs`` (by start, then period; places
    count words from 0) and ``collapsed``, the words left when each run keeps only its
    first period, joined by single spaces; columns of these names are replaced. Null and
    empty texts have no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(f"struct<n_words:bigint,runs:{RUNS},collapsed:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_as_struct(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64), [])]
        parts += [_as_struct(*collapse_texts(batch)) for batch in _word_batches(texts)]
        return pa.concat_arrays(parts)

    found = docs.withColumn("collapsed", collapse(F.col(f"`{text}`")))
    return found.withColumns({"n_words": F.col("collapsed.n_words"), "runs": F.col("collapsed.runs"), "collapsed": F.col("collapsed.collapsed")})


def _as_struct(counts: np.ndarray, n_runs: np.ndarray, runs: np.ndarray, texts: list[bytes]) -> pa.Array:
    fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(n_runs)]).astype(np.int32))
    strings = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, fields), strings], ["n_words", "runs", "collapsed"])


def run_summary(collapsed: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: doc_id, the number of runs, the run of most periods
    (the first of equals; null without runs) with its ``exponent_milli``, and
    SHA-256 digests of the list of runs and of the collapsed text."""
    # Quotients of whole numbers below 2**26 are equal only if their doubles are.
    order = F.transform(
        "runs",
        lambda r: F.struct(
            (-r["length"] / r["period"]).alias("exponent"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")
        ),
    )
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.array_min(order)
    return collapsed.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
