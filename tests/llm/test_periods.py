"""Periodic runs against a plain version, on small texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from lakesmith.llm import periods

DOCUMENTS = "doc_id long, text string, runs string, n_words string, collapsed int"


def plain_runs(words):
    """Every maximal stretch of smallest period q, by trying all periods everywhere."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i + p] for i in range(len(stretch) - p)) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    drop = {i for start, length, q in plain_runs(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def looping(rng):
    words = []
    while len(words) < rng.randrange(0, 160):
        part = rng.choices("abc", k=rng.randrange(1, 9))
        words += part * rng.randrange(1, 8) + part[: rng.randrange(len(part) + 1)]
    return words


def test_runs_match_a_plain_version():
    rng = random.Random(6)
    for _ in range(400):
        words = looping(rng)
        got = periods.find_runs(np.array([ord(w) for w in words], np.int64))
        assert list(map(tuple, got.tolist())) == plain_runs(words), words


@pytest.mark.parametrize("batch_words", [1, 500, 1 << 17])
def test_texts_lose_their_repeats(spark, monkeypatch, batch_words):
    monkeypatch.setattr(periods, "BATCH_WORDS", batch_words)
    rng = random.Random(7)
    texts = ["\n ".join(looping(rng)) for _ in range(60)]
    texts += [None, "", " \t", "é\xa0b \x85 日本 " * 5, "a a a a a", "a a a a a a", "x a a a a a a", "a a a a a a y", "one\x00 " * 50_000]
    rows = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None, None)], DOCUMENTS).coalesce(2)
    found = periods.collapse_runs(rows)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in found.collect()}
    split = {i: [w.decode() for w in (t or "").encode().split()] for i, t in enumerate(texts)}
    want = {i: (plain_runs(w), plain_collapse(w), len(w)) for i, w in split.items() if i < len(texts) - 1}
    assert {i: got[i] for i in want} == want and got[None] == want[0]
    assert got[len(texts) - 1] == ([(0, 50_000, 1)], "one\x00", 50_000)
    for r in periods.run_summary(found).where("doc_id is not null").collect():
        runs, collapsed, _ = got[r.doc_id]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_no_texts(spark):
    assert periods.run_summary(periods.collapse_runs(spark.createDataFrame([], DOCUMENTS))).count() == 0
