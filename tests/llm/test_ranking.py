"""Ranked search against scores of all documents, on small texts made up for the test."""

import math
import random
import re

import pytest

from lakesmith.llm import ranking

DOCUMENTS = "doc_id long, text string, length string, query int, n string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranks(docs, queries, k):
    split = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, total = len(split), sum(len(t) for _, t in split)
    out = []
    for q in {q for q, _ in queries}:
        scores = {}
        for term in {t for i, text in queries if i == q for t in terms(text)}:
            df = sum(term in t for _, t in split)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for at, (_, t) in enumerate(split):
                m = 100 - 50 + (50 * len(t) * n_docs) // total
                scores[at] = scores.get(at, 0) + w * ((10**9 * t.count(term)) // (1000 * t.count(term) + 20 * m))
        best = sorted((-s, math.inf if split[at][0] is None else split[at][0]) for at, s in scores.items() if s > 0)[:k]
        out += [(q, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_terms", [30, 200_000])
def test_ranks_match_scores_of_all(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranking, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(ranking, "BUCKET_DOCUMENTS", 64)
    rng = random.Random(9)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    texts = [" ".join(word() for _ in range(int(rng.paretovariate(0.8) * 8) % 900)) for _ in range(500)]
    texts += [texts[0]] * 30 + [None, "", "...", "É日本-W1_w2\x00w3\x7fw4", "w1 " * 30_000]
    docs = [*enumerate(texts), (None, "w7 w8 w9")]
    queries = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(25)] + [(90, None), (91, "!"), (92, "É日本"), (3, "w7 W8"), (None, "w9")]
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], DOCUMENTS).repartition(3)
    got = ranking.rank_documents(table, spark.createDataFrame(queries, "id long, text string"), 20).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_ranks(docs, queries, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "id long, text string")
    assert ranking.rank_documents(docs.limit(0), queries).count() == 0
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0
    assert [tuple(r) for r in ranking.rank_documents(docs, queries).collect()] == [(1, 1, 1, 287 * (10**9 // 3000))]
