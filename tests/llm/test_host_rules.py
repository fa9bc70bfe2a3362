"""Host-level quality rules against a plain version, on small rows made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakesmith.llm import host_rules

DOCUMENTS = "doc_id long, text string, source string, host string, n_words string, kept int"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def clean(rng, n=80):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_measures_match_a_plain_version(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "bé", "日本", "#x", "d"], k=n)) for n in (1, 2, 3, 4, 5, 9, 40, 300)]
    texts += [None, "", " \n\t ", "a b c a b c", "a a a a", "x\r\nx\r\nx\n\n \ny", "<|>\x00 \x0b\x85b\xa0c", "one two three " * 9000, clean(rng, 30_000)]
    rows = spark.createDataFrame([(i, t, None, "h", "x", 1) for i, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in host_rules.judge_documents(rows).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_a_failing_host_loses_its_clean_documents(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(f"host{h}", clean(rng)) for h in range(30) for _ in range(20)]
    rows += [("junk", clean(rng).replace(" ", "### "))] * 40 + [("junk", clean(rng))] * 5
    rows += [("small", clean(rng).replace(" ", "### ")), ("small", clean(rng)), (None, clean(rng)), (None, clean(rng).replace(" ", "$ "))]
    docs = spark.createDataFrame([(i, t, s, None, None, None) for i, (s, t) in enumerate(rows)], DOCUMENTS)
    for bound in (host_rules.BROADCAST_HOSTS, 0):
        monkeypatch.setattr(host_rules, "BROADCAST_HOSTS", bound)
        judged = host_rules.judge_documents(docs).collect()
        assert len(judged) == len(rows)
        assert {r.host for r in judged if r.host_rejected} == {"junk"}
        assert {r.doc_id for r in judged if r.kept} == {i for i, (s, t) in enumerate(rows) if s != "junk" and "#" not in t and "$" not in t}


def test_rates_of_small_hosts_move_most(spark):
    rows = [("big", 1000, 700), ("tiny", 1, 1), *((f"h{i}", 100, i) for i in range(20))]
    hosts = spark.createDataFrame(rows, "host string, n long, bad long")
    a, b = host_rules.beta_prior(hosts, "bad")
    rate = {h: (bad + a) / (n + a + b) for h, n, bad in rows}
    assert a > 0 and b > 0 and rate["tiny"] < rate["big"] and abs(rate["big"] - 0.7) < 0.01


@pytest.mark.parametrize("failures", [0, 5])
def test_prior_of_equal_hosts(spark, failures):
    a, b = host_rules.beta_prior(spark.createDataFrame([("x", 5, failures)], "host string, n long, bad long"), "bad")
    assert a > 0 and b > 0


def test_no_documents(spark):
    assert host_rules.judge_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_query_columns(spark, data_root):
    result = host_rules.host_judged_documents(spark, f"{data_root}/odd")
    assert dict(result.dtypes)["n_words"] == "bigint" and dict(result.dtypes)["kept"] == "boolean"
    assert result.count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert result.where(F.col("base_failed") & F.col("kept")).count() == 0
