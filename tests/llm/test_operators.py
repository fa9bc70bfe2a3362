"""Each corpus operator on small rows made up for the test, odd ones included,
against a plain version, an exact round trip or a stated rule."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesmith.llm import archives, bpe, fingerprints, language_model, mixing, near_copies, neighbours, quality, sharding, threads

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, token_ids string, size string, stays string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "ana", "lor", "ips", "dol", "sit", "ame"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, empty and null ones, repeated ids and one very long text."""
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(1, 200)) for _ in range(60)]
    near = texts[3].split()
    texts += [texts[0], texts[0].upper(), " ".join([*near, "more"]), "", "  ", None, "one", "one", words(rng, 30_000), "é 日本 \x00 🎉"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (7, "another text under a used id", None, "s1", 1, None, None, None), (None, texts[9], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def plain_links(rows):
    def grams(text):
        w = re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(r.text) for r in rows]
    return [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


def test_near_copies_match_all_pairs(documents):
    rows = documents.collect()
    want = sorted((str(r.doc_id), n) for r, n in zip(rows, plain_links(rows)))
    got = near_copies.link_near_copies(documents).collect()
    assert sorted((str(r.doc_id), r.links) for r in got) == want


def test_one_of_each_group_stays(documents, no_documents):
    kept = near_copies.drop_near_copies(documents)
    rows = kept.collect()
    assert kept.columns == documents.columns
    assert not any(plain_links(rows))
    assert {r.text for r in rows} >= {None, "", "  ", "one", "another text under a used id"}
    assert near_copies.drop_near_copies(no_documents).count() == 0


def test_more_bands_for_more_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995


def test_blocks_of_a_large_group_lose_no_link(spark):
    base = words(random.Random(1), 120).split()
    texts = [(i, " ".join([*base, f"end{i}"])) for i in range(600)]
    got = near_copies.link_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 599)}


def test_quality_learns_held_out_labels(spark, no_documents):
    rng = random.Random(2)
    rows = [(i, words(rng, 80) if i % 2 else "!!! ".join(words(rng, 40).upper().split()), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 300").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 300").select("quality", quality.quality_score("text", model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in scored]) > 0.95
    untrained = quality.fit_quality(no_documents, docs.select("doc_id", "quality").limit(0))
    odd = spark.createDataFrame([("",), (None,), ("x" * 300_000,)], "text string")
    assert [r.s for r in odd.select(quality.quality_score("text", untrained).alias("s")).collect()] == [0.5] * 3


def test_byte_pairs_match_the_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    codec = bpe.BytePairCodec(open(path, encoding="utf-8").read())
    texts = [r.text or "" for r in documents.collect()] + ["<|endoftext|>a <|endoftext|>", "we've 'S\x85b\xa0c  \n\n d", "ab" * 900]
    ids, offsets = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert codec.decode(ids, offsets) == texts
    encoded = bpe.encode_documents(documents, path)
    assert encoded.columns == documents.columns and encoded.where("size(token_ids) = 0").count() == 2


def test_special_tokens_outlive_forgotten_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 3)
    codec = bpe.BytePairCodec(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    for text in ("one two three four", "five<|endoftext|>six", "seven<|endoftext|>"):
        ids, _ = codec.encode([text])
        assert ids.tolist().count(codec.special["<|endoftext|>"]) == text.count("<|endoftext|>")


def test_mix_meets_its_targets(documents, no_documents):
    mixed = mixing.mix_sources(documents, mixing.word_count("text")).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed) and len(mixed) == documents.count()
    for source in {r.doc.source for r in mixed}:
        own = [r for r in mixed if r.doc.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
    assert mixing.mix_sources(no_documents, mixing.word_count("text")).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    wanted = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.4)]
    got = mixing.apportion(spark.createDataFrame(wanted, "source string, wanted double"), "wanted", 7, ["source"])
    quotients = sorted(((w / (2 * i + 1), s) for s, w in wanted for i in range(7)), reverse=True)[:7]
    assert {r.source: r.seats for r in got.collect()} == {s: sum(q[1] == s for q in quotients) for s, _ in wanted}


def test_archives_give_pages_back(spark, tmp_path):
    long_page = "<p>é" * 60_000
    pages = [("a", "http://x/ü\r\nfake: 1", long_page, None), ("b", None, "", None), ("c", "http://y", "WARC/1.1\r\n\r\n0\r\n\r\n", None), ("d", "http://z", long_page, "a"), ("a", "http://x/ü\r\nfake: 1", long_page, None)]
    table = spark.createDataFrame(pages, "record_id string, target_uri string, payload string, refers_to string")
    archives.write_archives(table.withColumn("payload_digest", F.sha1(F.col("payload").cast("binary"))), f"{tmp_path}/w")
    got = sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest, r.complete) for r in archives.read_archives(spark, f"{tmp_path}/w").collect())
    want = [(i, "revisit" if r else "response", len(p.encode()), hashlib.sha1(p.encode()).hexdigest(), True) for i, _, p, r in pages]
    assert got == sorted(want)


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((700, 12)).astype(np.float32)
    base[100:160] = base[100]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    exact, hits = base.astype(np.float64), 0
    for q in range(0, 700, 20):
        scores = np.einsum("ij,j->i", exact, exact[q])
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 350 and hits >= 0.95 * 350
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_winnowing_keeps_the_rightmost_least_hash(spark):
    rng = random.Random(8)
    texts = [words(rng, n) for n in (3, 5, 11, 12, 13, 90)] + ["same run here again now " * 20, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprints.fingerprint("text").alias("f"))
    hashed = spark.createDataFrame([(t, i, w) for t in texts if t for i, w in enumerate(t.split())], "text string, i int, w string")
    word = {(r.text, r.i): r.h for r in hashed.select("text", "i", F.xxhash64("w").alias("h")).collect()}
    for row in df.collect():
        n = len((row.text or "").split())
        runs = [[word[row.text, j] for j in range(i, min(i + 5, n))] for i in range(max(1, n - 4))] if n else []
        got = spark.createDataFrame([(r,) for r in runs], "r array<long>").select(F.xxhash64("r")).collect() if runs else []
        low = [g[0] & 0xFFFFFFFF for g in got]
        spans = [range(i, min(i + 8, len(low))) for i in range(max(1, len(low) - 7))] if low else []
        want = list(dict.fromkeys(min(s, key=lambda i: (low[i], -i)) for s in spans))
        assert [(x >> 31, (1 << 31) - 1 - (x & (1 << 31) - 1) - 1) for x in row.f] == [(low[i], i) for i in want]


def test_next_document_by_id(spark):
    rows = [(i * 3, f"t{i}") for i in range(2000)]
    got = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), {}).collect()
    assert {r.doc_id: r.next_text for r in got} == {i: rows[(k + 1) % 2000][1] for k, (i, _) in enumerate(rows)}


def test_language_model_scores(documents, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = language_model.score_texts(documents.select("doc_id", "text"), F.col("doc_id") % 2 == 0, path).collect()
    split = lambda text: re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower()) + [None]
    rows = documents.collect()
    counts = {}
    for token in (t for r in rows if r.doc_id is not None and r.doc_id % 2 == 0 for t in split(r.text)):
        counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    want = sorted((str(r.doc_id), len(split(r.text)), round(sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in split(r.text)), 4)) for r in rows)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_token_ids_are_handed_out_run_by_run():
    """The ids of a large batch of made-up texts come in several parts, the first before the next batch is read."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        reader = language_model.word_reader(file.read())
    rng = random.Random(9)
    texts = [words(rng, 300) for _ in range(400)] + [None, ""]
    taken = []
    batches = (taken.append(n) or pa.array(texts) for n in range(2))
    parts = language_model.token_lists(batches, reader)
    first = next(parts)
    assert taken == [0] and len(first) < len(texts)
    got = [ids for part in (first, *parts) for ids in part.to_pylist()]
    assert got == 2 * [reader.read(np.frombuffer((t or "").encode(), np.uint8), np.array([0, len((t or "").encode())]))[2].tolist() for t in texts]


@pytest.fixture(scope="module")
def token_texts(spark):
    """Made-up token ids: each token is followed by one of two others."""
    rng, rows = random.Random(3), []
    for n in range(400):
        ids = [rng.randrange(300)]
        while len(ids) < 60:
            ids.append((ids[-1] * 7 + rng.randrange(2)) % 300)
        rows.append((ids, n % 32))
    return spark.createDataFrame(rows, "ids array<int>, part int").repartition(3).cache()


@pytest.fixture(scope="module")
def models(token_texts):
    plain = language_model.untrained_model(400, lambda classes: language_model.count_pairs(token_texts.select("ids"), classes))
    return plain, language_model.train_attention(plain, token_texts)


def test_chances_of_all_tokens_sum_to_one(models):
    total = sum(np.exp(models[1].log_chances(np.array([7, 9, t]), np.array([0, 3]))[2]) for t in range(400))
    assert abs(total - 1) < 1e-3


def test_training_helps_on_other_texts(models, token_texts):
    ids = [5]
    while len(ids) < 200:
        ids.append((ids[-1] * 7 + len(ids) % 3 % 2) % 300)
    before, after = (m.log_chances(np.array(ids), np.array([0, 200])).mean() for m in models)
    assert after > before + 0.3
    untouched = language_model.train_attention(models[0], token_texts.limit(0))
    assert all((untouched.weights[k] == v).all() for k, v in models[0].weights.items())


def test_windows_score_like_plain_attention(models):
    """Each token is scored once, from the tokens of its own text that its window shows."""
    model, w = models[1], models[1].weights
    edges, context, stride = [0, 5, 5, 75, 120], language_model.CONTEXT, language_model.STRIDE
    ids = np.random.default_rng(1).integers(0, 300, edges[-1])
    want = []
    for at, token in enumerate(ids):
        start = max(e for e in edges[:-1] if e <= at)
        before = [399 if i == start else ids[i - 1] for i in range(at + 1)]
        window = at // stride * stride - context
        seen = [i for i in range(max(start, window), at + 1)]
        query = w["embed"][before[at]] @ w["query"]
        force = np.exp([query @ (w["embed"][before[i]] @ w["key"]) + w["distance"][at % stride, i - window] for i in seen])
        state = w["embed"][before[at]] + sum(f * (w["embed"][before[i]] @ w["value"]) for f, i in zip(force / force.sum(), seen))
        odds = np.exp(state @ w["classes"] + w["bias"])
        own, previous = model.token_class[token], model.token_class[before[at]]
        want.append(np.log(odds[own] / odds.sum()) + model.share[previous, model.share_column[token]])
    assert np.allclose(model.log_chances(ids, np.array(edges)), want, atol=1e-3)


def test_gradients_are_those_of_the_loss(models):
    model = models[0]
    ids = np.random.default_rng(2).integers(0, 300, 90)
    inputs, texts, targets = language_model.windows(ids, np.array([0, 40, 90]), 399)
    exact = {k: v.astype(float) for k, v in model.weights.items()}

    def loss(weights):
        tried = language_model.AttentionModel(weights, model.token_class, model.share, model.share_column)
        logits = tried._attend(inputs, texts)["state"] @ weights["classes"] + weights["bias"]
        chances = (logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)))[targets >= 0]
        return -chances[np.arange(len(chances)), model.token_class[targets[targets >= 0]]].mean()

    tokens, gradients = model.gradients(inputs, texts, targets)
    for name, gradient in gradients.items():
        for _ in range(4):
            at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
            own = (tokens[at[0]], at[1]) if name == "embed" else at
            high, low = ({**exact, name: exact[name].copy()} for _ in range(2))
            high[name][own] += 1e-4
            low[name][own] -= 1e-4
            assert abs((loss(high) - loss(low)) / 2e-4 - gradient[at]) < 1e-4
            gradient[at] = 0


def test_shards_are_even_and_numbered(documents, no_documents):
    rows = sharding.shard_documents(documents.where("length(text) < 5000 or text is null"), 4).collect()
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) < 2500
    assert sharding.shard_documents(no_documents).count() == 0


def test_copies_that_fit_share_a_shard(spark):
    rng = random.Random(12)
    texts = [words(rng, rng.randrange(5, 60)) for _ in range(3000)]
    share = sum(len(t) + 1 for t in texts) / 8
    for part in (0.9, 0.5, 0.3, 0.1, 2.5):
        text = words(rng, 50)
        texts += [text] * int(part * share / len(text))
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    sizes, homes = [0] * 8, {}
    for r in rows:
        sizes[r.shard] += r.size
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and max(sizes) < 1.03 * sum(sizes) / 8 and min(sizes) > 0.97 * sum(sizes) / 8
    assert [len(h) for t, h in homes.items() if len(h) > 1] == [len(homes[texts[-1]])]


def test_quotes_link_messages(spark):
    # Messages made up for the test.
    rows = [(1, 1, "user", "Hello  there"), (1, 2, "bot", "> hello there\n\nHi."), (1, 3, "user", ">> Hello there\n> Hi.\nBye"), (1, 4, "bot", "> gone\n>> Hi.\nLate"), (2, 5, "user", "> Hello there\nElsewhere"), (None, 6, None, None)]
    got = {r.message_id: r for r in threads.link_quotes(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()}
    assert {i: (r.parent_id, r.thread_id, r.depth) for i, r in got.items()} == {1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (2, 1, 2), 5: (None, 5, 0), 6: (None, 6, 0)}
    assert got[3].text == "Bye"


def test_message_numbers_repeat_in_other_conversations(spark):
    # Messages made up for the test.
    rows = [(c, i, "user", t) for c in (1, 2, None) for i, t in ((1, f"Start {c}"), (2, f"> Start {c}\nNext"), (3, "> Next\nLast"))]
    got = threads.link_quotes(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()
    assert len(got) == 9
    assert {(r.conv_id, r.message_id, r.parent_id, r.thread_id, r.position) for r in got} == {(c, i, i - 1 or None, 1, i - 1) for c in (1, 2, None) for i in (1, 2, 3)}


@pytest.mark.parametrize("long_conversation", [2, 50_000])
def test_a_repeated_text_is_answered_where_it_stood_last(spark, monkeypatch, long_conversation):
    monkeypatch.setattr(threads, "LONG_CONVERSATION", long_conversation)
    # Messages made up for the test.
    texts = ["ok", "ok", "> ok\nFine", "Else", "ok", "More", "And more", "> ok\nok", "> ok\nLast"]
    rows = [(1, i, "user", t) for i, t in enumerate(texts, 1)]
    got = threads.link_quotes(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in got if r.parent_id} == {3: 2, 8: 5, 9: 8}


@pytest.mark.parametrize("long_conversation", [2, 50_000])
def test_threads_read_in_reply_order(spark, monkeypatch, long_conversation):
    monkeypatch.setattr(threads, "LONG_CONVERSATION", long_conversation)
    # Messages made up for the test: two threads whose replies alternate, some to one message.
    texts = ["Red", "Blue", "> Red\nRose", "> Blue\nSky", "> Red\nFire", "> Rose\nThorn", "> Blue\nSea", "> Fire\nSmoke"]
    rows = [(c, i * 3, "user", t) for c in (1, None) for i, t in enumerate(texts, 1)]
    got = threads.link_quotes(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()
    assert len(got) == len(rows)
    for conversation in (1, None):
        told = [[r.text for r in sorted(got, key=lambda r: r.position) if (r.conv_id, r.thread_id) == (conversation, first)] for first in (3, 6)]
        assert told == [["Red", "Rose", "Fire", "Thorn", "Smoke"], ["Blue", "Sky", "Sea"]]
        assert sorted(r.position for r in got if r.conv_id == conversation) == [0, 0, 1, 1, 2, 2, 3, 4]


def test_parts_of_messages_are_found(spark):
    # Messages made up for the test.
    texts = [
        "The build fails. It began on Monday. Who can look?\n\nLogs are attached.",
        "It began on Monday.",
        "> The build fails. It\n> began on Monday.\nSince when?",
        "> Who can look?\nI can.\n> Logs are attached.\nThanks.",
        "First\n> as the manual says\nlast",
        "> First\n>> as the manual says\n> last\nRight.",
        "> logs are  attached.\nWhere?",
        "> never said\nNew.",
    ]
    rows = [(1, i, "user", t) for i, t in enumerate(texts, 1)]
    got = threads.link_quotes(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()
    assert {r.message_id: r.parent_id for r in got if r.parent_id} == {3: 1, 4: 1, 6: 5, 7: 1}
