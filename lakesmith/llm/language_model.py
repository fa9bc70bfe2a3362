"""Score texts with a small language model and, for comparison, by word frequency.

The model is one layer of causal self-attention over subword ids, trained in numpy
by all tasks, on all texts to learn from.
Texts are scored in windows that overlap: each token is scored once, with at least
``CONTEXT`` tokens before it in view. A token's probability is that of its class
(frequent tokens are classes of their own) times its share in the class.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.bpe import PIECES, BytePairCodec, codec, ranges, read_vocabulary
from lakesmith.llm.shared import stored
from lakesmith.llm.text import LOWER, WHITE, find_spans, span_hashes, text_slices, word_hashes
from lakesmith.tables import load

CONTEXT = 16
STRIDE = 16
WIDTH = 16
#: Windows scored at once, few enough that their numbers stay in the processor's cache.
SCORED_WINDOWS = 64
#: Tokens that are classes of their own, and classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 224, 32
#: Windows of each step of training, and the pace it begins with.
STEP_WINDOWS, FIRST_RATE = 64, 0.04
#: Texts are dealt into 32 parts, which train in rounds of growing size that end here.
ROUND_ENDS = (1, 2, 4, 8, 12, 18, 24, 32)
#: Numbers of a model that are averaged together.
BLOCK = 2048
#: Most frequent words, whose counts every task holds.
HEAD_WORDS = 50_000
REMEMBERED_WORDS = 100_000
#: Words that a task holds before it counts them.
COUNTED_WORDS = 1 << 20


class WordTokens:
    """Subword ids of whole texts, remembered by word. Letters are put in lower case
    (ASCII), white space counts as one space, and a text ends with the end token."""

    def __init__(self, pieces: BytePairCodec):
        self.pieces = pieces
        self.end = pieces.size - 1
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.start, self.length = np.array([self.end]), np.array([0]), np.array([1])

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        parts = [[" " + w] if w.isalpha() else PIECES.findall(" " + w) for w in words]
        ids, counts = self.pieces.encode_pieces(list(chain.from_iterable(parts)))
        offsets = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, parts)])]
        self.known.update(zip(hashes, range(len(self.start), len(self.start) + len(words))))
        self.start = np.concatenate([self.start, offsets[:-1] + len(self.pool)])
        self.length = np.concatenate([self.length, np.diff(offsets)])
        self.pool = np.concatenate([self.pool, ids])

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words and each text's first (and the end), then the ids of
        all texts, one after the other, and the texts' offsets into them."""
        begins, ends, first = find_spans(~WHITE[data], offsets)
        found = span_hashes(LOWER[data], begins, ends).view(np.int64)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
            self.pieces.forget()
        coded = pa.array(found).dictionary_encode()
        distinct, word = coded.dictionary.to_numpy().tolist(), coded.indices.to_numpy()
        known = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            at = np.empty(len(distinct), np.int64)
            at[word] = np.arange(len(word))
            known[new] = np.arange(len(self.start), len(self.start) + len(new))
            spans = zip(begins[at[new]].tolist(), ends[at[new]].tolist())
            plain = data.tobytes().lower()
            self._learn([distinct[i] for i in new.tolist()], [plain[a:b].decode() for a, b in spans])
        # Code 0, the end token, stands after the words of each text.
        codes = np.zeros(len(word) + len(offsets) - 1, np.int64)
        codes[np.arange(len(word)) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))] = known[word]
        lengths = self.length[codes]
        edges = np.concatenate([[0], np.cumsum(lengths)])[first + np.arange(len(offsets))]
        return found, first, self.pool[ranges(self.start[codes], lengths)], edges


_readers: dict[int, WordTokens] = {}


def word_reader(description: str) -> WordTokens:
    """One reader for each vocabulary and worker process, so that tasks share what it remembers."""
    key = hash(description)
    if key not in _readers:
        _readers[key] = WordTokens(codec(description))
    return _readers[key]


def token_lists(batches: Iterator[pa.Array], reader: WordTokens) -> Iterator[pa.Array]:
    """Token ids of each text, handed out run by run, so that a task never holds those of a whole batch."""
    for texts in batches:
        for _, _, data, offsets in text_slices(texts):
            _, _, ids, edges = reader.read(data, offsets)
            yield pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))


def windows(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows of ``CONTEXT + STRIDE`` inputs, of which the last
    ``STRIDE`` predict the window's targets.

    Returns inputs, the text of each input (-1 before the first), and targets (-1
    after the last). The first token of a text is predicted from the end token.
    """
    ids = ids.astype(np.int32)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    before = np.concatenate([ids[:0], [np.int32(end)], ids[:-1]])[: len(ids)]
    before[offsets[:-1][np.diff(offsets) > 0]] = end
    rows = -(-len(ids) // STRIDE)
    after = rows * STRIDE - len(ids)
    view = np.arange(rows)[:, None] * STRIDE + np.arange(CONTEXT + STRIDE)
    inputs = np.concatenate([np.full(CONTEXT, end, np.int32), before, np.full(after, end, np.int32)])[view]
    texts = np.concatenate([np.full(CONTEXT, -1, np.int32), owner, np.full(after, -2, np.int32)])[view]
    return inputs, texts, np.concatenate([ids, np.full(after, -1, np.int32)]).reshape(rows, STRIDE)


PAST = np.arange(CONTEXT + STRIDE) <= np.arange(CONTEXT, CONTEXT + STRIDE)[:, None]


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply all rows of a stack in one go."""
    return (rows.reshape(-1, rows.shape[2]) @ weights).reshape(*rows.shape[:2], -1)


@dataclass
class AttentionModel:
    """Weights by name, each token's class, and the log share of each token in its
    class after a token of each class (``share_column``: its column there)."""

    weights: dict[str, np.ndarray]
    token_class: np.ndarray
    share: np.ndarray
    share_column: np.ndarray

    def _attend(self, inputs: np.ndarray, texts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        seen = w["embed"][inputs]
        now = seen[:, CONTEXT:]
        query, key, value = _times(now, w["query"]), _times(seen, w["key"]), _times(seen, w["value"])
        scores = query @ key.transpose(0, 2, 1) + w["distance"]
        np.exp(scores, out=scores)
        scores *= PAST & (texts[:, None, :] == texts[:, CONTEXT:, None])
        scores /= scores.sum(axis=2, keepdims=True)
        return {"seen": seen, "query": query, "key": key, "value": value, "shares": scores, "state": now + scores @ value}

    @cached_property
    def projected(self) -> list[np.ndarray]:
        """Query, key and value of every token of the trained model."""
        return [self.weights["embed"] @ self.weights[k] for k in ("query", "key", "value")]

    def log_chances(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each token of a run of texts."""
        inputs, texts, targets = windows(ids, offsets, len(self.token_class) - 1)
        out = np.empty(targets.shape)
        w = self.weights
        classes, bias = w["classes"], w["bias"]
        queries, keys, values = self.projected
        # Later tokens get no share of attention.
        distance, every = np.where(PAST, w["distance"], np.float32(-np.inf)), np.ones((CONTEXT + STRIDE, 1), np.float32)
        odds, held = np.exp(bias), np.empty((SCORED_WINDOWS * STRIDE, len(bias)), np.float32)
        for i in range(0, len(inputs), SCORED_WINDOWS):
            some = slice(i, i + SCORED_WINDOWS)
            seen, of = inputs[some], texts[some]
            now = seen[:, CONTEXT:]
            shares = queries.take(now, axis=0) @ keys.take(seen, axis=0).transpose(0, 2, 1)
            shares += distance
            np.exp(shares, out=shares)
            mixed = np.flatnonzero(of[:, 0] != of[:, -1])
            shares[mixed] *= of[mixed, None, :] == of[mixed, CONTEXT:, None]
            state = shares @ values.take(seen, axis=0)
            state /= shares @ every
            state += w["embed"].take(now, axis=0)
            state = state.reshape(-1, WIDTH)
            logits = np.matmul(state, classes, out=held[: len(state)])
            own = self.token_class[targets[some].ravel()]
            chosen = logits[np.arange(len(own)), own] + bias[own]
            out[some] = (chosen - np.log(np.exp(logits, out=logits) @ odds)).reshape(-1, STRIDE)
        previous = self.token_class[inputs[:, CONTEXT:].ravel()[: len(ids)]]
        return out.ravel()[: len(ids)] + self.share[previous, self.share_column[ids]]

    def gradients(self, inputs: np.ndarray, texts: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients of the mean negative log probability of the targets' classes.
        That of ``embed`` has rows only for the tokens returned with it."""
        w, s = self.weights, self._attend(inputs, texts)
        state, wanted = s["state"].reshape(-1, WIDTH), targets.ravel()
        slope = state @ w["classes"]
        slope += w["bias"]
        np.exp(slope, out=slope)
        total = slope @ np.ones(slope.shape[1], np.float32)
        real = np.flatnonzero(wanted >= 0)
        slope[real, self.token_class[wanted[real]]] -= total[real]
        weigh = ((wanted >= 0) / (max(len(real), 1) * total)).astype(np.float32)[:, None]
        to_state = (slope @ w["classes"].T * weigh).reshape(s["state"].shape)
        to_shares = to_state @ s["value"].transpose(0, 2, 1)
        to_scores = s["shares"] * (to_shares - (to_shares * s["shares"]).sum(axis=2, keepdims=True))
        to_query = to_scores @ s["key"]
        to_key = to_scores.transpose(0, 2, 1) @ s["query"]
        to_value = s["shares"].transpose(0, 2, 1) @ to_state
        to_seen = _times(to_key, w["key"].T) + _times(to_value, w["value"].T)
        to_seen[:, CONTEXT:] += to_state + _times(to_query, w["query"].T)
        order = np.argsort(inputs, axis=None, kind="stable")
        ordered = inputs.ravel()[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))

        def weight(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])

        return ordered[starts], {
            "embed": np.add.reduceat(to_seen.reshape(-1, WIDTH)[order], starts),
            "query": weight(s["seen"][:, CONTEXT:], to_query),
            "key": weight(s["seen"], to_key),
            "value": weight(s["seen"], to_value),
            "distance": to_scores.sum(axis=0),
            "classes": (state * weigh).T @ slope,
            "bias": weigh[:, 0] @ slope,
        }


#: (class of the token before, token, how often), each pair once, for given classes; tokens of class -1 are left out.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def pair_codes(ids: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Class of the token before times the number of tokens, plus the token. The end token stands before each text."""
    before = np.concatenate([ids[:0], [len(classes) - 1], ids[:-1]])[: len(ids)]
    before[offsets[:-1][np.diff(offsets) > 0]] = len(classes) - 1
    own = classes[before]
    return (own * len(classes) + ids)[own >= 0]


def token_classes(counts: np.ndarray, pairs: Callable[[np.ndarray], Pairs]) -> np.ndarray:
    """Put tokens into classes: the most frequent alone, the others with tokens that
    follow similar frequent ones."""
    size = len(counts)
    order = np.argsort(-counts, kind="stable")
    classes = np.full(size, -1)
    classes[order[:OWN_CLASSES]] = np.arange(OWN_CLASSES)
    rest = order[OWN_CLASSES:]
    follows = np.zeros((size, OWN_CLASSES))
    before, token, n = pairs(classes)
    follows[token, before] = n
    profile = np.sqrt(follows[rest] / np.maximum(follows[rest].sum(axis=1, keepdims=True), 1))
    profile -= np.average(profile, axis=0, weights=counts[rest] + 1e-9)
    _, directions = np.linalg.eigh((profile * counts[rest][:, None]).T @ profile)
    first, second = (profile @ directions[:, -i] for i in (1, 2))

    def parts(values: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        by_value = np.argsort(values, kind="stable")
        out = np.empty(len(values), np.int64)
        mass = np.cumsum(weights[by_value])
        out[by_value] = np.minimum((mass - weights[by_value]) * n // max(mass[-1], 1e-9), n - 1)
        return out

    mass = counts[rest] + 1e-3
    column = parts(first, mass, 8)
    for c in range(8):
        own = np.flatnonzero(column == c)
        if len(own):
            classes[rest[own]] = OWN_CLASSES + c * (SHARED_CLASSES // 8) + parts(second[own], mass[own], SHARED_CLASSES // 8)
    return classes


def class_shares(counts: np.ndarray, classes: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Log share of each token in its class, by the class of the token before, and
    each token's column. Tokens not met in learning share one column per class."""
    n = OWN_CLASSES + SHARED_CLASSES
    met = np.flatnonzero(counts)
    column = n + np.searchsorted(met, np.arange(len(classes)))
    column[counts == 0] = classes[counts == 0]
    smooth = counts + 0.1
    plain = smooth / np.bincount(classes, smooth, n)[classes]
    columns, own_class = np.zeros(n + len(met)), np.concatenate([np.arange(n), classes[met]])
    columns[column] = plain
    share = np.tile((5 * columns + 1e-30).astype(np.float32), (n, 1))
    before, token, times = pairs
    share[before, column[token]] += times.astype(np.float32)
    after = np.bincount(before * n + classes[token], times, n * n).reshape(n, n)
    np.log(share, out=share)
    share -= np.log(after + 5).astype(np.float32)[:, own_class]
    return share, column


class Descent:
    """Adam: changes a model's weights by gradients; a token's only when it is seen."""

    def __init__(self, model: AttentionModel):
        self.model, self.step = model, 0
        self.mean, self.spread = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def learn(self, inputs: np.ndarray, texts: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.step += 1
        pace = np.float32(rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step))
        tokens, gradients = self.model.gradients(inputs, texts, targets)
        for k, g in gradients.items():
            at = tokens if k == "embed" else slice(None)
            mean = self.mean[k][at] * np.float32(0.9) + np.float32(0.1) * g
            spread = self.spread[k][at] * np.float32(0.99) + np.float32(0.01) * g * g
            self.mean[k][at], self.spread[k][at] = mean, spread
            self.model.weights[k][at] -= pace * mean / (np.sqrt(spread) + np.float32(1e-8))


def untrained_model(size: int, pairs: Callable[[np.ndarray], Pairs]) -> AttentionModel:
    """A model that knows how often tokens follow each other, which ``pairs`` counts,
    but whose attention has learned nothing yet."""
    rng = np.random.default_rng(0)
    n = OWN_CLASSES + SHARED_CLASSES
    shapes = {"embed": (size, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "classes": (WIDTH, n)}
    weights = {k: (rng.standard_normal(v) * 0.1).astype(np.float32) for k, v in shapes.items()}
    _, token, times = pairs(np.zeros(size, np.int64))
    counts = np.bincount(token, times, size)
    classes = token_classes(counts, pairs)
    seen = np.bincount(classes, counts, n) + 1
    weights |= {"distance": np.zeros((STRIDE, CONTEXT + STRIDE), np.float32), "bias": np.log(seen / seen.sum()).astype(np.float32)}
    return AttentionModel(weights, classes, *class_shares(counts, classes, pairs(classes)))


def token_runs(batches: Iterator[pa.RecordBatch], most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of several whole texts, about ``most`` together, and the texts' offsets into them."""
    for batch in batches:
        column = batch.column(0)
        edges = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + most, side="right")) - 1)
            yield column.slice(first, last - first).flatten().to_numpy().astype(np.int64), edges[first : last + 1] - edges[first]
            first = last


def count_pairs(tokens: DataFrame, classes: np.ndarray) -> Pairs:
    """Count the tokens of all texts by the class of the token before them."""
    shared = tokens.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets in token_runs(batches):
            codes, n = np.unique(pair_codes(ids, offsets, shared.value), return_counts=True)
            yield pa.record_batch([pa.array(codes), pa.array(n)], ["pair", "n"])

    counted = tokens.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    codes, n = (counted.column(k).to_numpy().astype(np.int64) for k in ("pair", "n"))
    return codes // len(classes), codes % len(classes), n


def mean_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the rows (block, seen, weights) of each block, weighed by ``seen``."""
    sums: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for block, n, part in zip(*(column.to_pylist() for column in batch.columns)):
            sums[block] = sums.get(block, 0) + n * np.frombuffer(part, np.float32).astype(float)
            seen[block] = seen.get(block, 0) + n
    means = [(total / seen[block]).astype(np.float32).tobytes() for block, total in sums.items()]
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["block", "weights"])


def train_attention(model: AttentionModel, tokens: DataFrame) -> AttentionModel:
    """Train the attention layer on all texts of ``tokens`` (ids, part: 0 to 31), each seen once.

    In every round each task starts from the same weights and learns from its texts of
    the round; Spark then averages the tasks' weights by the windows that they saw.
    """
    names, size = list(model.weights), len(model.token_class)
    context = tokens.sparkSession.sparkContext
    for begin, end in zip((0, *ROUND_ENDS), ROUND_ENDS):
        shared, rate = context.broadcast((model.weights, model.token_class)), FIRST_RATE * (1 - (begin + end) / 2 / ROUND_ENDS[-1])

        def train(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            weights, classes = shared.value
            own = AttentionModel({k: v.copy() for k, v in weights.items()}, classes, np.zeros((0, 0)), np.zeros(0))
            descent, rng, seen = Descent(own), np.random.default_rng(0), 0
            for ids, offsets in token_runs(batches):
                inputs, texts, targets = windows(ids, offsets, size - 1)
                order = rng.permutation(len(inputs))
                for some in (order[i : i + STEP_WINDOWS] for i in range(0, len(order), STEP_WINDOWS)):
                    descent.learn(inputs[some], texts[some], targets[some], rate * len(some) / STEP_WINDOWS)
                seen += len(inputs)
            if seen:
                flat = np.concatenate([own.weights[k].ravel() for k in names])
                blocks = [flat[i : i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
                yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks)), pa.array(blocks)], ["block", "seen", "weights"])

        trained = tokens.where(F.col("part").between(begin, end - 1)).select("ids").mapInArrow(train, "block int, seen long, weights binary")
        means = trained.repartition("block").mapInArrow(mean_blocks, "block int, weights binary").toArrow().sort_by("block")
        shared.unpersist()
        if len(means):
            flat = np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32)
            parts = np.split(flat, np.cumsum([model.weights[k].size for k in names])[:-1])
            weights = {k: part.reshape(model.weights[k].shape) for k, part in zip(names, parts)}
            model = AttentionModel(weights, model.token_class, model.share, model.share_column)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, as a 64-bit hash, occurs in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                held.append(word_hashes(data, offsets)[0])
                size += len(held[-1])
                if size > COUNTED_WORDS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, vocabulary_path: str) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) by the model and by word frequency.

    ``learn`` marks the rows to learn from. Returns doc_id, n_tokens (words and one
    end), n_known (of them seen in learning), train_tokens, base_score (add-one word
    frequencies) and score, both log10. A null text is an empty one: its end alone counts.
    """
    spark = docs.sparkSession
    description = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary_path))
    lessons = docs.where(learn)
    counts = stored(count_words(lessons), "word-counts")
    ends = lessons.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, floor = words + ends, float(np.log10(words + ends + distinct + (ends > 0) + 1))
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas().sort_values("word")
    head_word, head_score = head["word"].to_numpy(np.int64), np.log10(head["n"].to_numpy(float) + 1) - floor

    @F.arrow_udf("array<int>")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return token_lists(batches, word_reader(description.value))

    part = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(ROUND_ENDS[-1])).cast("int")
    learned = stored(lessons.select(tokenise("text").alias("ids"), part.alias("part")), "tokens")
    model = untrained_model(codec(description.value).size, partial(count_pairs, learned.select("ids")))
    shared = spark.sparkContext.broadcast((train_attention(model, learned), head_word, head_score))

    @F.arrow_udf("struct<words:bigint,head_known:bigint,head_score:double,rare:array<bigint>,score:double>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, head_word, head_score = shared.value
        reader = word_reader(description.value)
        for first, last, data, offsets in chain.from_iterable(text_slices(texts, 1 << 19) for texts in batches):
            found, starts, ids, edges = reader.read(data, offsets)
            at = np.minimum(np.searchsorted(head_word, found), max(len(head_word) - 1, 0))
            frequent = head_word[at] == found if len(head_word) else np.zeros(len(found), bool)
            owner = np.repeat(np.arange(last - first), np.diff(starts))
            known = np.bincount(owner[frequent], minlength=last - first)
            score = np.bincount(owner[frequent], head_score[at[frequent]] if len(head_word) else None, last - first).astype(float)
            rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~frequent], minlength=last - first))]).astype(np.int32)
            chance = np.concatenate([[0], np.cumsum(model.log_chances(ids, edges))])[edges]
            columns = [
                pa.array(np.diff(starts)),
                pa.array(known),
                pa.array(score),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~frequent])),
                pa.array(np.diff(chance) / np.log(10)),
            ]
            yield pa.StructArray.from_arrays(columns, ["words", "head_known", "head_score", "rare", "score"])

    scored = stored(docs.select("doc_id", read("text").alias("r")).select("doc_id", "r.*", F.monotonically_increasing_id().alias("row")), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.hint("shuffle_hash"), "word")
    sums = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    end_score = float(np.log10(ends + 1)) - floor
    rare_base = F.coalesce("rare_score", F.lit(0.0)) - F.size("rare") * floor
    return scored.join(sums, "row", "left").select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("head_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_score") + rare_base + end_score).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one in seven ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scores = score_texts(load(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out, path)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
