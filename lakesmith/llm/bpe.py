"""Byte-pair encoding and decoding with a published byte-level vocabulary.

Every piece of text keeps a segment tree over the ranks of its adjacent pairs.
The root names the leftmost pair of lowest rank; merging it updates three
leaves and their ancestors. Many pieces are merged side by side in numpy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.tables import load

#: How byte-level vocabularies of this kind split text before merging: English
#: contractions, then runs of letters, digits or other marks with the space before them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces whose ids a task remembers; beyond them it starts afresh.
REMEMBERED_PIECES = 300_000

FREE = np.int64(1) << 60


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file:
    printable Latin-1 characters are themselves, the others follow from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of all given ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class BytePairCodec:
    """Encodes and decodes texts by the vocabulary in ``description`` (the file's JSON text)."""

    def __init__(self, description: str):
        content = json.loads(description)
        vocab, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        tokens |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(tokens) + 1
        pool = [tokens.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(pool), np.uint8)
        self.token_length = np.array([len(t) for t in pool])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = vocab[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs] + [FREE])
        order = np.argsort(keys, kind="stable")
        self.pair_key, self.pair_rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs] + [0])
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.forget()

    def forget(self) -> None:
        """Remember the special tokens alone, each of which is one id."""
        self.known = {token: n for n, token in enumerate(self.special)}
        self.pool = np.array(list(self.special.values()), np.int64)
        self.start, self.length = np.arange(len(self.pool)), np.ones(len(self.pool), np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.searchsorted(self.pair_key, key)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], FREE)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of byte ids (each ``lengths`` long); returns ids and which of them live."""
        rows, width = symbols.shape
        alive = np.arange(width) < lengths[:, None]
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = np.tile(np.arange(-1, width - 1), (rows, 1))
        tree = np.full((rows, 2 * width), FREE)
        if width > 1:
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            ranked = (ranks < FREE) & alive[:, 1:]
            tree[:, width:-1] = np.where(ranked, ranks * width + np.arange(width - 1), FREE)
            for node in range(width - 1, 0, -1) if width < 64 else ():
                tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
            level = width // 2 if width >= 64 else 0
            while level:
                tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
                level //= 2
        active = np.flatnonzero(tree[:, 1] < FREE) if width > 1 else np.zeros(0, np.int64)
        while len(active):
            best = tree[active, 1]
            left = best % width
            right = after[active, left]
            beyond = after[active, right]
            previous = before[active, left]
            merged = self.merged[best // width]
            symbols[active, left] = merged
            alive[active, right] = False
            after[active, left] = beyond
            has_next = beyond < lengths[active]
            before[active[has_next], beyond[has_next]] = left[has_next]
            next_rank = self._rank(merged, symbols[active, np.minimum(beyond, width - 1)])
            tree[active, width + right] = FREE
            tree[active, width + left] = np.where(has_next & (next_rank < FREE), next_rank * width + left, FREE)
            has_previous = previous >= 0
            held = np.maximum(previous, 0)
            previous_rank = self._rank(symbols[active, held], merged)
            changed = np.where(has_previous & (previous_rank < FREE), previous_rank * width + held, FREE)
            tree[active[has_previous], width + held[has_previous]] = changed[has_previous]
            for leaf in (left, right, held):
                node = (leaf + width) >> 1
                while node[0]:
                    tree[active, node] = np.minimum(tree[active, 2 * node], tree[active, 2 * node + 1])
                    node = node >> 1
            active = active[tree[active, 1] < FREE]
        return symbols, alive

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        encoded = [p.encode() for p in pieces]
        lengths = np.array([len(e) for e in encoded])
        data = self.byte_id[np.frombuffer(b"".join(encoded), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        codes, counts, pools = [], [], []
        for width in np.unique(widths):
            of_width = np.flatnonzero(widths == width)
            step = max(1, (1 << 18) // int(width))
            for some in (of_width[i : i + step] for i in range(0, len(of_width), step)):
                symbols = np.zeros((len(some), width), np.int64)
                symbols[np.arange(width) < lengths[some][:, None]] = data[ranges(starts[some], lengths[some])]
                symbols, alive = self._merge(symbols, lengths[some])
                codes.append(some)
                counts.append(alive.sum(axis=1))
                pools.append(symbols[alive])
        order, count = np.concatenate(codes), np.concatenate(counts)
        base = len(self.start)
        start, length = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        start[order] = len(self.pool) + np.cumsum(count) - count
        length[order] = count
        self.start, self.length = np.concatenate([self.start, start]), np.concatenate([self.length, length])
        self.pool = np.concatenate([self.pool, *pools])
        self.known.update(zip(pieces, range(base, base + len(pieces))))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pieces, one after the other, and the number of ids of each."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        new = list(set(pieces).difference(self.known))
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return self.pool[ranges(self.start[codes], self.length[codes])], self.length[codes]

    def _split(self, text: str) -> list[str]:
        """Pieces of a text; a special token in it is a piece of its own."""
        if not self.specials or not self.specials.search(text):
            return PIECES.findall(text)
        pieces, at = [], 0
        for found in self.specials.finditer(text):
            pieces += [*PIECES.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return pieces + PIECES.findall(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the texts' offsets into them."""
        pieces, ends = [], [0]
        for text in texts:
            pieces += self._split(text)
            ends.append(len(pieces))
        ids, counts = self.encode_pieces(pieces)
        return ids, np.concatenate([[0], np.cumsum(counts)])[ends]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of runs of ids; bytes that are not valid UTF-8 become U+FFFD."""
        lengths = self.token_length[ids]
        data = self.token_bytes[ranges(self.token_start[ids], lengths)].tobytes()
        edges = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])]


_codecs: dict[int, BytePairCodec] = {}


def codec(description: str) -> BytePairCodec:
    """One codec for each vocabulary and worker process."""
    key = hash(description)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(description)
    return _codecs[key]


def text_runs(texts: pa.Array, most_chars: int = 1 << 19):
    """Lists of texts of about ``most_chars`` characters together; nulls are empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= most_chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, read where the driver runs or, failing that, by Spark."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def byte_pair_ids(text: str | Column, description) -> Column:
    """Token ids of each text (``array<int>``). ``description``: a broadcast of the
    vocabulary file's text. Null and empty texts have no ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in text_runs(texts):
                ids, offsets = codec(description.value).encode(run)
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    return encode(text)


def byte_pair_text(ids: str | Column, description) -> Column:
    """Text of each array of token ids; null for null."""

    @F.arrow_udf("string")
    def decode(runs: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(runs), 256):
            some = runs.slice(start, 256)
            offsets = np.concatenate([[0], np.cumsum(some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            out += codec(description.value).decode(some.flatten().to_numpy(zero_copy_only=False), offsets)
        return pa.array(out, pa.string(), mask=runs.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (in place of a column of that name, if any)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    return docs.withColumn("token_ids", byte_pair_ids("text", spark.sparkContext.broadcast(read_vocabulary(spark, path))))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    description = spark.sparkContext.broadcast(read_vocabulary(spark, path))
    encoded = load(spark, tables_dir, "documents").select("doc_id", byte_pair_ids("text", description).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_pair_text("ids", description))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
