"""Vectorised text work inside tasks: slices of a string column as bytes, word
positions, and 64-bit hashes of byte or word spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: White space is space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: ASCII letters in lower case, other bytes as they are; shifted by one so that no byte counts as zero.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most_bytes`` each.

    Yields the first row, the row after the last, the run's UTF-8 bytes and the
    texts' offsets into them. Nulls are empty texts.
    """
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        last = min(last, rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``inside`` bytes that cross no text's edge: their begins,
    their ends, and for each text (and the end) the index of its first run."""
    filled = offsets[:-1] < offsets[1:]
    after_gap = np.ones(len(inside), bool)
    after_gap[1:] = ~inside[:-1]
    after_gap[offsets[:-1][filled]] = True
    before_gap = np.ones(len(inside), bool)
    before_gap[:-1] = ~inside[1:]
    before_gap[offsets[1:][filled] - 1] = True
    begins = np.flatnonzero(inside & after_gap)
    return begins, np.flatnonzero(inside & before_gap) + 1, np.searchsorted(begins, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def span_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of ``values`` (uint64): equal spans hash alike wherever they stand."""
    up, down = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters in lower case, and each text's first word (and the end)."""
    begins, ends, first = find_spans(~WHITE[data], offsets)
    return span_hashes(LOWER[data], begins, ends), first


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and each text's first run (and the end).

    A text of fewer than ``n`` words has one run of all its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    begins = np.arange(first_run[-1]) + np.repeat(first[:-1] - first_run[:-1], runs)
    ends = np.minimum(begins + n, np.repeat(first[1:], runs))
    return span_hashes(words, begins, ends), first_run
