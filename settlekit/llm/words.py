"""Whole batches of text as numpy arrays: words, lines and their hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Hashes are 64 bits wide and equal on
every machine. Text is walked in segments of a bounded size, so that one very
long document needs no more working memory than many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row's text begins and ends (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def small_batches(batches, text: int, most: int = SLICE_BYTES):
    """The batches cut between rows, so that the texts of column ``text`` in each fill at
    most ``most`` bytes; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    return mix((LOWER if fold else np.arange(256)).astype(np.uint64) + np.uint64(0x51ED27))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, inverse))


def pieces(data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = BLANKS, fold: bool = True):
    """(begin, end, hash) of every run of bytes between separators, in order.

    Runs never cross from one text into the next. With ``fold``, A-Z hash as a-z.
    """
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    found = []
    at, stop = int(offsets[0]), int(offsets[-1])
    inner = offsets[1:-1]
    while at < stop:
        size = SEGMENT_BYTES
        while True:
            end = min(at + size, stop)
            gap = apart[data[at:end]]
            texts = inner[np.searchsorted(inner, at, "right") : np.searchsorted(inner, end)] - at
            if end == stop:
                break
            cuts = np.flatnonzero(gap)
            last = max(int(cuts[-1]) + 1 if len(cuts) else 0, int(texts[-1]) if len(texts) else 0)
            if last:
                end, gap = at + last, gap[:last]
                texts = texts[texts < last]
                break
            size *= 2
        first = ~gap
        final = ~gap
        first[1:] &= gap[:-1]
        final[:-1] &= gap[1:]
        first[texts] = ~gap[texts]
        final[texts - 1] = ~gap[texts - 1]
        b, e = np.flatnonzero(first), np.flatnonzero(final) + 1
        up, down = (p[: len(gap)] for p in _powers(max(SEGMENT_BYTES, 1 << (len(gap) - 1).bit_length())))
        sums = np.zeros(len(gap) + 1, np.uint64)
        np.cumsum(_byte_values(fold)[data[at:end]] * up, out=sums[1:])
        found.append((b + at, e + at, mix((sums[e] - sums[b]) * down[b] + (e - b).astype(np.uint64))))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def owners(begins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, begins, "right") - 1


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts one after another, and where each text's words begin."""
    data, offsets = text_bytes(column)
    begins, _, hashes = pieces(data, offsets)
    return hashes, np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes (63 bits) of all runs of ``size`` words; a shorter
    text is one run, and a text without words has none."""
    if not len(words):
        return np.zeros(0, np.int64)
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + words[i : i + len(runs)]
    return np.unique((mix(runs) >> np.uint64(1)).astype(np.int64))
