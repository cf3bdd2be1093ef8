"""Runs of words that repeat themselves with a fixed period, found on a grammar.

1. Words outside every four-word sequence that comes back in their document can't lie in
   a run, so only the stretches between them go on.
2. Re-Pair shrinks those stretches: in each pass the most frequent neighbours become one
   new symbol, until each stretch is a single symbol. A symbol stands for the same words
   wherever it occurs.
3. Every run crosses the inner boundary of the smallest symbol that covers it. The runs
   across a symbol's boundary are therefore searched once, at its first occurrence, and
   copied to all the others.
4. Pieces of a longer run that smaller symbols gave are merged into it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.words import mix, pieces, small_batches, text_bytes

MIN_WORDS = 6
MIN_PERIODS = 4
GRAM = 4
STEP = 256
RUN = "struct<start: long, length: long, period: long>"


def _grams(values: np.ndarray) -> np.ndarray:
    """A code for each sequence of GRAM neighbouring values; the last ones have none."""
    total = np.zeros(max(len(values) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        total = mix(total * np.uint64(3) + values[i : i + len(total)].astype(np.uint64))
    return total


def repeating_stretches(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches in which runs can lie.

    ``starts`` gives where each document's words begin. In a run each sequence of GRAM
    words comes back one period away, so words that no repeated sequence covers are in none.
    """
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    codes = _grams(hashes)
    whole = owner[: len(codes)] == owner[len(owner) - len(codes) :]
    codes = mix(codes + owner[: len(codes)].astype(np.uint64))
    at = np.flatnonzero(whole)
    _, which, counts = np.unique(codes[at], return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    level = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(level, again, 1)
    np.add.at(level, again + GRAM, -1)
    covered = np.cumsum(level[:-1]) > 0
    first = covered.copy()
    first[1:] &= ~covered[:-1] | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(first)
    last = covered.copy()
    last[:-1] &= ~covered[1:] | (owner[1:] != owner[:-1])
    end = np.flatnonzero(last) + 1
    long = end - begin >= MIN_WORDS
    return begin[long], end[long]


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays have in common from their first on."""
    n, at, step = min(len(left), len(right)), 0, STEP
    while at < n:
        apart = np.flatnonzero(left[at : min(at + step, n)] != right[at : min(at + step, n)])
        if len(apart):
            return at + int(apart[0])
        at, step = at + step, step * 4
    return n


class BoundarySearch:
    """Runs that hold two whole periods to the right of a boundary."""

    def __init__(self, words: np.ndarray):
        self.words = words
        _, self.gram = np.unique(_grams(words), return_inverse=True)
        # Sorted by sequence, then place: the next place of a sequence is one search away.
        self.places = np.sort(self.gram * (len(words) + 1) + np.arange(len(self.gram)))

    def runs(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(index, start, end, period) of runs that cross ``middle[index]`` and lie in start..end."""
        found: list[tuple[int, int, int, int]] = []
        past = middle + GRAM  # where the next long period may end
        for period in range(1, GRAM):
            live = np.flatnonzero(middle + 2 * period <= end)
            for i in range(period):
                live = live[self.words[middle[live] + i] == self.words[middle[live] + i + period]]
            self._widen(live, np.full(len(live), period), start, middle, end, past, found)
        live = np.flatnonzero(middle + 2 * GRAM <= end)
        n = len(self.words) + 1
        while len(live):
            sequence = self.gram[middle[live]]
            at = np.searchsorted(self.places, sequence * n + past[live])
            there = self.places[np.minimum(at, len(self.places) - 1)]
            period = there - sequence * n - middle[live]
            ok = (at < len(self.places)) & (there // n == sequence) & (middle[live] + 2 * period <= end[live])
            live, period = live[ok], period[ok]
            past[live] = middle[live] + period + 1
            tail = middle[live] + period - GRAM
            same = self.gram[tail] == self.gram[tail + period]
            self._widen(live[same], period[same], start, middle, end, past, found)
        return found

    def _widen(self, live, periods, start, middle, end, past, found) -> None:
        w = self.words
        for i, q in zip(live.tolist(), periods.tolist()):
            s, m, e = int(start[i]), int(middle[i]), int(end[i])
            right = _agree(w[m : e - q], w[m + q : e])
            if right < q:
                continue
            left = _agree(w[s:m][::-1], w[s + q : m + q][::-1])
            stop = m + q + right
            # Another run shares less than both periods with this one.
            past[i] = max(past[i], stop - q + 1)
            if stop - m + left >= max(MIN_WORDS, MIN_PERIODS * q):
                found.append((i, m - left, stop, q))


def merge_runs(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) without those inside a run of the same period; of equal
    stretches the smallest period stays. Sorted by start, then period."""
    runs = np.unique(runs, axis=0)
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Ends grow with the period's rank, so that one running maximum serves all periods.
    rank = np.cumsum(np.diff(runs[:, 2], prepend=runs[:1, 2]) != 0) * (int(runs[:, 1].max(initial=0)) + 1)
    reach = np.maximum.accumulate(runs[:, 1] + rank)
    runs = runs[np.concatenate([[True], (runs[:, 1] + rank)[1:] > reach[:-1]])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_by_grammar(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All runs inside the stretches begin..end of ``words``, as rows (start, end, period)."""
    size = end - begin
    place = np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    _, symbol = np.unique(words[place], return_inverse=True)
    forward, backward, n = BoundarySearch(symbol.copy()), BoundarySearch(symbol[::-1].copy()), len(symbol)
    first, last = np.arange(n), np.arange(n) + 1
    joined = np.ones(n, bool)  # the next symbol goes on in the same stretch
    joined[np.cumsum(size) - 1] = False
    names, found = int(symbol.max()) + 1, []
    while joined.any():
        at = np.flatnonzero(joined)
        _, pair, counts = np.unique(symbol[at] * names + symbol[at + 1], return_inverse=True, return_counts=True)
        open_to = counts > 1 if (counts > 1).any() else np.ones(len(counts), bool)
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((mix(np.arange(len(counts), dtype=np.uint64)), -counts))] = np.arange(len(counts))
        turn = np.full(len(symbol) + 1, np.iinfo(np.int64).max)
        turn[at] = np.where(open_to[pair], rank[pair], turn[-1])
        before = np.concatenate([turn[-1:], turn[:-2]])
        # Equal neighbours, as in a a a a, take turns from the first of them on.
        head = np.maximum.accumulate(np.where(turn[:-1] != before, np.arange(len(symbol)), 0))
        odd = (np.arange(len(symbol)) - head) % 2 == 1
        chosen = (turn[:-1] < turn[-1]) & (turn[:-1] <= turn[1:]) & (turn[:-1] <= before) & ~odd
        at = np.flatnonzero(chosen)
        _, once, name = np.unique(turn[at], return_index=True, return_inverse=True)
        s, m, e = first[at[once]], last[at[once]], last[at[once] + 1]
        crossing = [(i, a, b, q) for i, a, b, q in forward.runs(s, m, e)]
        crossing += [(i, n - b, n - a, q) for i, a, b, q in backward.runs(n - e, n - m, n - s)]
        if crossing:
            runs = np.array(crossing)
            order = np.argsort(name, kind="stable")
            times = np.bincount(name)
            copies = times[runs[:, 0]]
            nth = np.arange(int(copies.sum())) - np.repeat(np.cumsum(copies) - copies, copies)
            of = np.repeat(runs, copies, axis=0)
            shift = first[at[order[(np.cumsum(times) - times)[of[:, 0]] + nth]]] - s[of[:, 0]]
            found.append(np.stack([of[:, 1] + shift, of[:, 2] + shift, of[:, 3]], axis=1))
        symbol[at], last[at], joined[at] = names + name, last[at + 1], joined[at + 1]
        names += len(once)
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        symbol, first, last, joined = symbol[stays], first[stays], last[stays], joined[stays]
    runs = merge_runs(np.concatenate([np.zeros((0, 3), np.int64), *found]))
    return np.stack([place[runs[:, 0]], place[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)


def _without_repeats(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each document's words, one space apart, without those past the first period of a run."""
    level = np.zeros(len(begins) + 1, np.int64)
    np.add.at(level, runs[:, 0] + runs[:, 2], 1)
    np.add.at(level, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(level[:-1]) == 0)
    doc = np.searchsorted(starts, kept, "right") - 1
    final = np.concatenate([doc[1:] != doc[:-1], [True]])[: len(doc)]
    # A kept word takes the byte after it along as its space, but for the last of a document.
    stop = ends[kept] + ~final
    sizes = stop - begins[kept]
    low = int(begins[0]) if len(begins) else 0
    edges = np.zeros((int(ends[-1]) if len(ends) else 0) - low + 2, np.int8)
    np.add.at(edges, begins[kept] - low, 1)
    np.add.at(edges, stop - low, -1)
    inside = np.cumsum(edges, dtype=np.int8)[:-2] > 0
    text = data[low : low + len(inside)].copy()
    text[ends[kept[~final]] - low] = 0x20
    lengths = np.bincount(doc, weights=sizes, minlength=len(starts) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(text[inside])).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its ``runs`` and its text without their repeats (``collapsed``).

    A run is a stretch of words in which words ``period`` apart are equal, for the smallest
    such period, that no word beside it continues. It has at least MIN_WORDS words and
    MIN_PERIODS periods. ``start`` counts words from 0; runs are sorted by start, then
    period. ``collapsed`` holds, one space apart, the words that no run has after its first
    period. Case counts. A null text has no words. Repeated rows are answered each.
    """
    kind = dict(docs.dtypes)[id_col]

    def search(batches):
        for batch in small_batches(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            begins, ends, hashes = pieces(data, offsets, fold=False)
            starts = np.searchsorted(begins, offsets)
            runs = runs_by_grammar(hashes, *repeating_stretches(hashes, starts))
            doc = np.searchsorted(starts, runs[:, 0], "right") - 1
            rows = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - starts[doc]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                ["start", "length", "period"])
            each = np.searchsorted(doc, np.arange(len(starts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(each), rows),
                 _without_repeats(data, begins, ends, starts, runs)], [id_col, "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {kind}, runs array<{RUN}>, collapsed string")
