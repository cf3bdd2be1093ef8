"""Quality classifier: an additive model over text measures, with pairwise terms.

Cyclic boosting fits one lookup table for each measure, and then one for each of the
most useful pairs, from shallow trees over binned values. A score is the sum of the
table entries a document's bins point at.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.words import owners, pieces, small_batches, text_bytes

FEATURES = ["words", "word_bytes", "upper", "digits", "punctuation", "symbols", "beyond_ascii",
            "distinct_words", "top_word", "repeated_next", "word_ends_in_symbol", "lone_symbols",
            "words_per_line", "repeated_lines"]
MAX_TRAINING_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 64, 12, 8
CYCLES, PAIR_CYCLES, RATE = 150, 40, 0.15

_KIND = np.zeros(256, np.int8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_KIND[128:] = 5


def measures(column) -> np.ndarray:
    """One row of FEATURES for each text, from its whole length; zeros without words."""
    data, offsets = text_bytes(column)
    rows = len(offsets) - 1
    begins, ends, hashes = pieces(data, offsets)
    doc = owners(begins, offsets)
    words = np.bincount(doc, minlength=rows)
    some = np.maximum(words, 1)
    kinds = np.zeros((rows, 6))
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        kinds[i] = np.bincount(_KIND[data[a:b]], minlength=6)
    size = np.maximum(np.diff(offsets), 1)[:, None]
    order = np.lexsort((hashes, doc))
    new = np.diff(hashes[order], prepend=0) != 0
    new |= np.diff(doc[order], prepend=-1) != 0
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(order)))
    first = doc[order][runs]
    distinct = np.bincount(first, minlength=rows)
    top = np.zeros(rows)
    np.maximum.at(top, first, lengths)
    next_same = np.zeros(len(doc), bool)
    next_same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    last = _KIND[data[ends - 1]] == 4 if len(ends) else np.zeros(0, bool)
    lone = last & (ends - begins == 1)
    line_at, _, line = pieces(data, offsets, (0x0A,))
    line_doc = owners(line_at, offsets)
    lines = np.bincount(line_doc, minlength=rows)
    order = np.lexsort((line, line_doc))
    again = (np.diff(line[order], prepend=0) == 0) & (np.diff(line_doc[order], prepend=-1) == 0)
    per_doc = lambda x: np.bincount(doc, x, minlength=rows) / some
    return np.column_stack([
        np.log1p(words), np.bincount(doc, ends - begins, minlength=rows) / some, *(kinds[:, 1:] / size).T,
        distinct / some, top / some, per_doc(next_same),
        per_doc(last & ~lone), per_doc(lone), words / np.maximum(lines, 1),
        np.bincount(line_doc[order], again, minlength=rows) / np.maximum(lines, 1),
    ])


@dataclass
class AdditiveModel:
    """Bin edges, one table for each measure, and tables for pairs on coarser edges."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """The cut of a row of bins that gains most, and its gain."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    at = int(gain.argmax()) if len(gain) else 0
    return at + 1, float(gain[at]) if len(gain) else 0.0


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over consecutive bins as a table of its leaf values."""
    if depth and len(g) > 1:
        at, gain = _split(g, h)
        if gain > 1e-6:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A cut on one measure, and one on the other within each half; its table and gain."""
    best, value = 0.0, np.zeros_like(g)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        at, _ = _split(a.sum(1), b.sum(1))
        table = np.vstack([np.broadcast_to(_tree(x.sum(0), y.sum(0), 1), x.shape) for x, y in ((a[:at], b[:at]), (a[at:], b[at:]))])
        gain = float((table * a).sum())
        if gain > best:
            best, value = gain, table.T if turned else table
    return value, best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables in turn, each step on what all others leave unexplained."""
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * len(FEATURES)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, coarse, [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(x):
        return model
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    total = np.full(len(y), model.base)
    for _ in range(CYCLES):
        for j, at in enumerate(bins):
            p = 1 / (1 + np.exp(-total))
            n = len(model.tables[j])
            step = RATE * _tree(np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n))
            model.tables[j] += step
            total += step[at]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, x.T)]
    cells = lambda a, b: (rough[a] * (len(coarse[b]) + 1) + rough[b], (len(coarse[a]) + 1, len(coarse[b]) + 1))

    def grown(a: int, b: int) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-total))
        at, shape = cells(a, b)
        sums = [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return _pair_tree(*sums)

    gains = {pair: grown(*pair)[1] for pair in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(cells(*p)[1]) for p in model.pairs]
    for _ in range(PAIR_CYCLES):
        for k, pair in enumerate(model.pairs):
            step = RATE * grown(*pair)[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells(*pair)[0]]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on labelled documents; at most about ``max_rows`` of them, picked by a hash of the id.

    Rows with a null id or label are left out. Without any label, every score is 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("y"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", "y")

    def measured(batches):
        for batch in small_batches(batches, 0):
            x = measures(batch.column(0))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column(1)], [*FEATURES, "y"])

    table = rows.mapInArrow(measured, ", ".join(f"{f} double" for f in [*FEATURES, "y"])).toPandas()
    table = table.sort_values([*FEATURES, "y"])
    return fit(table[FEATURES].to_numpy(float), table["y"].to_numpy(float))


def quality_of(model: AdditiveModel, spark: SparkSession) -> Callable[[Column], Column]:
    """The score of a text column: how likely each whole text is of good quality, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        slices = small_batches([pa.record_batch([text], ["text"])], 0)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(measures(s.column(0))) for s in slices)]))

    return lambda text: scored(F.coalesce(text, F.lit("")))


def score(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """``docs`` with quality_score, in place of a column of that name.

    Null and empty texts get the score of a text without words; repeated rows score alike.
    """
    return docs.withColumn("quality_score", quality_of(model, docs.sparkSession)(F.col(text_col)))
