"""Exact deduplication of texts in two passes over a Bloom filter.

The first pass marks, in a filter of bounded size, the positions that more than
one row's text hash falls on. The second pass tests each row against the filter:
rows whose text can't be repeated go straight through, and only the others are
shuffled and grouped by their hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.sources.staging import stage

MAX_FILTER_BITS = 1 << 28
BITS_PER_ROW = 32
PROBES = 2
BLOCK_BITS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_hash(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256)


def _probes(digest: Column, bits: int) -> list[Column]:
    return [F.conv(F.substring(digest, 1 + 12 * i, 12), 16, 10).cast("long") % bits for i in range(PROBES)]


def repeated_positions(digests: DataFrame, bits: int) -> list[np.ndarray]:
    """Per probe, the filter as packed bits: set where two or more rows fall.

    Each task sends at most one short list of positions per filter block, and
    each block is put together on its own, so no task holds more than one block.
    """
    probes = digests.select(*(p.alias(f"p{i}") for i, p in enumerate(_probes(F.col("digest"), bits))))

    def positions(batches):
        for batch in batches:
            for i in range(PROBES):
                at, counts = np.unique(batch.column(i).to_numpy(), return_counts=True)
                blocks = at // BLOCK_BITS
                cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
                within = (at % BLOCK_BITS).astype("<u2")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(cuts), i, np.int32)), pa.array(blocks[cuts]),
                    pa.array([x.tobytes() for x in np.split(within, cuts[1:])] if len(cuts) else [], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(within_repeats(counts), cuts[1:])] if len(cuts) else [], pa.binary()),
                ], ["probe", "block", "seen", "twice"])

    def merged(key, parts: pd.DataFrame) -> pd.DataFrame:
        count = np.zeros(BLOCK_BITS, np.uint8)
        for seen, twice in zip(parts["seen"], parts["twice"]):
            at = np.frombuffer(seen, "<u2")
            count[at] = np.minimum(count[at] + 1 + np.frombuffer(twice, np.uint8), 2)
        return pd.DataFrame({"probe": [key[0]], "block": [key[1]], "bits": [np.packbits(count > 1).tobytes()]})

    blocks = (
        probes.mapInArrow(positions, "probe int, block long, seen binary, twice binary")
        .groupBy("probe", "block").applyInPandas(merged, "probe int, block long, bits binary")
    )
    filters = [np.zeros(bits // 8, np.uint8) for _ in range(PROBES)]
    for row in blocks.collect():  # at most PROBES * bits / 8 bytes
        start = row["block"] * BLOCK_BITS // 8
        filters[row["probe"]][start : start + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return filters


def within_repeats(counts: np.ndarray) -> np.ndarray:
    """1 where a task saw a position more than once."""
    return (counts > 1).astype(np.uint8)


def filter_bits(rows: int) -> int:
    """A power of two with about BITS_PER_ROW bits a row, within the bound.

    Beyond the bound more rows test as possibly repeated and are shuffled; the
    result stays the same.
    """
    return min(MAX_FILTER_BITS, max(BLOCK_BITS, 1 << (rows * BITS_PER_ROW - 1).bit_length() if rows else 0))


def _may_repeat(digests: DataFrame) -> Callable[[Column], Column]:
    """A test on a text's hash: false only if no two rows of ``digests`` have it."""
    bits = filter_bits(digests.count())
    filters = digests.sparkSession.sparkContext.broadcast(repeated_positions(digests, bits))

    @F.pandas_udf("boolean")
    def hit(a: pd.Series, b: pd.Series) -> pd.Series:
        found = np.ones(len(a), bool)
        for at, marks in zip((a.to_numpy(), b.to_numpy()), filters.value):
            found &= (marks[at // 8] >> (7 - at % 8).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    return lambda digest: hit(*_probes(digest, bits))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return stage(docs.select(F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("digest")), "exact-dedup")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id stays. A null text counts as empty.
    Rows that repeat both id and text are one document, counted by their number of
    rows. Null ids lose against any other id.
    """
    digests = _digests(docs, id_col, text_col)
    tested = stage(digests.withColumn("maybe", _may_repeat(digests)(F.col("digest"))), "exact-dedup")
    single = tested.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    again = tested.where("maybe").groupBy("digest", "id").agg(F.count("*").alias("n"))
    groups = stage(again.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")), "exact-dedup")
    shared = again.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return single.unionByName(shared).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that with the largest id.

    Documents whose text can't be repeated go straight through; only the others are
    shuffled with their columns. Rows that repeat both id and text leave one row, the
    smallest by its other columns.
    """
    digests = _digests(docs, id_col, text_col)
    may_repeat = _may_repeat(digests)
    kept = digests.where(may_repeat(F.col("digest"))).groupBy("digest").agg(F.max("id").alias("id"))
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("key"),
                       text_hash(F.col(text_col)).alias("hash")).withColumn("maybe", may_repeat(F.col("hash")))
    again = held.where("maybe").join(kept, F.col("key").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("digest")), "left_semi")
    comparable = [f"doc.{c}" for c, t in docs.dtypes if "map" not in t and "variant" not in t]
    once = again.groupBy("hash", "key").agg(F.min_by("doc", F.struct(*comparable)).alias("doc"))
    return held.where(~F.col("maybe")).select("doc.*").unionByName(once.select("doc.*"))
