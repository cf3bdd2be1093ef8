"""Packing documents into padded batches with the least padding.

Documents are cut into sequences of at most ``max_length`` tokens. The histogram of
all sequence lengths decides, by dynamic programming, which lengths the buckets pad
to; inside each bucket, batches fill a token budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.sources.staging import stage
from settlekit.llm.words import owners, pieces, small_batches, text_bytes

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
SEQUENCES = "doc {doc}, piece int, first_byte long, last_byte long, n_tokens int"


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths, at most ``buckets`` of them, that minimise all padding.

    ``lengths`` are distinct and ascending; every sequence is padded to the next chosen length.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    back = []
    for _ in range(min(buckets, n)):
        # Padded tokens when lengths i..j-1 share a bucket: length j-1 for each of them.
        through = cost[None, :-1] + lengths[:, None] * (rows[1:, None] - rows[None, :-1])
        through[np.triu_indices(n, 1)] = np.inf
        choice = through.argmin(axis=1)
        back.append(choice)
        cost = np.concatenate([[np.inf], through[np.arange(n), choice]])
    chosen, end = [], n
    for choice in reversed(back):
        chosen.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return chosen[::-1]


def cut_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_length: int = MAX_LENGTH) -> DataFrame:
    """Per sequence: doc, piece (from 0), its byte span in the UTF-8 text, and n_tokens.

    Tokens are words. The pieces of a document cover all its words in order; a text
    that is null or has no word gives no sequence.
    """
    kind = dict(docs.dtypes)[id_col]

    def cut(batches):
        for batch in small_batches(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            begins, ends, _ = pieces(data, offsets)
            counts = np.bincount(owners(begins, offsets), minlength=batch.num_rows)
            parts = -(-counts // max_length)
            doc = np.repeat(np.arange(batch.num_rows), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(np.cumsum(counts) - counts, parts) + piece * max_length
            size = np.minimum(max_length, counts[doc] - piece * max_length)
            start = offsets[:-1][doc]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                pa.array(begins[first] - start), pa.array(ends[first + size - 1] - start),
                pa.array(size.astype(np.int32))], ["doc", "piece", "first_byte", "last_byte", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(cut, SEQUENCES.format(doc=kind))


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = MAX_LENGTH,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Per sequence, as ``cut_sequences`` gives them: padded_length and batch.

    A batch holds sequences of one padded length, as many as fit into ``batch_tokens``
    (one at least); only the last batch of each length may be smaller. Batches are
    numbered within their padded length. Repeated rows are packed as often as they occur.
    """
    sequences = stage(cut_sequences(docs, id_col, text_col, max_length), "packing")
    histogram = sequences.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")  # max_length rows at most
    chosen = best_buckets(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    total = int(histogram["count"].sum())
    padded = F.lit(0)
    for length in reversed(chosen):
        padded = F.when(F.col("n_tokens") <= length, length).otherwise(padded)
    # Shards give each sequence a place in its bucket without sorting a bucket in one task.
    shards = max(1024, total >> 20)
    placed = sequences.withColumn("padded_length", padded).withColumn(
        "shard", F.pmod(F.xxhash64("doc", "piece", "n_tokens"), F.lit(shards)))
    before = Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("padded_length", "shard").agg(F.count("*").alias("n")).select(
        F.col("padded_length").alias("of_length"), F.col("shard").alias("of_shard"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("padded_length", "shard").orderBy("doc", "piece", "first_byte", "last_byte")
    ranked = placed.withColumn("place", F.row_number().over(inside) - 1)
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    joined = ranked.join(F.broadcast(starts), (F.col("padded_length") == F.col("of_length")) & (F.col("shard") == F.col("of_shard")))
    return joined.select(
        F.col("doc").alias(id_col), "piece", "first_byte", "last_byte", "n_tokens", "padded_length",
        F.floor((F.col("start") + F.col("place")) / capacity).alias("batch"))
