"""Mixing sources to target weights, as whole documents dealt to output shards.

Each source is cut into blocks of documents. A plan over blocks decides how often
each is drawn, so that the source's words come near its target. The draws are
split among the output shards by a tree of multivariate hypergeometric draws,
which keeps every source's number of draws exact; each shard then takes its own
run of the source's permuted draws and is shuffled locally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.words import WORD_PATTERN

BLOCKS = 1 << 16
MAX_REPEATS = 3
SHARD_WORDS = 200_000_000
MIN_SHARDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MAX_REPEATS) -> np.ndarray:
    """Share ``total`` by weight; no share exceeds ``most`` times its source's size,
    and what is over goes to the other sources by their weights."""
    limit = most * sizes.astype(float)
    target = np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        share = (total - limit[~free].sum()) * weights / weights[free].sum()
        over = free & (share > limit)
        if not over.any():
            target[free] = share[free]
            break
        free &= ~over
    target[~free] = limit[~free]
    return target


def split_draws(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's draws to ``shards`` shards of near-equal size.

    Each node of the tree deals its draws to two halves by one multivariate
    hypergeometric draw. Returns shards x sources; the columns sum to ``draws``.
    """
    if shards == 1:
        return draws[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(draws, int(draws.sum()) * half // shards, method="marginals")
    return np.concatenate([split_draws(left, half, rng), split_draws(draws - left, shards - half, rng)])


def draw_blocks(blocks: pd.DataFrame, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often each block of one source is drawn: whole rounds first, then permuted
    blocks while they fit into what is left of the target."""
    words = blocks["words"].to_numpy(np.int64)
    rounds = min(MAX_REPEATS, int(target // max(1, words.sum())))
    times = np.full(len(words), rounds, np.int64)
    left = target - rounds * words.sum()
    if rounds < MAX_REPEATS:
        for i in rng.permutation(len(words)):
            if words[i] <= left:
                times[i] += 1
                left -= words[i]
        missing = np.flatnonzero(times == rounds)
        if len(missing) and words[missing].min() - left < left:  # one more comes nearer than none
            times[missing[np.argmin(words[missing])]] += 1
    return times


def mix_sources(docs: DataFrame, weights: tuple[float, ...], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 17) -> DataFrame:
    """Per document: doc (its whole row), size, source_size, target, and shards, the
    output shard of every draw.

    ``weights`` repeat over the sources by code point, null last. The targets add up
    to all words, and no document is drawn more than three times. The plan holds one
    row for each block, of which there are at most BLOCKS and one for each source.
    Null texts have no words; they are drawn as their block is.
    """
    sized = docs.select(F.struct(*docs.columns).alias("doc"), word_count(F.col(text_col)).alias("size"),
                        F.col(source_col).alias("source"), F.xxhash64(id_col, F.lit(seed)).alias("spot"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("words")).toPandas()
    totals = pd.concat([totals[totals["source"].notna()].sort_values("source"), totals[totals["source"].isna()]])
    totals = totals.reset_index(drop=True)
    spark = docs.sparkSession
    if totals.empty:
        return sized.select("doc", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.array().cast("array<int>").alias("shards"))
    size = totals["words"].to_numpy(np.int64)
    total = int(size.sum())
    cycle = np.resize(np.asarray(weights, float), len(size))
    totals["target"] = target_words(size, cycle, total)
    totals["blocks"] = np.maximum(1, np.ceil(size / max(1, total) * BLOCKS)).astype(np.int64)
    totals["number"] = np.arange(len(totals))
    sources = spark.createDataFrame(
        list(zip(totals["source"].where(totals["source"].notna(), None), totals["number"].tolist(), totals["words"].tolist(),
                 totals["target"].tolist(), totals["blocks"].tolist())),
        "name string, number int, source_size long, target double, blocks long")
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "block", F.pmod("spot", "blocks").cast("int"))
    blocks = placed.groupBy("number", "block").agg(F.sum("size").alias("words")).toPandas()
    blocks = blocks.sort_values(["number", "block"]).reset_index(drop=True)
    rng = np.random.default_rng(seed)
    times = np.zeros(len(blocks), np.int64)
    for number, rows in blocks.groupby("number"):
        times[rows.index] = draw_blocks(rows, float(totals["target"][number]), rng)
    shards = max(MIN_SHARDS, -(-total // SHARD_WORDS))
    draws = np.bincount(blocks["number"], times, minlength=len(totals)).astype(np.int64)
    dealt = split_draws(draws, shards, rng)
    plan = [[] for _ in range(len(blocks))]
    for number, rows in blocks.groupby("number"):
        order = rng.permutation(np.repeat(rows.index.to_numpy(), times[rows.index]))
        for block, shard in zip(order, np.repeat(np.arange(shards), dealt[:, number])):
            plan[block].append(int(shard))
    plan = spark.createDataFrame(
        list(zip(blocks["number"].tolist(), blocks["block"].tolist(), plan)), "number int, block int, shards array<int>")
    return placed.join(F.broadcast(plan), ["number", "block"]).select(
        "doc", "size", "source_size", "target", "shards")


def draw_mix(mixed: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The documents of every draw, shard by shard, each shard in a random order of its own."""
    drawn = mixed.select("doc", F.posexplode("shards").alias("draw", "shard"))
    return drawn.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64(f"doc.{id_col}", "draw", "shard", F.lit(seed))).select("doc.*")
