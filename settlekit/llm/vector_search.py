"""Exact top-k search by inner product with pivot tables.

Vectors are lengthened by one component that gives all the same norm, so that the
largest inner product is the smallest distance. Distances to many pivots, computed
once, bound the distance of every pair from below; each query looks at candidates in
the order of that bound and stops when no bound can beat its k-th best.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.sources.staging import stage

PIVOTS = 32
SAMPLE = 4_096
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192
LOOK = 256
MAX_COMPONENT = 2.0**22


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of ``sample`` far from each other: each is the farthest from those before."""
    chosen = [0]
    near = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def best_of_block(query: np.ndarray, to_pivots: np.ndarray, vectors: np.ndarray, table: np.ndarray,
                  ids: np.ndarray, own: int, radius2: float, k: int) -> list[tuple[int, int]]:
    """The k largest inner products of ``query`` in a block as (score, id), ties to smaller ids."""
    bound = np.abs(table - to_pivots).max(axis=1)
    # |q - c|^2 = |q|^2 + R^2 - 2 q.c, and the distance is at least the bound.
    highest = ((query.astype(float) ** 2).sum() + radius2 - bound**2) / 2
    highest += 1e-6 * (radius2 + np.abs(highest)) + 1
    order = np.argsort(-highest, kind="stable")
    best: list[tuple[int, int]] = []
    start, step = 0, LOOK
    while start < len(order):
        part = order[start : start + step]
        if len(best) == k and highest[part[0]] < best[-1][0]:
            break
        start, step = start + step, 2 * step
        part = part[ids[part] != own]
        scores = vectors[part] @ query
        # Only what may be among the k best, ties included, is sorted.
        least = best[-1][0] if len(best) == k else np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        part, scores = part[scores >= least], scores[scores >= least]
        best = sorted([*best, *zip(scores.tolist(), ids[part].tolist())], key=lambda x: (-x[0], x[1]))[:k]
    return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, <id_col>, score): each query's k highest inner products.

    Both tables hold whole-number vectors; a query's own id is no candidate. Shorter
    vectors count as ending in zeros. Rows with a null id, a null vector, or a null or
    non-finite component take no part. Equal rows are one candidate. Vectors with a component
    beyond +-2^22 are compared without bounds, in whole numbers of any size; a score beyond
    a long's range is given as the end of that range.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    good = lambda df: stage(df.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", finite)).distinct().withColumn(
        "large", F.exists("v", lambda x: F.abs(x) > MAX_COMPONENT)), "vector-search")
    everyone, askers = good(vectors), good(queries)
    pool, asked = (df.where("not large").drop("large") for df in (everyone, askers))
    hits = _bounded_search(pool, asked, k)
    for some, others in ((askers.where("large"), everyone), (askers.where("not large"), everyone.where("large"))):
        if not some.isEmpty() and not others.isEmpty():
            hits = hits.unionByName(_search_all(others, some, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _deal(pool: DataFrame, asked: DataFrame, blocks: int, groups: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with (q, c), so that each query group meets each candidate block once."""
    place = lambda n: F.pmod(F.xxhash64("id", F.lit(5)), F.lit(n)).cast("int")
    span = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return pool.select("*", place(blocks).alias("c"), span(groups).alias("q")), asked.select("*", place(groups).alias("q"), span(blocks).alias("c"))


def _search_all(pool: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): each query's k best of every block, by exact arithmetic."""
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found, others = [], [(i, [int(x) for x in v]) for i, v in zip(right["id"], right["v"])]
        for own, v in zip(left["id"], left["v"]):
            query = [int(x) for x in v]
            scores = ((sum(a * b for a, b in zip(query, other)), i) for i, other in others if i != own)
            found += [(own, i, min(max(s, -(2**63)), 2**63 - 1)) for s, i in nsmallest(k, scores, key=lambda x: (-x[0], x[1]))]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    candidates, wanted = _deal(pool, asked, -(-pool.count() // CANDIDATE_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1)
    return wanted.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(search, "query_id long, id long, score long")


def _bounded_search(pool: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): each query's k best of every block, in the order of the bounds."""
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    facts = pool.agg(F.count("*").alias("n"), F.max(norm).alias("r"), F.max(F.size("v")).alias("d")).first()
    rows = asked.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("d")).first()
    width, radius2 = max(facts["d"] or 0, rows["d"] or 0), facts["r"] or 0.0

    def dense(values: pd.Series) -> np.ndarray:
        out = np.zeros((len(values), width))
        for row, v in zip(out, values):
            row[: len(v)] = v
        return out

    def longer(x: np.ndarray, lift: bool) -> np.ndarray:
        last = np.sqrt(np.maximum(0, radius2 - (x**2).sum(axis=1))) if lift else np.zeros(len(x))
        return np.column_stack([x, last])

    sample = pool.orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE).toPandas()
    pivots = _pivots(longer(dense(sample["v"]), True), PIVOTS) if len(sample) else np.zeros((1, width + 1))

    def distances(x: np.ndarray) -> np.ndarray:
        square = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(square, 0))

    def with_table(lift: bool):
        def run(batches):
            for rows in batches:
                rows["far"] = list(distances(longer(dense(rows["v"]), lift)))
                yield rows
        return run

    # Floating point is much faster, and exact while every sum stays below 2^53.
    kind = np.float64 if width * MAX_COMPONENT**2 < 2.0**53 else np.int64
    shape = "id long, v array<double>, far array<double>"
    blocks, groups = -(-facts["n"] // CANDIDATE_BLOCK) or 1, -(-rows["n"] // QUERY_BLOCK) or 1
    candidates, wanted = _deal(stage(pool.mapInPandas(with_table(True), shape), "vector-search"),
                               stage(asked.mapInPandas(with_table(False), shape), "vector-search"), blocks, groups)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, x, table = right["id"].to_numpy(), dense(right["v"]).astype(kind), np.stack(right["far"])
            for own, q, far in zip(left["id"], dense(left["v"]).astype(kind), left["far"]):
                found += [(own, i, s) for s, i in best_of_block(q, far, x, table, ids, own, radius2, k)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    return wanted.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(search, "query_id long, id long, score long")
