"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.sources.staging import stage


def _kept(df: DataFrame) -> DataFrame:
    return stage(df, "components")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Each round maps every node to that of its neighbours, itself included, that comes
    first in a random order drawn anew for the round, and keeps the links between the
    nodes mapped to. Links shrink by a constant share a round whatever their shape.
    """
    edges = _kept(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct())
    labels = _kept(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")))
    seed = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(seed)).alias("h"), F.col(c).alias("to"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("at")).agg(F.min(order("b")).alias("other"))
        step = _kept(step.select("at", F.least("other", order("at"))["to"].alias("to")))
        labels = _kept(labels.join(step, F.col("label") == F.col("at"), "left").select(
            "node", F.coalesce("to", "label").alias("label")))
        left = step.select(F.col("at").alias("a"), F.col("to").alias("c"))
        right = step.select(F.col("at").alias("b"), F.col("to").alias("d"))
        edges = _kept(edges.join(left, "a").join(right, "b").where("c <> d").select(
            F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
        seed += 1
    first = labels.groupBy("label").agg(F.min("node").alias("component"))
    return _kept(labels.join(first, "label").select("node", "component"))
