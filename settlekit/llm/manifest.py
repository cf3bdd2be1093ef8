"""A Merkle manifest of a data set: one root for all rows, and a proof for each.

Rows are leaves, grouped into trees; every ARITY neighbouring nodes have one parent, and
the trees' roots are the leaves of the last tree. A parent keeps a copy of its hash state
from before each child. To recompute the root with another value for one row, each parent
on the way resumes the state before that child and takes in only the new value and the
siblings to its right.

Trees are cut into blocks of ARITY**depth neighbouring nodes, each handled by one task, and the
blocks' tops are the nodes of the next layer. So no task holds more than one block,
however large a tree is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.sources.staging import stage

ARITY = 8
DEPTH = 4
SIBLINGS = "array<struct<before: string, after: string>>"


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 over values written as UTF-8 length, colon and text; a null is a dash."""
    def written(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(written(c) for c in columns)).cast("binary"), 256)


class Parent:
    """A node over at most ARITY children, with the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.states = [c.encode() for c in children], []
        state = hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The digest with another child at ``slot``."""
        state = self.states[slot].copy()
        state.update(child.encode())
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """What stands before and after the child at ``slot``, each in one string."""
        return b"".join(self.children[:slot]).decode(), b"".join(self.children[slot + 1 :]).decode()


def levels_above(nodes: int, depth: int) -> int:
    """Levels of parents that a block of a tree with ``nodes`` nodes in this layer needs."""
    levels = 0
    while levels < depth and ARITY**levels < nodes:
        levels += 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents of each level over ``digests``, from the lowest up."""
    grown = []
    for _ in range(levels):
        grown.append([Parent(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)])
        digests = [p.digest for p in grown[-1]]
    return grown


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place (from 0) in their ``tree`` by ``order``, and ``nodes``, its size.

    Rows are sorted in ranges by many tasks; the places before each range are added to those in it.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    held = stage(sorted_rows.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "manifest")
    ranges = held.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return held.join(shifts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _layers(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """``nodes`` (tree, at, nodes, digest) and the layers of block tops over them; the
    last has one node for each tree."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        digests, total = [d.hex() for d in rows["digest"]], int(rows["nodes"].iloc[0])
        grown = grow(digests, levels_above(total, depth))
        digest = grown[-1][0].digest if grown else digests[0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "nodes": [-(-total // ARITY**depth)], "digest": [bytes.fromhex(digest)]})

    layers, kind = [nodes], "tree string, at long, nodes long, digest binary"
    while True:
        blocks = layers[-1].select("tree", "at", "nodes", "digest").groupBy("tree", F.expr(f"at div {ARITY**depth}").alias("block"))
        layers.append(stage(blocks.applyInPandas(top, kind), "manifest"))
        if layers[-1].where("nodes > 1").isEmpty():
            return layers


def _descend(layers: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """(tree, at, path, roots) of the nodes of the second layer, given those of the last.

    ``path`` holds the siblings of a node and its ancestors up to the root, lowest first."""
    def paths(key: tuple, rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        grown = grow([d.hex() for d in rows["digest"]], levels_above(int(rows["nodes"].iloc[0]), depth))
        upper = [(s["before"], s["after"]) for s in top["path"].iloc[0]]
        own = [[level[i // ARITY ** (k + 1)].siblings(i // ARITY**k % ARITY) for k, level in enumerate(grown)] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "path": [[{"before": b, "after": a} for b, a in p + upper] for p in own],
                             "subroot": top["subroot"].iloc[0], "root": top["root"].iloc[0]})

    for nodes in reversed(layers[1:-1]):
        blocks = nodes.groupBy("tree", F.expr(f"at div {ARITY**depth}").alias("block"))
        above = blocks.cogroup(above.groupBy("tree", "at")).applyInPandas(paths, f"tree string, at long, path {SIBLINGS}, subroot string, root string")
    return above


def prove_rows(docs: DataFrame, columns: list[str], id_col: str = "doc_id", tree_col: str = "lang",
               received: dict[str, str] | None = None, depth: int = DEPTH) -> DataFrame:
    """Per row: its leaf, its tree's subroot, the root, ``proof_sha256`` over all siblings on
    the way up, the root folded from the row as received, and whether that is the root.

    A leaf hashes ``columns`` in order. There is one tree for each value of ``tree_col``,
    null included, with leaves by ascending id (nulls first); rows with equal ids are ordered
    by their leaf, so that repeated rows don't make the root depend on how rows arrive.
    ``received`` names, for a column, the one that holds its value as it was delivered; the
    other columns count as delivered unchanged.
    """
    received = received or {}
    leaf = leaf_hash([F.col(c) for c in columns])
    again = leaf_hash([F.col(received.get(c, c)) for c in columns])
    changed = F.lit(False)
    for c, other in received.items():
        changed = changed | ~F.col(c).eqNullSafe(F.col(other))
    # A prefix keeps the null tree apart from any other and puts it first.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(tree_col).cast("string")), F.lit("0"))
    rows = stage(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), F.unhex(leaf).alias("digest"),
                             F.when(changed, F.unhex(again)).alias("other")), "manifest")
    leaves = _numbered(rows, ["id", "digest"])
    layers = _layers(leaves, depth)
    roots = _numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    crown = _layers(roots, depth)
    root = crown[-1].select("tree", "at", F.array().cast(SIBLINGS).alias("path"), F.lit("").alias("subroot"), F.lower(F.hex("digest")).alias("root"))
    # One more layer than the trees' roots: the paths of the roots themselves.
    tops = _descend([crown[0], *crown], root, depth)
    above = tops.select("at", "path", "root").join(roots.select("at", "of", "digest"), "at").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.lower(F.hex("digest")).alias("subroot"), "root")

    def fold(key: tuple, rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        leaves = [d.hex() for d in rows["digest"]]
        grown = grow(leaves, levels_above(int(rows["nodes"].iloc[0]), depth))
        upper = [(hashlib.sha256(s["before"].encode()), s["after"].encode()) for s in top["path"].iloc[0]]
        rest = "".join(s["before"] + s["after"] for s in top["path"].iloc[0]).encode()
        proofs, folded = [], []
        for i, (leaf, other) in enumerate(zip(leaves, rows["other"])):
            proof, value = hashlib.sha256(), other.hex() if other is not None else leaf
            for level in grown:
                parent, slot = level[i // ARITY], i % ARITY
                for sibling in parent.siblings(slot):
                    proof.update(sibling.encode())
                value, i = parent.fold(slot, value), i // ARITY
            for before, after in upper:
                state = before.copy()
                state.update(value.encode() + after)
                value = state.hexdigest()
            proof.update(rest)
            proofs.append(proof.hexdigest())
            folded.append(value)
        root = top["root"].iloc[0]
        return pd.DataFrame({"id": rows["id"], "leaf": leaves, "subroot": top["subroot"].iloc[0], "root": root, "proof_sha256": proofs,
                             "folded_root": folded, "verified": np.array(folded) == root})

    above = _descend(layers, above, depth)
    kind = dict(docs.dtypes)[id_col]
    proved = leaves.groupBy("tree", F.expr(f"at div {ARITY**depth}").alias("block")).cogroup(above.groupBy("tree", "at")).applyInPandas(
        fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proved.withColumnRenamed("id", id_col)
