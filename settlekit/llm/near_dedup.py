"""Near-duplicate documents by bottom-k sketches of one hash function.

1. A document's sketch holds the smallest hashes of its word shingles. Documents with
   equal shingle sets are one node from here on.
2. Inverted lists of neighbouring retained values bring together documents that overlap.
   Each list proposes links from its members to its two hubs only, so that proposals grow
   with the members and not with their pairs.
3. The sketch of two documents' union estimates their similarity; links far below the
   threshold go. A document that is not close to a hub may still be a near copy of another
   member of the list, as where both hold passages that many others carry too. Such
   documents meet again in lists of many retained values at once, which few unrelated ones
   share, and there new hubs are taken until every member is close to one or was one.
4. What stays connected forms families, in which the true links lie. Inside each family
   all pairs are compared on their full sets, in blocks of bounded size, and each block
   reports only which of its documents are linked.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.components import connected
from settlekit.sources.staging import stage
from settlekit.llm.words import hashed_words, mix, shingles, small_batches

SKETCH = 64
KEYS_FROM = 24
FAMILY_AT = 0.5
# Near copies of a document this close to a hub are themselves similar enough to the hub
# for its family, as one minus the similarity of sets keeps the triangle inequality.
CLOSE_AT = 0.75
SHORT_WIDTH, SHORT_SETS, LONG_SETS = 4, 40, 32
LIST_BLOCK = 4_096
BLOCK = 128
COLUMNS = 1 << 12
SMALL_ROWS = 2_000_000


def _sets(docs: DataFrame, size: int, kept: int | None, kind: str) -> DataFrame:
    """Per document: its number of shingles, a fingerprint of the set, and its smallest hashes."""
    def run(batches):
        for batch in small_batches(batches, 1):
            words, starts = hashed_words(batch.column(1))
            sets = [shingles(words[a:b], size) for a, b in zip(starts, starts[1:])]
            prints = np.array([[s.sum(), np.bitwise_xor.reduce(s * (s | 1))] for s in sets], np.int64).reshape(-1, 2)
            taken = [s[:kept] for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in taken])]).astype(np.int32)
            values = pa.array(np.concatenate(taken) if taken else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), values)], ["id", "n", "f1", "f2", "hashes"])

    return docs.mapInArrow(run, f"id {kind}, n long, f1 long, f2 long, hashes array<long>")


def _few(ids: DataFrame) -> DataFrame:
    """``ids`` to join with wide rows: broadcast while they are few enough to be small."""
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def _families(nodes: DataFrame) -> DataFrame:
    """(node, component): documents that may be linked, directly or through others."""
    # Neighbouring retained values; a set with one value is its own key.
    pairs = ("transform(sequence(0, greatest(least(size(hashes), {k}) - 2, 0)), "
             "i -> xxhash64(hashes[i], get(hashes, i + 1)))").format(k=KEYS_FROM)
    keys = nodes.select("node", F.explode(F.expr(pairs)).alias("key"))
    lists = stage(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "near-dedup")
    members = stage(keys.join(lists, "key"), "near-dedup")
    shared = members.groupBy("node").agg(F.sum("members").alias("weight"))
    weighed = members.join(shared, "node")
    hubs = stage(weighed.groupBy("key").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub"),
        F.min(F.struct("weight", "node"))["node"].alias("other")), "near-dedup")
    # In a list of up to three, the hubs meet everyone.
    asks = lambda end: F.max((F.col("members") > 3) & (F.col("node") == F.col(end))).alias(f"{end}_asks")
    proposed = stage(members.join(hubs, "key").select("node", "members", F.explode(F.array("hub", "other")).alias("to")).where("node <> to").select(
        "node", "members", F.least("node", "to").alias("a"), F.greatest("node", "to").alias("b")).groupBy("a", "b").agg(asks("a"), asks("b")), "near-dedup")
    # Only the sketches of documents in a proposal are shuffled.
    ends = stage(proposed.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-dedup")
    met = nodes.join(_few(ends), "node", "left_semi")
    left = met.select(F.col("node").alias("a"), F.col("hashes").alias("sa"))
    right = met.select(F.col("node").alias("b"), F.col("hashes").alias("sb"))
    share = f"""size(array_intersect(slice(array_sort(array_union(sa, sb)), 1, {SKETCH}), array_intersect(sa, sb)))
                / least({SKETCH}, size(array_union(sa, sb)))"""
    judged = stage(proposed.join(left, "a").join(right, "b").select("a", "b", "a_asks", "b_asks", F.expr(share).alias("share")), "near-dedup")
    apart = judged.where(F.col("share") < CLOSE_AT).select(
        F.explode(F.array(F.when(F.col("a_asks"), F.col("a")), F.when(F.col("b_asks"), F.col("b")))).alias("node"))
    apart = stage(apart.where("node is not null").distinct(), "near-dedup")
    links = judged.where(F.col("share") >= FAMILY_AT).select("a", "b")
    return connected(links.unionByName(_links_in_narrow_lists(nodes.join(_few(apart), "node", "left_semi"), apart.count())))


def narrow_keys(hashes: np.ndarray, width: int, tries: int) -> np.ndarray:
    """``tries`` keys of a sketch, each of the ``width`` values that come first in an order of its own."""
    turns = mix(np.arange(1, tries + 1, dtype=np.uint64)) | np.uint64(1)
    ranks = mix(hashes.astype(np.uint64))[None, :] * turns[:, None]
    if width < len(hashes):
        ranks = np.partition(ranks, width - 1, axis=1)[:, :width]
    return mix(ranks.sum(axis=1, dtype=np.uint64) + turns * np.uint64(width)).view(np.int64)


def links_to_hubs(nodes: np.ndarray, sketches: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the similar members of a list, fewer than it has members.

    Each hub comes from the smallest group so far, is compared with all that are left, and
    leaves with those close to it; the search ends when one group is left.
    """
    sizes = np.array([len(s) for s in sketches])
    flat, left, group, found = np.concatenate(sketches), np.arange(len(nodes)), np.arange(len(nodes)), []
    owner = np.repeat(np.arange(len(nodes)), sizes)
    while True:
        names, members = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return found
        hub = left[group[left] == names[members.argmin()]][0]
        both = np.bincount(owner[np.isin(flat, sketches[hub])], minlength=len(nodes))[left]
        share = both / (sizes[left] + sizes[hub] - both)
        near = left[(share >= FAMILY_AT) & (group[left] != group[hub])]
        joined, first = np.unique(group[near], return_index=True)
        found += [(int(nodes[hub]), int(n)) for n in nodes[near[first]]]
        group[np.isin(group, joined)] = group[hub]
        left = left[(share < CLOSE_AT) & (left != hub)]


def _links_in_narrow_lists(nodes: DataFrame, count: int) -> DataFrame:
    """Links (a, b) of similar sketches among ``count`` documents.

    Keys get wider with the number of documents, so that lists of unrelated ones stay
    short, and more numerous, so that two near copies share one all but surely.
    """
    width = max(SHORT_WIDTH, math.ceil(math.log2(count + 1) / 2))
    tries = math.ceil(7 / 0.8**width)

    def place(batches):
        for batch in batches:
            ids, keys = [], []
            for node, hashes in zip(batch.column(0).to_numpy(), batch.column(1)):
                values = hashes.values.to_numpy()
                # Sets of a size between the two bounds are in both kinds of lists.
                kinds = [width] * (len(values) >= LONG_SETS) + [SHORT_WIDTH] * (len(values) <= SHORT_SETS)
                own = np.unique(np.concatenate([narrow_keys(values, w, max(tries, 40)) for w in kinds]))
                ids.append(np.full(len(own), node))
                keys.append(own)
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys))], ["node", "key"])

    def compare(batches):
        held = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
            if rows is None or not rows.num_rows:
                continue
            part = np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
            cuts = np.concatenate([[0], np.flatnonzero((part[:, 1:] != part[:, :-1]).any(axis=0)) + 1, [rows.num_rows]])
            if batch is not None:  # the last list may go on in the next batch
                held = rows.slice(cuts[-2]).combine_chunks().to_batches()[0]
                cuts = cuts[:-1]
            ids, lists = rows["node"].to_numpy(), rows["hashes"].combine_chunks()
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = [link for a, b in zip(cuts, cuts[1:]) for link in links_to_hubs(ids[a:b], [values[ends[k] : ends[k + 1]] for k in range(a, b)])]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    placed = stage(nodes.select("node", "hashes").mapInArrow(place, "node long, key long"), "near-dedup")
    lists = placed.groupBy("key").agg(F.ceil(F.count("*") / F.lit(LIST_BLOCK)).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    dealt = placed.join(lists, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).select(
        "node", "key", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("with")).select(
        "node", "key", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    # Half of each value is enough to tell the values of two sketches apart.
    halves = nodes.select("node", F.expr("transform(hashes, h -> cast(h & 2147483647 as int))").alias("hashes"))
    return dealt.join(halves, "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", F.xxhash64("node")).select(
        "key", "i", "j", "node", "hashes").mapInArrow(compare, "a long, b long").distinct()


def linked_pairs(sets: list[np.ndarray], first: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``sets`` are similar enough, as a square boolean table; pairs of sets
    that are both in or both outside ``first`` are left out unless all are in it."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    column = np.cumsum(np.diff(flat, prepend=flat[:1]) != 0)
    common = np.bincount(column)[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    owner = owner[common]
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[part], column[part] - low] = 1
        both += table @ table.T
    union = sizes[:, None] + sizes[None, :] - both
    hit = 100 * both >= percent * union
    return hit if first.all() else hit & (first[:, None] != first[None, :])


def _links(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) on full sets that connect the same documents as all true links do."""
    families = _few(families)
    texts = docs.join(families, docs["id"] == F.col("node")).select("node", "text")
    full = _sets(texts, size, None, "long").select(F.col("id").alias("node"), "hashes")
    grown = families.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    placed = families.join(grown, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    cells = placed.select("node", "component", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("with"))
    cells = cells.select("node", "component", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))

    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        first = rows["block"].to_numpy() == key[1]
        hit = linked_pairs([np.asarray(s, np.int64) for s in rows["hashes"]], first, percent)
        label = np.arange(len(ids))
        while True:  # each document takes the smallest label among those linked with it
            lower = np.minimum(label, np.where(hit, label[None, :], len(ids)).min(axis=1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        off = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[off], "b": ids[label[off]]})

    return cells.join(stage(full, "near-dedup"), "node").groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: n_shingles, component_id (the smallest id linked with it, directly or
    through others, itself included) and kept (whether it is that one).

    Two documents are linked when their sets of ``shingle_words``-word shingles share at
    least ``percent`` in a hundred of their union. A text with fewer words is one shingle;
    one without words has none and is linked with nothing. Rows without an id take no part
    and stay. Rows that repeat an id are one document and share their links.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stage(_sets(rows, shingle_words, SKETCH, "long"), "near-dedup")
    with_words = sketched.where("n > 0 and id is not null")
    repeated = stage(with_words.groupBy("f1", "f2", "n").agg(F.min("id").alias("node"), F.count("*").alias("rows"))
                     .where("rows > 1").drop("rows"), "near-dedup")
    classes = stage(with_words.select("id", "f1", "f2", "n").join(repeated, ["f1", "f2", "n"], "left").select(
        "id", F.coalesce("node", "id").alias("node")), "near-dedup")
    copies = _few(classes.where("id <> node").select("id"))
    nodes = with_words.join(copies, "id", "left_anti").select(F.col("id").alias("node"), "hashes")
    links = _links(rows, _families(nodes), shingle_words, percent)
    groups = connected(links)
    # Copies follow their node; only nodes take part in the search for components.
    member = classes.select("id", "node").join(groups, "node", "left").select(
        F.col("id").alias("of"), F.coalesce("component", "node").alias("component")).where("of <> component").distinct()
    return sketched.join(member, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose group of near copies has a smaller id.

    Only ids that go are joined; rows without an id stay.
    """
    gone = stage(group_near_copies(docs, id_col, text_col).where("not kept").select(id_col).distinct(), "near-dedup")
    return docs.join(_few(gone), id_col, "left_anti").select(*docs.columns)
