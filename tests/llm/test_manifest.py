"""The manifest of a table against one built in plain Python. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest

from settlekit.llm import manifest


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    grown = [nodes]
    while len(grown[-1]) > 1:
        grown.append([sha(grown[-1][i : i + 8]) for i in range(0, len(grown[-1]), 8)])
    return grown


def expected(rows):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, group, text, received in rows:
        trees.setdefault(group, []).append((i is not None, i or 0, sha([written(i), written(text)]), sha([written(i), written(received)])))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: levels([leaf for *_, leaf, _ in sorted(trees[g])]) for g in order}
    crown, found = levels([grown[g][-1][0] for g in order]), []
    for place, g in enumerate(order):
        for at, (known, i, leaf, value) in enumerate(sorted(trees[g])):
            others = []
            for tree, j in ((grown[g], at), (crown, place)):
                for level in tree[:-1]:
                    run = level[j // 8 * 8 : j // 8 * 8 + 8]
                    slot, j = j % 8, j // 8
                    others += run[:slot] + run[slot + 1 :]
                    value = sha(run[:slot] + [value] + run[slot + 1 :])
            found.append((i if known else None, leaf, grown[g][-1][0], crown[-1][0], sha(others), value, value == crown[-1][0]))
    return found


@pytest.mark.parametrize("depth", [1, 4])
def test_proofs_equal_plain_ones(spark, depth):
    rows = [(i, None if i % 9 == 0 else f"g{i % 3 * (i % 5)}", None if i % 7 == 0 else f"Tëxt {i}", f"Tëxt {i}" if i % 4 else "altered") for i in range(400)]
    rows += [rows[5], (None, "alone", "no id", "no id"), (900, "", "", ""), (901, "", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, received string").repartition(5)
    found = manifest.prove_rows(docs, ["doc_id", "text"], received={"text": "received"}, depth=depth).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))
    assert 0 < sum(r["verified"] for r in found) < len(rows)


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark):
    docs = spark.createDataFrame([(1, "x", "y")], "doc_id long, lang string, text string")
    row = manifest.prove_rows(docs, ["text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha(["1:y"]) and row["verified"] and row["proof_sha256"] == sha([])
    assert manifest.prove_rows(docs.limit(0), ["text"]).count() == 0


def test_folding_takes_only_what_follows():
    children = [sha([str(i)]) for i in range(8)]
    parent = manifest.Parent(children)
    for slot in range(8):
        assert parent.fold(slot, "new") == sha(children[:slot] + ["new"] + children[slot + 1 :])
