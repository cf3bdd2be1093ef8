"""Runs found on the grammar against a search of every period. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from settlekit.llm import periodic_runs


def plain_runs(words):
    """All (start, end, smallest period) by comparing the words with themselves, shifted."""
    best = {}
    for q in range(len(words) // 4, 0, -1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(6, 4 * q):
                best[at, end + q] = q
            at = end + 1
    return sorted(((a, b, q) for (a, b), q in best.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    letters = rng.choice([1, 2, 3, 30])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
        at = rng.randint(0, len(words))
        words[at:at] = [part[i % len(part)] for i in range(rng.randint(1, 6 * len(part)))]
    return words


def test_runs_of_random_texts():
    rng = random.Random(7)
    for _ in range(400):
        docs = [periodic_words(rng) for _ in range(rng.randint(1, 4))]
        starts = np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int64)
        words = np.array([w for d in docs for w in d], np.uint64)
        found = periodic_runs.runs_by_grammar(words, *periodic_runs.repeating_stretches(words, starts))
        assert found.tolist() == [[a + s, b + s, q] for d, s in zip(docs, starts.tolist()) for a, b, q in plain_runs(d)]


def test_documents(spark):
    texts = ["x y " * 5, "a b c d e f", None, "", " \n", "X x " * 4, "one\ttwo  " * 3 + "tail", "é " * 30_000, "x " * 5, "go " * 6 + "a b c " * 4 + "c"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "n " * 6, None)], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        words = (texts[row["doc_id"]] or "").split() if row["doc_id"] is not None else ["n"] * 6
        runs = plain_runs(words)
        gone = {i for a, b, q in runs for i in range(a + q, b)}
        assert [tuple(r) for r in row["runs"]] == [(a, b - a, q) for a, b, q in runs]
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
