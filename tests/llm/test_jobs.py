"""The corpus jobs over a small data folder, against plain versions. All rows are made up."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

from settlekit.llm import jobs, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = {"en": "abcdefg", "de": "mnopqrs", "fr": "tuvwxyz"}


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = []
    for i in range(360):
        lang = rng.choice(["en", "en", "de", "fr"])
        words = ["".join(rng.choices(LETTERS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:  # text of poor quality
            words = [w + rng.choice(["###", "%%%", "$$$"]) for w in words]
        made.append((i, " ".join(words).capitalize(), lang, f"s{'aab'[i % 3]}{i % 2}", i % 3 and 1))
    odd = [None, "", " \n\t", "12 34 !!", "é " * 40, "The\n\n  end\n"]
    return made + [(1_000 + i, t, None, None if i % 2 else "Z", 1) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("settlekit.work.dir"))
    docs = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source, _ in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, *_, q in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(0, 0.3, 6).round(2).tolist()) for i in range(260)]
    vectors[7] = (7, vectors[9][1])
    odd = [(300, None), (350, [0.1, None]), (400, [float("nan")] * 6), (450, [float("-inf")] * 6), (500, [0.0] * 6), (550, [70_000.5] + [0.0] * 5)]
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    pages = [(i, f"http://a.example/{i}", None if i == 4 else f"<article><p>Page {i % 3}, {'long ' * 300 * (i % 2)}</article>") for i in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_nearest_vectors(spark, folder):
    stored = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == expected
    assert {q for q, *_ in expected} == {0, 50, 100, 150, 200, 250, 500, 550}


def test_language_model_counts(spark, folder, rows):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t, *_ in rows}  # None ends a text
    counts = Counter(w for i, own in tokens.items() if part(i, 7) != 2 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    found = jobs.score_language_model(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            part(r["doc_id"], 7) == 2, len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), abs=1e-6)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_mixed_sources_come_near_their_targets(spark, folder, rows):
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    of_source = Counter()
    for i, _, _, source, _ in rows:
        of_source[source] += sizes[i]
    sources = sorted(of_source, key=lambda s: (s is None, s or ""))
    weight = dict(zip(sources, [5, 2, 1] * len(sources)))
    target, full = {}, set()
    while True:  # share what is left among the sources that aren't full
        left = sum(of_source.values()) - sum(3 * of_source[s] for s in full)
        share = sum(weight[s] for s in sources if s not in full)
        target = {s: 3 * of_source[s] if s in full else left * weight[s] / share for s in sources}
        over = {s for s in sources if s not in full and target[s] > 3 * of_source[s]}
        if not over:
            break
        full |= over
    taken, source_of = Counter(), {i: s for i, _, _, s, _ in rows}
    for r in jobs.mix_documents(spark, folder).collect():
        source = source_of[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], of_source[source]) and r["taken"] in (0, *(k * r["size"] for k in (1, 2, 3)))
        assert r["target"] == pytest.approx(target[source])
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 60 for s in sources)


def test_section_tokens_by_their_first_byte(spark, folder, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as file:
        encoding, _ = token_counts.load_encoding(file.read())
    found = {(r["doc_id"], r["section"]): (r["n_tokens"], r["doc_tokens"]) for r in jobs.count_section_tokens(spark, folder).collect()}
    expected = {}
    for i, text, *_ in rows:
        tokens, at, line = encoding.encode_ordinary(text or ""), 0, Counter()
        data = (text or "").encode()
        for token in tokens:
            line[data[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
        lines = data.count(b"\n") + (not data.endswith(b"\n"))
        expected |= {(i, n): (line[n], len(tokens)) for n in range(lines)}
    assert found == expected


def test_quality_and_language_of_held_out_documents(spark, folder, rows):
    label = {i: q for i, *_, q in rows[:360]}
    scored = jobs.score_quality(spark, folder).collect()
    assert all(r["held_out"] == (part(r["doc_id"], 5) == 0) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in scored)
    held = [r["predicted"] == label[r["doc_id"]] for r in scored if r["held_out"] and r["doc_id"] in label]
    assert len(scored) == len(rows) and np.mean(held) > 0.95
    lang = {i: name for i, _, name, *_ in rows[:360]}
    named = jobs.identify_languages(spark, folder).collect()
    assert len(named) == len(rows) and {r["lang_pred"] for r in named} == {*LETTERS, "und"}
    assert np.mean([r["lang_pred"] == lang[r["doc_id"]] for r in named if r["held_out"] and r["doc_id"] in lang]) > 0.95
    assert {r["doc_id"] for r in named if r["lang_pred"] == "und"} == {1_000, 1_001, 1_002, 1_003}


def test_pages(spark, folder):
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in jobs.extract_pages(spark, folder).collect()}
    expected = {i: "" if i == 4 else f"Page {i % 3}, {'long ' * 300 * (i % 2)}".strip() for i in range(12)}
    assert texts == {i: (t, len(t)) for i, t in expected.items()}
    kept = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in jobs.archive_pages(spark, folder).collect()}
    last = {i % 3: i for i in range(1, 12, 2)}
    assert kept == {i: ("revisit", last[i % 3]) if i % 2 and last[i % 3] != i else ("response", None) for i in range(12)}
