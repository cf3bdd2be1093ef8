"""Corpus operators against brute-force versions, on small rows with odd ones among them.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlekit.llm import (components, exact_dedup, language_id, mixing, near_dedup, packing, quality,
                           token_counts, vector_search, warc)
from settlekit.llm.words import small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def words_of(rng, n, vocabulary="abcdefgh"):
    return " ".join("".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = words_of(rng, 60).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (0, 30)]
    plain = [words_of(rng, rng.randint(1, 80)) for _ in range(30)]
    return [" ".join(base), *near, *plain, plain[0].upper(), plain[0], None, "", " \n\t", "é" * 50, "x", "x " * 30_000, "two words", "Two Words"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en" if i % 2 else "de", None if i % 11 == 0 else f"s{i % 4}", None, "kept", "too") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, texts):
    rows = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(lower(t), []).append(i)
    for text, ids in same.items():
        for i in ids:
            assert (rows[i]["keep_id"], rows[i]["kept"]) == (max(ids), i == max(ids))
            assert rows[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
            assert rows[i]["group_size"] == len(ids) + (3 in ids)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(max(v) for v in same.values())


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies(docs, texts, size):
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.group_near_copies(docs, shingle_words=size).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["component_id"], r["n_shingles"], r["kept"]) == (group[r["doc_id"]], len(sets[r["doc_id"]]), group[r["doc_id"]] == r["doc_id"])
    assert group[1] == group[0]


def test_near_copies_made_of_common_passages(spark):
    # Made-up texts: each joins ten passages that many unrelated texts carry in other combinations.
    rng = random.Random(5)
    passages = [" ".join(f"p{p}w{i}" for i in range(40)) for p in range(50)]
    texts = [" ".join(passages[p] for p in rng.sample(range(50), 10)) for _ in range(4_000)]
    texts += [t.replace("w30 ", "changed ", 1) for t in texts[:100]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_copies(frame).collect()}
    assert [i for i in range(100) if found[i] != found[4_000 + i]] == []


def test_no_link_is_lost_to_a_third_document(spark):
    # Made-up texts: two share exactly four fifths of their word runs, and a longer third holds both.
    texts = []
    for n in range(400):
        common, own, other = ([f"{kind}{n}w{i}" for i in range(size)] for kind, size in (("c", 43), ("a", 5), ("b", 5)))
        texts += [common + own, common + other, common + own + ["x"] * 3 + common + other + [f"z{n}w{i}" for i in range(200)]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_copies(frame, shingle_words=4).collect()}
    assert [i for i in range(0, len(texts), 3) if found[i + 1] != i] == []


def test_unique_texts_are_not_shuffled(spark):
    frame = spark.range(3_000).selectExpr("id as doc_id", "concat('text ', id % 2500) as text", "'v' as digest")
    kept = exact_dedup.drop_copies(frame)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(500, 3_000))
    plan = kept._jdf.queryExecution().sparkPlan().toString()  # the first branch of the union
    lines = plan[plan.index("Union") :].splitlines()[1:]
    second = next(i for i, line in enumerate(lines) if line.lstrip(" :").startswith("+-") and line.index("+-") == lines[0].index(":-"))
    assert not any("Join" in line or "Aggregate" in line or "Exchange" in line for line in lines[:second])
    assert any("Join" in line for line in lines[second:])


def test_hubs_connect_all_similar_members():
    rng = np.random.default_rng(3)
    bases = [rng.choice(10_000, 64, replace=False) for _ in range(5)]
    sketches = [np.concatenate([b[:60], rng.choice(10_000, 4) + 10_000]) for b in bases for _ in range(40)]
    links = near_dedup.links_to_hubs(np.arange(200), sketches)
    assert len(links) == 5 * 39 and all(a // 40 == b // 40 for a, b in links)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected(chain.unionByName(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-200, 200, (300, 8)).astype(float)
    x[10:20] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, table.where("vec_id % 50 = 0"), k=5).collect()
    expected = set()
    for i in range(0, 300, 50):
        best = sorted((-int(x[j] @ x[i]), j) for j in range(300) if j != i)[:5]
        expected |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_large_vectors_are_found_and_answered(spark):
    rows = [(i, [float(i % 7), float(i)]) for i in range(1, 60)] + [(60, [1e6 * 256, 3.0]), (61, [-(2.0**80), 1.0]), (62, [2.0**23, 2.0**23])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, table.where("vec_id in (5, 50, 60, 61)"), k=3).collect()
    clip = lambda s: min(max(s, -(2**63)), 2**63 - 1)
    expected = set()
    for q in (5, 50, 60, 61):
        exact = [(clip(sum(int(a) * int(b) for a, b in zip(v, rows[q - 1][1]))), i) for i, v in rows if i != q]
        expected |= {(q, r + 1, i, s) for r, (s, i) in enumerate(sorted(exact, key=lambda x: (-x[0], x[1]))[:3])}
    assert {tuple(r) for r in found} == expected


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(i, f"http://www.Example.com/{i % 3}?q={i}", h) for i, h in enumerate([long, "short", long, None, "", "short", "\n", "end\r\n\r\n"])]
    pages = spark.createDataFrame([*rows, (20, None, "x"), (21, "a b\nc", "y")], "page_id long, url string, html string").repartition(3)
    found = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 2) if i == 0 else ("response", None))
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in sorted(found.values(), key=lambda r: (r["section"], r["place"]))]
    assert order == sorted(order) and len(found) == 10


@pytest.mark.parametrize("runs", [[], [[1, 4]], [[], [2], []], [[1, 5, 9], [2, 3], [0, 10, 11, 12], [], [4]]])
def test_loser_tree(runs):
    assert warc.merge_sorted([iter(r) for r in runs]) == sorted(x for r in runs for x in r)


def test_best_buckets_have_least_padding():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 12, 20]), np.array([5, 1, 7, 2, 2, 1])
    padding = lambda chosen: sum(c * min(b for b in chosen if b >= n) for n, c in zip(lengths, counts))
    best = min(padding((*c, 20)) for c in combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.best_buckets(lengths, counts, 3)) == best


def test_packing_covers_every_word(docs, texts):
    rows = packing.pack(docs.where("doc_id is not null").distinct(), max_length=64, buckets=4, batch_tokens=256).toPandas()
    for i, t in enumerate(texts):
        own = rows[rows["doc_id"] == i].sort_values("piece")
        data = (t or "").encode()
        assert [w for a, b in zip(own["first_byte"], own["last_byte"]) for w in WORD.findall(data[a:b].decode())] == WORD.findall(t or "")
    sizes = rows.groupby(["padded_length", "batch"]).size()
    for length, batches in sizes.groupby("padded_length"):
        assert (batches <= max(1, 256 // length)).all() and (batches < max(1, 256 // length)).sum() <= 1
    assert (rows["n_tokens"] <= rows["padded_length"]).all()


@pytest.mark.parametrize("rule", ["start", "most"])
def test_section_tokens_add_up(docs, rule):
    rows = token_counts.count_tokens(docs.where("doc_id < 30"), rule=rule).toPandas()
    assert (rows.groupby("doc_id")["n_tokens"].sum() == rows.groupby("doc_id")["doc_tokens"].first() * rows.groupby("doc_id")["section"].apply(lambda s: (s == 0).sum())).all()


@pytest.mark.parametrize("blank", [" ", "\n", " \t"])
def test_long_runs_of_white_space(monkeypatch, blank):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as file:
        encoding, sizes = token_counts.load_encoding(file.read())
    texts = [f"a{blank * n}{end}" for n in (3, 50, 3_000) for end in ("", "word", ", x")]
    expected = [encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(r"\s{2,}"))
    assert [token_counts.encode(encoding, t) for t in texts] == expected
    monkeypatch.undo()
    text = "start" + blank * 1_000_000 + "end"
    assert sizes[token_counts.encode(encoding, text)].sum() == len(text)


def test_tokens_across_a_boundary():
    sizes, ends = np.array([2, 3, 1, 4]), np.array([3, 10])
    assert token_counts.count_by_section(sizes, ends, "start").tolist() == [2, 2]
    assert token_counts.count_by_section(sizes, ends, "most").tolist() == [1, 3]


def test_targets_and_exact_deals():
    sizes = np.array([100, 10, 1000])
    target = mixing.target_words(sizes, np.array([5.0, 2.0, 1.0]), 1110)
    assert target.tolist() == [300.0, 30.0, 780.0]
    dealt = mixing.split_draws(np.array([7, 0, 90]), 8, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [7, 0, 90] and set(dealt.sum(axis=1)) <= {11, 12, 13}


def test_mixing(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    rows = mixed.select("doc.doc_id", "doc.source", "size", "source_size", "target", F.size("shards").alias("times")).toPandas()
    assert len(rows) == docs.count() and rows["times"].max() <= 3
    again = mixing.mix_sources(docs.repartition(5), (5, 2, 1)).select("doc.doc_id", F.size("shards").alias("times")).toPandas()
    assert sorted(zip(rows["doc_id"].fillna(-1), rows["times"])) == sorted(zip(again["doc_id"].fillna(-1), again["times"]))
    drawn = mixing.draw_mix(mixed)
    assert drawn.columns == docs.columns and drawn.count() == rows["times"].sum()


def test_language_id(spark, docs):
    rng = random.Random(4)
    rows = [(i, words_of(rng, 20, "abcde" if i % 2 else "vwxyz"), "xx" if i % 2 else "yy") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 200"))
    found = language_id.identify(table, model).toPandas()
    assert (found["lang_pred"] == found["lang"])[200:].mean() > 0.95 and found["lang_score"].between(0, 1).all()
    odd = language_id.identify(docs, model).toPandas()
    assert (odd[odd["text"].isna() | (odd["text"].fillna("").str.strip() == "")]["lang_pred"] == "und").all()
    assert language_id.train(table.limit(0)) is None


def test_rare_language_is_learnt(spark):
    # Made-up texts in two made-up languages.
    rows = [(i, f"common words number {i}", "aa") for i in range(4_000)] + [(i, f"zeldzaam woord {i}", "bb") for i in range(4_000, 4_010)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(frame, max_documents=50).languages == ["aa", "bb"]


def test_quality(spark, docs):
    rng = random.Random(5)
    rows = [(i, words_of(rng, 30) if i % 2 else " ".join(w + "###" for w in words_of(rng, 30).split())) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.train(table, labels.where("doc_id < 300"))
    scored = quality.score(table, model).toPandas()
    assert ((scored["quality_score"] > 0.5) == (scored["doc_id"] % 2 == 1))[300:].mean() > 0.95
    assert quality.score(docs, model).toPandas()["quality_score"].between(0, 1).all()
    assert quality.score(docs, quality.train(table, labels.limit(0))).toPandas()["quality_score"].eq(0.5).all()


def test_pipeline_stages_keep_the_columns(spark, docs, work_dir):
    docs.write.parquet(f"{work_dir}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id is not null").distinct().write.parquet(f"{work_dir}/labels.parquet")
    step = docs
    for _, run in corpus_pipeline.STAGES[:-1]:
        step = run(spark, step, work_dir)
        assert step.columns == docs.columns
    assert corpus_pipeline.run(spark, work_dir).count() > 0


def test_small_batches_keep_every_row_in_order():
    texts = ["ab", None, "", "x" * 50, "cd", "ef", "g"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts, pa.string())], ["id", "text"])
    cut = list(small_batches([batch, batch.slice(0, 0)], 1, most=4))
    assert [r for b in cut for r in b.column(1).to_pylist()] == texts
    assert [b.num_rows for b in cut] == [3, 1, 2, 1]
