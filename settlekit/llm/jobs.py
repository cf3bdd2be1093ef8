"""Corpus jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm import (exact_dedup, language_id, language_model, main_text, mixing, near_dedup, packing, quality,
                           token_counts, vector_search, warc)
from settlekit.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
GOOD_FROM = 0.3


def _fold(id_col: str, parts: int) -> Column:
    """A stable part of the corpus for each id, from 0; null ids are in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where(_fold("doc_id", 5) != 0))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and return the merged index read back from them."""
    return warc.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "section", "place")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all documents into sequences and give each its padded length and batch."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over components in 256ths."""
    x = lambda v: F.when(F.isnan(v) | (F.abs(v) == float("inf")), None).otherwise(F.floor(256 * v.cast("double")).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", x).alias("embedding"))
    found = vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", "vec_id", "score")


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def mark_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.group_near_copies(read_table(spark, data_dir, "documents"), shingle_words=4)


def count_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document, each document encoded once."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(_fold("doc_id", 7) != 2))
    return language_model.score(docs, model, ["doc_id"]).select(
        "doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.table.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_fold("doc_id", 3) != 1))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_sure")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and the like."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
