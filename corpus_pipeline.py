"""From raw documents to packed training batches, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm import exact_dedup, mixing, near_dedup, packing, quality
from settlekit.llm.jobs import GOOD_FROM, SOURCE_WEIGHTS
from settlekit.sources.staging import stage
from settlekit.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_of(model, spark)(docs["text"]) >= GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights, shuffled."""
    return mixing.draw_mix(mixing.mix_sources(docs, SOURCE_WEIGHTS))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences and give each its padded length and batch."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_by_source),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
