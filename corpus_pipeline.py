"""A corpus made ready for training: good, unique, free of benchmark items, and encoded.

``run`` applies the stages to the documents of a folder, each to all rows that the one
before kept. A stage's result is written to the shared scratch folder, so a later stage
never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitframe.llm import decontamination, exact_dedup, quality, queries, simhash_dedup, subwords
from pitframe.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the vote of labelled neighbours accepts."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, docs, sf_dir))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of every document left."""
    return subwords.encode(docs, queries.tokenizer_model())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_of_equal),
    ("near_dedup", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded corpus."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
