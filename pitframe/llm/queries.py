"""The corpus operators applied to a folder of landed tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, reads whole tables and
returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.llm import (alignment, decontamination, exact_dedup, html_text, language, quality, resampling, sharding,
                          simhash_dedup, subwords, substring_dedup, token_files, url_rules)
from pitframe.llm.tables import held_out

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel | None:
    """Learned from the labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out("doc_id"))
    return quality.learn_quality(docs, labels)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_model() -> str:
    return tokenizer_file("piece_bpe_32k.model")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; labels of the held-out third are never learned from."""
    docs = table(spark, root, "documents")
    scores = quality.score_quality(docs, quality_model(spark, docs, root))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = sharding.assign_shards(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_exact_duplicates(table(spark, root, "documents"))


def language_ids(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; languages of the held-out third are never learned from."""
    docs = table(spark, root, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that occur again."""
    return substring_dedup.find_repeated_passages(table(spark, root, "documents")).drop("kept_text")


def benchmark_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item that it quotes."""
    return decontamination.find_benchmark_quotes(table(spark, root, "documents"), table(spark, root, "benchmark"))


def subword_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as subword ids with a tenth of all merges skipped, and whether they decode to its text."""
    return subwords.encode(table(spark, root, "documents"), tokenizer_model())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash_dedup.find_near_duplicates(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed.

    Mined rules learn from pages whose URL ends in the number of a labelled document;
    low-quality and toxic documents make a page unwanted.
    """
    pages = table(spark, root, "pages")
    number = F.regexp_extract(url_rules.url_parts()[1], "/([0-9]{1,18})(?:[.][a-z]+|/)?$", 1)
    labels = table(spark, root, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    labelled = pages.select("url", F.when(number != "", number).cast("bigint").alias("doc_id")).join(labels, "doc_id")
    return url_rules.judge_urls(pages, url_rules.mine_block_rules(labelled), URL_RULES)


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the packed token files, and the checksum of its ids, as read back from them."""
    docs = table(spark, root, "documents")
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    return alignment.align_tokenizers(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_model())


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by single words, and the rank of the tenth that is drawn."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"), longest=1)
