"""Exact duplicates by a tree merge of sorted digest runs.

Every partition holds a run of digests. In each round, runs swap rows with the runs
whose number differs from theirs in one digit: a row moves to where that digit equals
the digest's own. Rows of one text therefore meet in ever wider circles, and each
round merges them into one row that keeps the best identifier and the number of
copies. A text that a third of all rows share has shrunk to one row per run before
its rows ever meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import rows_of, stored, text_or_empty

WHITESPACE = "[\\x20\\x09-\\x0D]+"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, code points of the text, SHA-256 and a second hash of the text without white space."""
    bare = F.regexp_replace(text_or_empty(text_col), WHITESPACE, "")
    return (docs.select(F.col(id_col).alias("id"), F.char_length(text_or_empty(text_col)).alias("points"),
                        bare.alias("bare"))
            .select("id", "points", F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("digest"),
                    F.xxhash64("bare").alias("proof")))


def merge_runs(digests: DataFrame, fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per distinct text: digest, proof, best (the row that stays) and copies.

    ``fan_in`` runs swap rows in each round; ``fan_in ** rounds`` is the number of runs.
    Texts are one only if both of their hashes agree.
    """
    home = F.pmod("proof", F.lit(fan_in**rounds))
    runs = digests.select("digest", "proof", F.struct((-F.col("points")).alias("order"), "id").alias("best"),
                          F.lit(1).cast("long").alias("copies"),
                          F.pmod(F.spark_partition_id().cast("long"), F.lit(fan_in**rounds)).alias("run"))
    for r in range(rounds):
        unit = fan_in**r
        digit = lambda at: F.floor(at / unit) % fan_in
        runs = (runs.withColumn("run", F.col("run") + (digit(home) - digit(F.col("run"))) * unit)
                .groupBy("run", "digest", "proof")
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.select("digest", "proof", F.col("best.id").alias("keep_id"), "copies")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space; null counts as empty.
    The row with the longest original text stays, among these the one with the smallest
    id. Rows that repeat both id and text are one document: they count in group_size
    and share the decision. An empty table gives an empty result.
    """
    digests = stored(text_digests(docs, id_col, text_col), "digests")
    merged = merge_runs(digests)
    joined = digests.join(merged, ["digest", "proof"], "left")
    return joined.select(F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Repeated rows and null ids make no difference: a batch that landed twice gives the same documents as once. If
    rows repeat the id that stays and differ in white space alone, one of them stays.
    """
    chosen = merge_runs(stored(text_digests(docs, id_col, text_col), "digests")).select("keep_id", "proof")
    proof = F.xxhash64(F.regexp_replace(text_or_empty(text_col), WHITESPACE, ""))
    return rows_of(docs, chosen, [F.col(id_col), proof], F.lit(0))
