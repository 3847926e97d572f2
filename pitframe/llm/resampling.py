"""Draws documents that look like a target collection.

Texts are cut into words, runs of words are hashed into buckets, and each bucket has a
gain: how much more frequent it is in the target than in the corpus. Documents are drawn
without replacement, with odds that follow their mean gain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pitframe.llm.tables import stored, text_or_empty
from pitframe.operators.coverage import positions_at_scale

#: Digits, letters and everything that is not ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Words(dict):
    """The words in each piece of text between ASCII white space, in lower case; forgets all beyond ``limit`` pieces."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.split, self.limit = Split(Regex(WORD), "removed", invert=True), limit

    def learn(self, pieces: list[bytes]) -> None:
        """Many pieces are split as one text, and the words' offsets tell which piece they are from."""
        text = b" ".join(pieces).decode()
        ends = accumulate(len(piece.decode()) + 1 for piece in pieces)
        words = self.split.pre_tokenize_str(text)
        at = 0
        for piece, end in zip(pieces, ends):
            start = at
            while at < len(words) and words[at][1][0] < end:
                at += 1
            self[piece] = [word for word, _ in words[start:at]]

    def of(self, texts: list[str]) -> list[list[str]]:
        """The words of each text. Only A to Z are lowered."""
        cut = [text.encode().lower().split() for text in texts]
        new = set().union(*cut)
        if len(self) + len(new - self.keys()) > self.limit:
            self.clear()
        new = [*(new - self.keys())]
        for at in range(0, len(new), 1000):
            self.learn(new[at:at + 1000])
        return [[*chain.from_iterable(map(self.__getitem__, pieces))] for pieces in cut]


class Buckets(dict):
    """The bucket of a run of words; forgets all beyond ``limit`` runs."""

    def __init__(self, buckets: int, limit: int = 1_000_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, run: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[run] = bucket = zlib.crc32(run.encode()) % self.buckets
        return bucket


def runs_of(words: list[str], longest: int) -> Iterator[str]:
    """All runs of 1 to ``longest`` words, cut out of the joined words by the offsets of their first and last word."""
    yield from words
    if longest > 1:
        joined = " ".join(words)
        ends = [*accumulate(len(word) + 1 for word in words)]
        starts = [0, *ends]
        for length in range(2, longest + 1):
            yield from (joined[start:end - 1] for start, end in zip(starts, ends[length - 1:]))


def hash_features(texts: DataFrame, id_col: str, text_col: str, buckets: int, longest: int) -> DataFrame:
    """Per row of ``texts``: id, n_words and the bucket of each run of words."""
    rows = texts.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bucket_of = Words(), Buckets(buckets)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words = known.of(part.column("text").to_pylist())
                found = [np.fromiter(map(bucket_of.__getitem__, runs_of(w, longest)), np.int32) for w in words]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.record_batch([part.column("id"), pa.array([len(w) for w in words], pa.int64()),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                                      ["id", "n_words", "features"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, features array<int>")


def histogram(hashed: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds."""
    counts = [0] * buckets
    for bucket, n in hashed.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def mean_gains(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``hashed``: id, n_words, n_features and weight, the mean gain rounded down (0 without features)."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            ends = features.offsets.to_numpy()
            sums = np.append(0, np.cumsum(gains[features.values.to_numpy()]))
            n = np.diff(ends).astype(np.int64)
            weight = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1)
            yield pa.record_batch([batch.column("id"), batch.column("n_words"), pa.array(n), pa.array(weight)],
                                  ["id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weighed, f"id {hashed.schema['id'].dataType.simpleString()}, n_words long, n_features long, "
                                      "weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_features, weight, score and rank.

    Features are runs of 1 to ``longest`` words. Of the documents with at least
    ``min_words`` words, ``percent`` % are drawn: those with the highest score, which is
    the weight plus Gumbel noise that follows from the seed and the id. They are ranked from 1; the others have a null rank.
    Ties go to the smaller id. Null and empty texts have no features, weight 0 and no rank. Repeated rows are documents of
    their own with equal scores. Without a target text, all buckets have near equal gains.

    The driver holds one number per bucket.
    """
    hashed = stored(hash_features(docs, id_col, text_col, buckets, longest), "hashed-features")
    wanted = hash_features(target.select(F.lit(0).alias("id"), F.col(target_text_col)), "id", target_text_col, buckets, longest)
    gains = bucket_gains(histogram(hashed, buckets), histogram(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(mean_gains(hashed, gains).withColumn(
        "score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))), "scored-documents")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = positions_at_scale(scored.where(eligible), F.desc("score"), F.asc("id"), name="rank", kind="long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank).unionByName(rest).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
