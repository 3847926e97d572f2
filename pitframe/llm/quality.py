"""Text quality by a vote of the nearest labelled documents.

A document is described by how it is written, not by what it says: trigrams of
character classes and how often words repeat. A singular value decomposition of the
labelled documents' weighted terms gives a small latent space. Every document is
compared with all labelled vectors, a block of documents at a time, and the labels of
the nearest ones count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.profiles import labelled_sample, trigram_counts

BITS = 10
#: Every byte's class: letters, capitals and digits are one class each, other signs stand for themselves.
CLASSES = bytes(ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57
                else 32 if b in b"\t\r\x0b\x0c" else b for b in range(256))


def terms(text: bytes) -> np.ndarray:
    """Shares of the text's class trigrams, then of words that repeat the one before or any earlier one."""
    counts = trigram_counts(text.translate(CLASSES), BITS)
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    known = 1 - len(set(words)) / max(len(words), 1)
    return np.append(counts / max(counts.sum(), 1), (again, known * again)).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray  # of the terms
    axes: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray  # labelled documents x latent dimensions, each of length 1
    labels: np.ndarray  # 0 or 1
    neighbours: int

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> QualityModel:
        weights = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
        _, _, axes = np.linalg.svd(np.sqrt(x) * weights, full_matrices=False)
        model = cls(weights, axes[:dimensions].T.copy(), np.empty(0), labels.astype(np.float32), neighbours)
        model.vectors = model.project(x)
        return model

    def project(self, x: np.ndarray) -> np.ndarray:
        latent = (np.sqrt(x) * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by similarity."""
        similar = self.project(x) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-similar, count - 1, axis=1)[:, :count]
        votes = np.clip(np.take_along_axis(similar, nearest, axis=1), 0.05, 1) ** 16
        scores = (votes * self.labels[nearest]).sum(1) / votes.sum(1)
        return np.where(x.any(1), scores, self.labels.mean())


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_label: int = 1500, dimensions: int = 48,
                  neighbours: int = 15) -> QualityModel | None:
    """Fit on about ``per_label`` documents of each label; None if no document has a label."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = labelled_sample(known.where("label in (0, 1)"), "label", per_label)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = rows.join(F.broadcast(known), "id")  # ``per_label`` bounds its size

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("label"), pa.array([terms(t.as_py() or b"").tobytes() for t in
                                                                    batch.column("text")], pa.binary())],
                                  ["label", "terms"])

    learned = sorted(rows.select("label", "text").mapInArrow(described, "label int, terms binary").collect())
    if not learned:
        return None
    return QualityModel.fit(np.array([np.frombuffer(r["terms"], np.float32) for r in learned]),
                            np.array([r["label"] for r in learned]), dimensions, neighbours)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Texts without terms, null and empty ones among them, score the share of label 1
    in the labelled sample. Without a model all scores are 0.5. Repeated rows get equal scores.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                scores = np.full(len(part), 0.5) if model is None else model.score(
                    np.array([terms(t.as_py() or b"") for t in part.column("text")])).astype(np.float64)
                yield pa.record_batch([part.column("id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                      ["id", "score", "predicted"])

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int"
                           ).withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score below 0.5, all columns kept; rows are not shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part.column(text_col).cast(pa.binary())
                yield part if model is None else part.filter(
                    pa.array(model.score(np.array([terms(t.as_py() or b"") for t in texts])) >= 0.5))

    return docs.mapInArrow(good, docs.schema)
