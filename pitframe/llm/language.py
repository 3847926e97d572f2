"""Language of a text in two steps: first its family, then the language within it.

Both steps compare classes in pairs, each pair with a linear support vector machine
over hashed character trigrams, so closely related languages are told apart by machines
that saw nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.profiles import labelled_sample, trigram_counts

#: ISO 639-1 codes by language family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "celtic": "br cy ga gd",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
BITS = 11


def has_letter(text: str) -> bool:
    """Fractions, powers and numbers in circles are no letters."""
    return any(map(str.isalpha, text))


def profile(text: str) -> np.ndarray:
    """The text's trigrams as a vector of length 1, with a constant after it."""
    counts = np.sqrt(trigram_counts(f" {text} ".lower().encode("utf-8", "replace"), BITS).astype(np.float32))
    return np.append(counts / max(np.linalg.norm(counts), 1e-9), np.float32(1.0))


def linear_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1, by dual coordinate ascent."""
    weights, duals, norms = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), (x * x).sum(1)
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            dual = min(max(duals[i] + (1 - y[i] * (x[i] @ weights)) / norms[i], 0.0), cost)
            weights += np.float32((dual - duals[i]) * y[i]) * x[i]
            duals[i] = dual
    return weights


@dataclass
class PairwiseMachines:
    """One machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes, weights = sorted(set(labels.tolist())), []
        for a, b in combinations(classes, 2):
            of_pair = (labels == a) | (labels == b)
            weights.append(linear_machine(x[of_pair], np.where(labels[of_pair] == a, 1.0, -1.0)))
        return cls(classes, np.array(weights) if weights else None)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most pairs, and how sure its closest pair is (0 to 1)."""
        if self.weights is None:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margins = np.full((len(x), len(self.classes), len(self.classes)), np.inf)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), (x @ self.weights.T).T):
            margins[:, a, b], margins[:, b, a] = margin, -margin
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -10, 10)))
        best = ((margins > 0).sum(2) + sure.min(2)).argmax(1)
        return best, sure[np.arange(len(x)), best].min(1)


@dataclass
class LanguageModel:
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        families = np.array([FAMILY_OF.get(code, code) for code in langs.tolist()])
        return cls(PairwiseMachines.fit(x, families),
                   {f: PairwiseMachines.fit(x[families == f], langs[families == f]) for f in set(families.tolist())})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, scores = self.families.predict(x)
        langs = np.empty(len(x), object)
        for i in np.unique(family):
            machines, of_family = self.languages[self.families.classes[i]], family == i
            best, sure = machines.predict(x[of_family])
            langs[of_family] = np.array(machines.classes, object)[best]
            scores[of_family] *= sure
        return langs, scores


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 700) -> LanguageModel | None:
    """Fit the machines on about ``per_language`` texts of each language; None without labelled texts."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = labelled_sample(rows.where("lang is not null and text is not null"), "lang", per_language)

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(lang, profile(text).tobytes()) for lang, text in
                    zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()) if has_letter(text)]
            yield pa.record_batch([pa.array([k[i] for k in kept], t) for i, t in enumerate((pa.string(), pa.binary()))],
                                  ["lang", "profile"])

    learned = sorted(rows.select("lang", "text").mapInArrow(profiled, "lang string, profile binary").collect())
    if not learned:
        return None
    return LanguageModel.fit(np.array([np.frombuffer(r["profile"], np.float32) for r in learned]),
                             np.array([r["lang"] for r in learned]))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, lang_pred and score (0 to 1).

    Texts that are null or hold no letter, and all texts if ``model`` is None, get the
    language ``und`` and score 0. Repeated rows get equal answers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [t.as_py() or "" for t in part.column("text")]
                langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                known = np.array([model is not None and has_letter(t) for t in texts], bool)
                if known.any():
                    langs[known], scores[known] = model.predict(
                        np.array([profile(t) for t, k in zip(texts, known) if k]))
                yield pa.record_batch([part.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                      ["id", "lang_pred", "score"])

    return rows.mapInArrow(predicted, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, "
                                      "score double").withColumnRenamed("id", id_col)
