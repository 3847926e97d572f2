"""Hashed character trigrams, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import hash_fraction


def trigram_counts(data: bytes, bits: int) -> np.ndarray:
    """How often each of 2 ** ``bits`` hashed byte trigrams occurs in the whole of ``data``."""
    counts = np.zeros(1 << bits, np.int64)
    for start in range(0, max(0, len(data) - 2), 1 << 20):
        a = np.frombuffer(data, np.uint8, min(len(data) - start, (1 << 20) + 2), start).astype(np.uint32)
        codes = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761) >> np.uint32(32 - bits)
        counts += np.bincount(codes, minlength=1 << bits)
    return counts


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer, chosen by a hash of ``id``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))))
    return rows.where(hash_fraction("id") < F.element_at(shares, F.col(label)))
