"""Passages that repeat anywhere in the corpus, found by level-wise doubling.

A window of words can repeat only if both of its halves repeat. So half windows are
counted first, and only windows over repeated halves are extended to the full length
and counted again. Of the halves inside a window, one is enough: the one with the
smallest hash, which equal windows have at the same place. Neighbouring windows mostly
share it, so a document sends about one half window for every nine words.

The windows that share their smallest half form a stretch of text. Stretches are
merged by content before their windows are compared, so a passage that a third of all
documents hold is compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import stored


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def extend(hashes: np.ndarray, length: int, longer: int) -> np.ndarray:
    """Hashes of all windows of ``longer`` words from those of ``length`` words; ``longer`` is at most twice that."""
    count = max(0, len(hashes) - (longer - length))
    left, right = hashes[:count], hashes[longer - length:][:count]
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One hash for every window of ``length`` words, built by doubling from single words."""
    hashes, size = word_hashes(words), 1
    while size < length:
        longer = min(2 * size, length)
        hashes, size = extend(hashes, size, longer), longer
    return hashes


def sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``span`` values."""
    size = 1
    while size < span:
        step = min(size, span - size)
        values, size = pick(values[:max(0, len(values) - step)], values[step:]), size + step
    return values


def smallest_halves(halves: np.ndarray, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest half of every window, and for every half whether it is the smallest of any window."""
    span = window - half + 1
    lows = sliding(halves, span, np.minimum)
    return lows, halves == sliding(np.pad(lows, span - 1), span, np.maximum)


def stretches(lows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run of windows with the same smallest half."""
    first = np.flatnonzero(np.concatenate([[True], lows[1:] != lows[:-1]]))
    return first, np.diff(np.append(first, len(lows)))


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 35) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_removed, kept_text and kept_sha256.

    Words are separated by ASCII white space and compared unchanged. A word is removed
    if a window of ``window`` words that covers it also starts anywhere else in the
    corpus, the same document included; windows are compared by 64-bit hashes. The rest
    is joined by single spaces. Null and empty texts have no words. Ids must be unique: rows that repeat an id are told
    apart by their text, and exact repeats of a row are removed like any copy.
    """
    if not 4 <= window <= 120:
        raise ValueError("window must be from 4 to 120 words")
    half = (window + 1) // 2
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows, key = rows.withColumns({"row": F.xxhash64("id", "text"), "salt": F.hash("text", "id")}), ["row", "salt"]

    def halves_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found, counts = [], [], []
            for at, text in enumerate(batch.column("text")):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    halves = window_hashes(words, half)
                    chosen, times = np.unique(halves[smallest_halves(halves, window, half)[1]], return_counts=True)
                    owners.append(np.full(len(chosen), at))
                    found.append(chosen.view(np.int64))
                    counts.append(times)
            if owners:
                of_row = pa.array(np.concatenate(owners))
                yield pa.record_batch([*(batch.column(c).take(of_row) for c in key), pa.array(np.concatenate(found)),
                                       pa.array(np.concatenate(counts))], [*key, "half", "times"])

    halves = stored(rows.select(*key, "text").mapInArrow(halves_of, "row long, salt int, half long, times long"),
                    "halves")
    repeated = halves.groupBy("half").agg(F.sum("times").alias("times")).where("times > 1").select("half")
    alive = halves.join(repeated, "half").groupBy(*key).agg(F.collect_set("half").alias("halves"))

    def stretches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for at, (text, kept) in enumerate(zip(batch.column("text"), batch.column("halves"))):
                halves = window_hashes(text.as_py().split(), half)
                lows, _ = smallest_halves(halves, window, half)
                whole = extend(halves, half, window)
                first, count = stretches(lows)
                live = np.isin(lows[first].view(np.int64), kept.values.to_numpy())
                for start, n in zip(first[live].tolist(), count[live].tolist()):
                    windows = whole[start:start + n].tobytes()
                    out.append((at, start, xxhash.xxh3_64_intdigest(windows) - (1 << 63), windows))
            owners, *columns = (pa.array(c, t) for c, t in zip(
                zip(*out) if out else [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.binary())))
            yield pa.record_batch([*(batch.column(c).take(owners) for c in key), *columns],
                                  [*key, "start", "stretch", "windows"])

    # All joins with ``rows`` read the same columns of it, so Spark shuffles the texts once.
    found = rows.join(alive, key).mapInArrow(
        stretches_of, "row long, salt int, start int, stretch long, windows binary")
    distinct = found.groupBy("stretch").agg(F.count("*").alias("times"), F.min("windows").alias("windows"))
    nths = F.sequence(F.lit(0), (F.length("windows") / 8 - 1).cast("int"))
    windows = distinct.withColumn("nth", F.explode(nths)).select(
        F.when(F.col("times") == 1, F.col("stretch")).alias("stretch"), "times", "nth",
        F.substring("windows", F.col("nth") * 8 + 1, F.lit(8)).alias("window"))
    # A window that occurs once has one row, so the smallest stretch and place are its own.
    single = (windows.groupBy("window").agg(F.sum("times").alias("times"), F.min("stretch").alias("stretch"),
                                            F.min("nth").alias("nth"))
              .where("times = 1").groupBy("stretch").agg(F.collect_list("nth").alias("single")))
    places = found.select(*key, "start", "stretch", (F.length("windows") / 8).cast("int").alias("count"))
    repeated = F.array_except(F.sequence(F.lit(0), F.col("count") - 1), F.coalesce("single", F.array().cast("array<int>")))
    removed = (places.join(single, "stretch", "left")
               .select(*key, F.transform(repeated, lambda nth: nth + F.col("start")).alias("starts"))
               .where(F.size("starts") > 0).groupBy(*key).agg(F.flatten(F.collect_list("starts")).alias("starts")))

    id_type = rows.schema["id"].dataType.simpleString()

    def kept_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or b"").split()
                n_words = len(words)
                if starts.is_valid:
                    edges = np.zeros(n_words + 1, np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + window, -1)
                    words = list(compress(words, (np.cumsum(edges) == 0).tolist()))
                kept = b" ".join(words)
                out.append((n_words, n_words - len(words), kept.decode("utf-8", "replace"),
                            hashlib.sha256(kept).hexdigest()))
            columns = zip(*out) if out else [[]] * 4
            yield pa.record_batch([batch.column("id"), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return (rows.join(removed, key, "left")
            .mapInArrow(kept_of, f"id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .withColumnRenamed("id", id_col))
