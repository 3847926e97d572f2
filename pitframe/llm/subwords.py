"""SentencePiece BPE encoding with seeded merge-dropout, and decoding.

Text is merged piece by piece in the order of the model's scores, and each merge may be
skipped. Every merge that is tried, in every place of every document, has a random number
of its own, which follows from the seed and the document's id. So one seed always gives
the same segmentation, a word is split anew wherever it occurs, and all segmentations
decode to the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: No piece of the model may reach from one of these chunks into the next, so each is merged by itself:
#: letters, digits and signs with the spaces before them, and line ends.
CHUNK = re.compile(r" *(?:[^\W\d_²]+|(?:[^\w\s]|[\d_²\r])+)| +|\s")


#: Longer chunks are merged with a heap and not remembered.
SHORT = 64


class Segmenter(dict):
    """Encodes and decodes texts.

    It remembers what it has merged: a chunk of text, followed by the numbers of the merges skipped in it if there are
    any, gives the bytes of its piece ids (32 bits each) and how many merges were tried.
    """

    def __init__(self, model: bytes, dropout: float, seed: int, remembered: int = 800_000):
        super().__init__()
        model = SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        self.ids = {model.id_to_piece(i): i for i in range(size)
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        for piece in self.ids:
            if len(CHUNK.findall(piece.replace(SPACE, " "))) > 1:
                raise ValueError(f"the model joins what is merged apart here: {piece}")
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [model.id_to_piece(i).replace(SPACE, " ").encode() if model.id_to_piece(i) in self.ids else b""
                        for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.dropout, self.seed, self.remembered = dropout, seed, remembered

    def gaps(self, document: int) -> Iterator[float]:
        """How many merges of a document are made before the next one is skipped, again and again."""
        if not self.dropout:
            yield from repeat(inf)
        numbers = np.random.default_rng([self.seed & (1 << 64) - 1, document & (1 << 64) - 1])
        while True:
            yield from (numbers.geometric(self.dropout, 256) - 1).tolist()

    def merge(self, chunk: str, gap: float, gaps: Iterator[float]) -> tuple[bytes, float]:
        """Piece ids of a chunk whose merges are skipped after ``gap`` others, and what is left of the last gap."""
        skips, found = [gap], self.get(chunk)
        while found and skips[-1] < found[1]:
            skips.append(skips[-1] + 1 + next(gaps))
            found = self.get((chunk, *skips[:-1]))
        if not found:
            symbols, tried = (merge_short if len(chunk) <= SHORT else merge_long)(chunk, self.ranks, skips, gaps)
            found = self.pieces(chunk, symbols), tried
            if len(chunk) <= SHORT:
                if len(self) >= self.remembered:
                    self.clear()
                self[(chunk, *skips[:-1]) if len(skips) > 1 else chunk] = found
        return found[0], skips[-1] - found[1]

    def pieces(self, chunk: str, symbols: list[str]) -> bytes:
        pieces = [*map(self.ids.get, symbols)]
        if None in pieces:
            known, pieces, start = pieces, [], 0
            for symbol, piece in zip(symbols, known):
                end = start + len(symbol)
                pieces += [self.bytes[b] for b in chunk[start:end].encode()] if piece is None else [piece]
                start = end
        return array("i", pieces).tobytes()

    def encode(self, text: str, document: int = 0) -> bytes:
        """Piece ids of the text of a document; like the model, a space is put before it."""
        if not text:
            return b""
        gaps, out = self.gaps(document), []
        gap = next(gaps)
        for chunk in CHUNK.findall(" " + text):
            found = self.get(chunk)
            if found and found[1] <= gap:
                ids, gap = found[0], gap - found[1]
            else:
                ids, gap = self.merge(chunk, gap, gaps)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids))[1:].decode("utf-8", "replace")


def symbols_of(chunk: str) -> list[str]:
    """Characters as the model has them. A literal U+2581 is spelled in bytes, so that it does not decode to a space."""
    return list(chunk.replace(SPACE, "\0").replace(" ", SPACE))


def merge_short(chunk: str, ranks: dict[str, float], skips: list[float], gaps: Iterator[float]) -> tuple[list[str], int]:
    """Merge the best neighbours until none are left; gives the symbols and the number of merges tried.

    ``skips`` has the numbers of the merges to skip; when the last one is reached, the next gap adds another.
    """
    symbols, tried, skipped = symbols_of(chunk), 0, 0
    waiting = [ranks.get(pair, inf) for pair in map(add, symbols, symbols[1:])]
    while waiting and (best := min(waiting)) < inf:
        at = waiting.index(best)
        tried += 1
        if tried > skips[skipped]:
            waiting[at] = inf
            skipped += 1
            if skipped == len(skips):
                skips.append(tried + next(gaps))
            continue
        symbols[at] += symbols.pop(at + 1)
        del waiting[at]
        if at < len(waiting):
            waiting[at] = ranks.get(symbols[at] + symbols[at + 1], inf)
        if at:
            waiting[at - 1] = ranks.get(symbols[at - 1] + symbols[at], inf)
    return symbols, tried


def merge_long(chunk: str, ranks: dict[str, float], skips: list[float], gaps: Iterator[float]) -> tuple[list[str], int]:
    """The same as ``merge_short``, with the waiting merges in a heap: slower for a word, but not quadratic."""
    symbols, tried, skipped = symbols_of(chunk), 0, 0
    size = len(symbols)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda = [(ranks[pair], at, at + 1, at + 2) for at, pair in enumerate(map(add, symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(agenda)
    while agenda:
        _, start, middle, end = heapq.heappop(agenda)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two has been merged since
        tried += 1
        if tried > skips[skipped]:
            skipped += 1
            if skipped == len(skips):
                skips.append(tried + next(gaps))
            continue
        symbols[start] += symbols[middle]
        ends[start], ends[middle] = end, -1
        if end < size:
            before[end] = start
        for left, right in ((before[start], start), (start, end)):
            if left >= 0 and right < size:
                pair = symbols[left] + symbols[right]
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], left, right, ends[right]))
    return [symbol for symbol, end in zip(symbols, ends) if end > 0], tried


@lru_cache(maxsize=1)
def segmenter(path: str, dropout: float, seed: int) -> Segmenter:
    """Kept by a Python worker from task to task."""
    with open(SparkFiles.get(os.path.basename(path)), "rb") as file:
        return Segmenter(file.read(), dropout, seed)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", dropout: float = 0.1,
           seed: int = 42) -> DataFrame:
    """Per row of ``docs``: id, piece_ids, n_pieces and lossless (the ids decode to the text).

    ``dropout`` is the share of merges that are skipped; 0 gives the model's own
    segmentation. Which ones depends on the seed, the id and the place in the text, so
    rows that repeat an id and its text get equal pieces. Null and empty texts have no
    pieces. Spark sends the model file to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(id_col).alias("document"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = segmenter(model_path, dropout, seed)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, lossless = [], []
                for text, document in zip(part.column("text"), part.column("document").to_pylist()):
                    text = text.as_py() or ""
                    ids.append(np.frombuffer(model.encode(text, document), np.int32))
                    lossless.append(model.decode(ids[-1].tolist()) == text)
                lengths = np.array([len(x) for x in ids], np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                                                 pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column("id"), lists, pa.array(lengths), pa.array(lossless)],
                                      ["id", "piece_ids", "n_pieces", "lossless"])

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, piece_ids array<int>, "
                                    "n_pieces int, lossless boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """Per row: id and the text that its piece ids stand for; null for a null list."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = segmenter(model_path, 0.0, 0)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(decoded, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed(
        "id", id_col)
