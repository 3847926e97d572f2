"""Links between the tokens of two tokenizers.

Both tokenizers cut the same bytes. Wherever a token of one and a token of the other end
at the same byte, the text is cut; the tokens between two cuts form a group, and each
token of one is linked to each of the other in it. Neither tokenizer joins a word to the
white space after it, so groups never reach over a word's end and each distinct word is
aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitframe.llm.tables import stored, text_or_empty
from pitframe.llm.words import WordMemory, in_blocks

SPACE = "▁"


def byte_of_sign() -> dict[str, int]:
    """The bytes that the signs of a byte-level vocabulary stand for.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def shared_groups(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, slice, slice]]:
    """Each byte offset where a token of both ends, with the tokens of either since the last one."""
    a_at, b_at = ({end: at for at, end in enumerate(ends, 1)} for ends in (a_ends, b_ends))
    a_from = b_from = 0
    for end in sorted(a_at.keys() & b_at.keys()):
        yield end, slice(a_from, a_at[end]), slice(b_from, b_at[end])
        a_from, b_from = a_at[end], b_at[end]


class Aligner:
    """Aligns words as a byte-level BPE tokenizer (A) and a SentencePiece model (B) cut them."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        signs, size = byte_of_sign(), self.b.get_piece_size()
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda entry: entry[1])
        self.a_bytes = {i: bytes(map(signs.__getitem__, token)) for token, i in vocabulary}
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for piece in self.b_bytes:
            if b" " in piece.lstrip(b" "):
                raise ValueError(f"{b_path} joins words to the white space after them: {piece}")

    def b_ids(self, text: str) -> list[int]:
        """Ids of ``text`` without the space that the model puts before it: that one is cut off with a sign of its own."""
        ids = self.b.encode("|" + text, num_threads=1)
        covered = 0
        for at, i in enumerate(ids, 1):
            covered += len(self.b_bytes[i])
            if covered == 2:
                return ids[at:]
        return ids

    def align(self, words: list[str]) -> list[tuple[str, bytes, int, int, int] | None]:
        """For words that follow each other: groups, linked id pairs, and the numbers of A ids, B ids and groups.

        None for a word that the ids do not give back.
        """
        text = "".join(words)
        data, a_ids, b_ids = text.encode(), self.a.encode(text, add_special_tokens=False).ids, self.b_ids(text)
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return [None] if len(words) == 1 else [found for word in words for found in self.align([word])]
        found, groups, links, a_from, b_from = [], [], [], 0, 0
        word_ends = accumulate(len(word.encode()) for word in words)
        word_end = next(word_ends)
        for end, a_slice, b_slice in shared_groups([*accumulate(map(len, a_parts))], [*accumulate(map(len, b_parts))]):
            a_group, b_group = a_ids[a_slice], b_ids[b_slice]
            groups.append(",".join(map(str, a_group)) + "|" + ",".join(map(str, b_group)))
            links += [a << 32 | b for a in a_group for b in b_group]
            if end == word_end:
                found.append((";".join(groups), np.array(links, np.int64).tobytes(), a_slice.stop - a_from,
                              b_slice.stop - b_from, len(groups)))
                groups, links, a_from, b_from = [], [], a_slice.stop, b_slice.stop
                word_end = next(word_ends, None)
        return found

    def align_words(self, words: Iterable[str]) -> dict[str, tuple[str, bytes, int, int, int] | None]:
        return {word: found for block in in_blocks(words, 200) for word, found in zip(block, self.align(block))}


@lru_cache(maxsize=1)
def remembered(a_path: str, b_path: str) -> WordMemory:
    """Kept by a Python worker from task to task."""
    aligner = Aligner(*(SparkFiles.get(os.path.basename(path)) for path in (a_path, b_path)))
    return WordMemory(aligner.align_words, 600_000)


def link_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: row, id, n_a, n_b, n_groups, n_links, groups_sha256 and links.

    ``row`` is a number of its own. ``links`` has each linked pair of ids once (``pair``: the id of A times 2 ** 32 plus
    the id of B) with the number of its occurrences. groups_sha256 is the digest of all groups, written
    ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not given back by the ids have zeros, no links and an empty digest.
    """
    for path in (a_path, b_path):
        docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       text_or_empty(text_col).alias("text"))
    schema = (f"row long, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, links array<struct<pair:long,times:long>>")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered(a_path, b_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, figures, pairs, times = batch.slice(at, 500), [], [], []
                for words in memory.of([text and " " + text for text in part.column("text").to_pylist()]):
                    if not words or None in words:
                        figures.append((0, 0, 0, 0, ""))
                        pairs.append(np.zeros(0, np.int64))
                        times.append(pairs[-1])
                        continue
                    groups, links, n_a, n_b, n_groups = zip(*words)
                    links = np.frombuffer(b"".join(links), np.int64)
                    distinct, counts = np.unique(links, return_counts=True)
                    pairs.append(distinct)
                    times.append(counts)
                    figures.append((sum(n_a), sum(n_b), sum(n_groups), len(links),
                                    sha256(";".join(groups).encode()).hexdigest()))
                each = pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(times)], ["pair", "times"])
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                yield pa.record_batch([part.column("row"), part.column("id"), *map(pa.array, zip(*figures)),
                                       pa.ListArray.from_arrays(pa.array(ends), each)],
                                      ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return rows.mapInArrow(linked, schema)


def count_links(linked: DataFrame) -> DataFrame:
    """Per linked pair of ids: in how many documents it occurs, and whether no other pair of its A id is in more."""
    counts = linked.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                     common_pairs: int = 200_000) -> DataFrame:
    """Per row of ``docs``: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    n_best counts the links whose pair is in as many documents as any pair of its A id;
    count_sum adds up the documents of the pair of each link. See ``link_tokens`` for the rest and for null, empty and
    odd texts. Repeated rows count as documents of their own. An empty table gives no rows.

    Pairs with at least a ``common_pairs``-th of all pairs' documents are sent to every task: there can be no more than
    ``common_pairs`` of them. Only links of rarer pairs are shuffled, so no pair is in many of the shuffled rows.
    """
    linked = stored(link_tokens(docs, a_path, b_path, id_col, text_col), "linked-tokens")
    counts = stored(count_links(linked), "token-links")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") * common_pairs >= total
    links = linked.select("row", F.inline("links"))
    common = F.broadcast(counts.where(is_common))
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.where(~is_common), "pair")
    known = links.join(common, "pair").unionByName(rare)
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return linked.drop("links").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
