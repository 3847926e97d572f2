"""Token ids in packed binary files.

Every id takes the fewest bits that hold the vocabulary. A file has its ids in blocks of
equal length, then the documents with their number of ids, then the byte offset of each
block, so a reader unpacks any range of ids with numpy without reading what is before it.

    block 0, block 1, ...     ids, lowest bit first, each block starting at a whole byte
    documents                 an Arrow stream with the columns id and n_tokens
    offsets                   unsigned 64-bit: start of each block, and the end of the last
    trailer                   unsigned 64-bit: ids, bits an id, ids a block, start of documents, start of offsets; MAGIC
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitframe.llm.tables import stored, text_or_empty
from pitframe.llm.words import WORD, in_blocks
from pitframe.session import scratch_path

MAGIC = b"PACKIDS1"
TRAILER = np.dtype("<u8")
BLOCK = 1 << 16
#: Ids of so many bits are plain numbers.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids as a string of ``bits`` bits each."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits in WHOLE:
        return np.frombuffer(data, WHOLE[bits], count).astype("<u4")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; only unfinished blocks and the list of documents are held in memory."""

    def __init__(self, path: str, vocabulary: int):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.out = system.open_output_stream(name)
        self.bits = max(1, (vocabulary - 1).bit_length())
        self.waiting, self.offsets, self.documents, self.total = np.zeros(0, np.uint32), [0], [], 0

    def add(self, document_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Documents with their number of ids, and the ids of all of them in one array."""
        self.documents.append(pa.record_batch([document_ids, pa.array(lengths, pa.int64())], ["id", "n_tokens"]))
        self.total += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        whole = len(self.waiting) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self.write_block(self.waiting[at:at + BLOCK])
        self.waiting = self.waiting[whole:]

    def write_block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.waiting):
            self.write_block(self.waiting)
        with pa.ipc.new_stream(documents := pa.BufferOutputStream(), self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        listed, start = documents.getvalue(), self.offsets[-1]
        self.out.write(listed)
        self.out.write(np.array(self.offsets, TRAILER).tobytes())
        self.out.write(np.array([self.total, self.bits, BLOCK, start, start + len(listed)], TRAILER).tobytes() + MAGIC)
        self.out.close()


class TokenFile:
    """Reads a file: ``documents`` (id, n_tokens) in order, and any range of ids."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - 5 * TRAILER.itemsize - len(MAGIC)
        trailer = self.file.read_at(5 * TRAILER.itemsize + len(MAGIC), end)
        if not trailer.endswith(MAGIC):
            raise ValueError(f"{path} is no file of packed ids")
        self.total, self.bits, self.block, start, offsets = np.frombuffer(trailer, TRAILER, 5).tolist()
        self.offsets = np.frombuffer(self.file.read_at(end - offsets, offsets), TRAILER).tolist()
        self.documents = pa.ipc.open_stream(self.file.read_at(offsets - start, start)).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, -(-stop // self.block)
        blocks = [unpack(self.file.read_at(self.offsets[b + 1] - self.offsets[b], self.offsets[b]), self.bits,
                         min(self.block, self.total - b * self.block)) for b in range(first, last)]
        return np.concatenate(blocks)[start - first * self.block:stop - first * self.block]


class WordIds(dict):
    """Encodes texts word by word, and asks the tokenizer only once for each word it remembers.

    Words are numbered as they come, and the ids of all of them lie in one array, so numpy puts texts together from
    them. Number 0 is the end of a text. When it holds more than ``limit`` words, it forgets all.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, limit: int = 2_000_000):
        super().__init__()
        self.tokenizer, self.end_id, self.limit = tokenizer, end_id, limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[None] = 0
        self.ids, self.starts, self.lengths = array("I", [self.end_id]), array("q", [0]), array("q", [1])

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def learn(self, words: list[str], first: int) -> None:
        """Take in the ids of new words, which are numbered from ``first`` on in any order."""
        starts, lengths = np.zeros((2, len(words)), np.int64)
        for block in in_blocks(words, 200):
            encoded = self.tokenizer.encode("".join(block), add_special_tokens=False)
            cuts = np.searchsorted(np.array([start for start, _ in encoded.offsets], np.int64), np.cumsum([*map(len, block)]))
            before, numbers = np.append(0, cuts[:-1]), np.array([*map(self.__getitem__, block)]) - first
            starts[numbers], lengths[numbers] = len(self.ids) + before, cuts - before
            self.ids.extend(encoded.ids)
        self.starts.frombytes(starts.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has with its end id, and the ids of all texts in one array."""
        if len(self) > self.limit:
            self.forget()
        known, cut = len(self), [[*WORD.findall(text), None] for text in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64)
        self.learn([*islice(reversed(self), len(self) - known)], known)
        lengths = np.frombuffer(self.lengths, np.int64)[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(np.frombuffer(self.starts, np.int64)[numbers] - ends + lengths, lengths) + np.arange(ends[-1])
        return np.diff(ends[np.cumsum([*map(len, cut)]) - 1], prepend=0), np.frombuffer(self.ids, np.uint32)[places]


@lru_cache(maxsize=1)
def remembered(tokenizer_path: str, end_id: int) -> WordIds:
    """Kept by a Python worker from task to task."""
    return WordIds(Tokenizer.from_file(SparkFiles.get(os.path.basename(tokenizer_path))), end_id)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of their ids; gives the files in order.

    Per file: position, path, n_docs, n_tokens. Spark divides the documents into ranges
    of ids, one file each. ``end_id`` follows every document; null and empty texts have
    no other id. Rows that repeat an id are ordered by their text, and null ids come
    first. An empty table gives no file. The tokenizer must not join a word to white space
    after it.

    ``folder`` (by default a new one in the shared scratch folder) is any place that
    pyarrow can write to. A task that is run again writes a new file; only files listed in
    the result belong to it.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    order = ["id", F.xxhash64("text"), "text"]
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(tokenizer_path, end_id)
        position, writer, n_docs = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/ids-{position:06d}-{uuid.uuid4().hex[:8]}.bin"
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                writer = writer or TokenFileWriter(path, max(words.tokenizer.get_vocab_size(), end_id + 1))
                writer.add(part.column("id"), *words.encode(part.column("text").to_pylist()))
                n_docs += len(part)
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([position]), pa.array([path]), pa.array([n_docs]), pa.array([writer.total])],
                                  ["position", "path", "n_docs", "n_tokens"])

    files = ordered.mapInArrow(written, "position long, path string, n_docs long, n_tokens long")
    return stored(files, "token-files").orderBy("position")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document of the files of ``write_token_files``: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ids_crc32 is the unsigned crc32
    of its ids as little-endian unsigned 32-bit integers. The driver sums up the lengths of
    files: one short row each.
    """
    spark, listed, start = files.sparkSession, [], 0
    for row in files.orderBy("position").collect():
        listed.append((row.path, start))
        start += row.n_tokens
    starts = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(column.to_pylist() for column in batch.columns)):
                file, done = TokenFile(path), 0
                for part in file.documents.to_batches(max_chunksize=500):
                    lengths = part.column("n_tokens").to_numpy()
                    ends = np.cumsum(lengths)
                    starts, ids = ends - lengths, file.read(done, done + int(ends[-1]))
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.record_batch([part.column("id"), pa.array(before + done + starts), part.column("n_tokens"),
                                           pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
                    done += int(ends[-1])

    return starts.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
