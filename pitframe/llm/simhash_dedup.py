"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

Fingerprints link when they differ in few bits. If two of them differ in at most 3
bits, then one of their halves differs in at most 1 bit. So there is one tree for
each half: a node splits the fingerprints by their distance to a vantage point, and
the leaves are the shards of the search. A fingerprint beyond a node's threshold, but
within the allowed bits of it, visits the near side too; by the triangle inequality
no other fingerprint there can be close enough, and that branch is pruned. Each shard
is then compared exactly on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.llm.graph import connected_components
from pitframe.llm.tables import rows_of, stored, text_or_empty

HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64 majority bits of the text's shingle hashes; A-Z count as a-z, a text without words gives 0."""
    words = text.lower().split()
    length = min(shingle_words, len(words))
    if length < 1:
        return 0
    count, ones = len(words) - length + 1, 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(length))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    for done in range(0, count, 1 << 16):
        block = np.fromiter(hashes, np.uint64, min(count - done, 1 << 16))
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(ones > count // 2, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Per row: id and its fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def plant_tree(sample: np.ndarray, half: np.uint64, leaf_points: int, first_leaf: int) -> tuple[np.ndarray, int]:
    """A vantage-point tree over the ``half`` bits: rows of (vantage, threshold, near, far), and the next free leaf.

    ``near`` and ``far`` are row numbers, or -1 - leaf. A node stays a leaf when it has
    at most ``leaf_points`` of the sample or when all of these are equally far away.
    """
    nodes: list[list] = []
    free = first_leaf

    def grow(points: np.ndarray) -> int:
        nonlocal free
        if len(points) > leaf_points:
            far = np.bitwise_count(points ^ points[0])
            threshold = int(np.median(far))
            near = far <= threshold
            if near.all():
                threshold, near = threshold - 1, far < threshold
            if near.any():
                nodes.append([points[0], threshold, 0, 0])
                me = len(nodes) - 1
                nodes[me][2:] = grow(points[near]), grow(points[~near])
                return me
        free += 1
        return -free

    root = grow(sample & half)
    nodes = nodes or [[np.uint64(0), 64, root, root]]
    return np.array([tuple(n) for n in nodes], "u8,i8,i8,i8"), free


def visit(tree: np.ndarray, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the points that belong to it or lie within ``reach`` of its border)."""
    open_nodes = [(0, np.arange(len(points)))]
    while open_nodes:
        node, at = open_nodes.pop()
        if node < 0:
            yield -1 - node, at
        elif len(at):
            vantage, threshold, near, far = tree[node]
            distance = np.bitwise_count(points[at] ^ vantage).astype(np.int64)
            open_nodes.append((int(near), at[distance <= threshold + reach]))
            open_nodes.append((int(far), at[distance > threshold]))


def paired_points(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of the points that differ from another one in at most ``bits`` bits.

    If a fingerprint is cut into ``bits`` + 1 parts, such a pair has at least one part in
    common. Sorted by it, the two stand fewer places apart than its commonest value has points.
    """
    paired = np.zeros(len(points), bool)
    cuts = [64 * i // (bits + 1) for i in range(bits + 2)]
    for low, high in pairwise(cuts):
        part = points & np.uint64((1 << high) - (1 << low))
        order = np.argsort(part)
        ranked, met = points[order], paired[order]
        for step in range(1, np.unique(part, return_counts=True)[1].max(initial=0)):
            close = np.bitwise_count(ranked[step:] ^ ranked[:-step]) <= bits
            if close.any():
                met[step:] |= close
                met[:-step] |= close
                if met.all():
                    break
        paired[order] = met
    return np.flatnonzero(paired)


def linked_groups(points: np.ndarray, bits: int, block: int = 256) -> np.ndarray:
    """Per point the position of its group's first member, for groups linked by at most ``bits`` differing bits."""
    group = np.arange(len(points))
    close = lambda some, others: np.bitwise_count(some[:, None] ^ others) <= bits
    rest = paired_points(points, bits)
    while len(rest):
        first, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            met = np.zeros(len(rest), bool)
            for i in range(0, len(edge), block):
                met |= close(points[edge[i:i + block]], points[rest]).any(0)
            edge, rest = rest[met], rest[~met]
            group[edge] = first
    return group


def similar_links(prints: DataFrame, bits: int = 3, shard_rows: int = 4096, sample_rows: int = 65536) -> DataFrame:
    """Links (a, b) that join all groups of close fingerprints; ``prints`` has distinct print and its node.

    The trees are fitted on about ``sample_rows`` fingerprints; all are searched. A
    shard with more than ``shard_rows`` fingerprints is dealt into blocks, and each pair
    of blocks is compared in a task of its own, so no task holds more than two blocks.
    """
    count = prints.count()
    drawn = prints.sample(min(1.0, sample_rows / max(count, 1)), seed=7).select("print").toPandas()["print"]
    sample = np.sort(drawn.to_numpy(np.int64)).view(np.uint64)
    sample = sample[np.random.default_rng(7).permutation(len(sample))]
    leaf_points = max(16, int(shard_rows / 2 * len(sample) / max(count, 1)))
    trees, leaves = [], 0
    for half in HALVES:
        tree, leaves = plant_tree(sample, half, leaf_points, leaves)
        trees.append(tree)

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("print").to_numpy().view(np.uint64)
            for half, tree in zip(HALVES, trees):
                for leaf, at in visit(tree, points & half, bits // len(HALVES)):
                    if len(at):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), leaf)), *batch.take(pa.array(at))],
                                                         ["shard", "print", "node"])

    node_type = prints.schema["node"].dataType.simpleString()
    shards = stored(prints.select("print", "node").mapInArrow(sharded, f"shard long, print long, node {node_type}"),
                    "shards")
    blocks = shards.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = (shards.join(blocks, "shard").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print", "node"))

    def compared(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node", ignore_index=True)
        first = linked_groups(cell["print"].to_numpy(np.int64).view(np.uint64), bits)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": cell["node"][linked].to_numpy(), "b": cell["node"].to_numpy()[first[linked]]})

    return cells.groupBy("shard", "i", "j").applyInPandas(compared, f"a {node_type}, b {node_type}")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         bits: int = 3) -> DataFrame:
    """Per row of ``docs``: id, fingerprint (16 hexadecimal digits) and component_id.

    Documents link when their fingerprints differ in at most ``bits`` bits; component_id
    is the smallest id that a document reaches over links, itself included. Texts that
    are null, empty or white space share the fingerprint 0 and link like any other.
    Repeated rows get equal answers. An empty table gives an empty result.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be from 0 to 3")
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("node")), "nodes")
    components = connected_components(similar_links(nodes, bits)).withColumnRenamed("node", "member")
    named = (nodes.join(components, nodes["node"] == components["member"], "left")
             .select("print", F.coalesce("component", "node").alias("component")))
    return prints.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         bits: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns kept.

    Of rows that repeat both this id and its text one stays; different texts under the same id all stay.
    """
    found = find_near_duplicates(docs, id_col, text_col, shingle_words, bits)
    chosen = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col)
    return rows_of(docs, chosen, [F.col(id_col)], F.xxhash64(text_or_empty(text_col)))
