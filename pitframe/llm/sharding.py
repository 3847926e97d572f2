"""Even shards by sampled splitters.

Rows are ordered by a hash of their text, then by id. A size-weighted sample of the
order's keys gives splitters at equal steps of bytes, which cut the table into many
ranges that fit a task. Ranges that hold more than their share are subdivided: a
range of one frequent text by id, any other by text. Inside a range, running sums
give every row its exact place in the table, and places map to shards. The order
keeps equal texts side by side, so they share a shard unless there are too many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitframe.llm.tables import hash_fraction, stored, text_or_empty

LAST = (1 << 63) - 1


def draw_splitters(rows: DataFrame, total: int, ranges: int, draws: int = 64) -> list[int]:
    """At most 2 * ``ranges`` ascending keys that cut ``rows`` (key, tie, size) into ranges of similar bytes.

    A row is drawn with a chance in proportion to its size, ``draws`` rows a range on
    average. A key that fills a whole step or more gets a range of its own.
    """
    step = total / (ranges * draws)
    drawn = (rows.where(hash_fraction("tie", "key") * step < F.col("size"))
             .select("key", F.greatest(F.col("size") / step, F.lit(1.0)).alias("weight"))
             .groupBy("key").agg(F.sum("weight").alias("weight")).orderBy("key").collect())
    splitters, filled = [], 0.0
    for key, weight in drawn:
        if weight >= draws or filled >= draws:
            splitters.append(key)
            filled = 0.0
        filled += weight
        if weight >= draws and key < LAST:
            splitters.append(key + 1)
            filled = 0.0
    return sorted(set(splitters))


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = math.ceil(math.log2(len(splitters) + 1))
    table = F.lit(splitters + [LAST] * (2**steps - 1 - len(splitters)))
    found = F.aggregate(F.lit([2**s for s in reversed(range(steps))]), F.lit(0),
                        lambda at, step: F.when(F.element_at(table, at + step) <= key, at + step).otherwise(at))
    return F.least(found, F.lit(len(splitters)))


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  range_rows: int = 1_000_000, slack: float = 0.01) -> DataFrame:
    """Per row of ``docs``: id, size, text_crc32, shard (0 to ``shards`` - 1) and slot (0, 1, ... in each shard).

    ``size`` is the text's UTF-8 bytes plus one, so null and empty texts count 1; shards
    hold near equal sums of it. Equal texts stay in one shard while they take at most
    ``slack`` of it; larger groups are divided. A task orders about ``range_rows`` rows
    or fewer. Repeated rows take neighbouring slots. An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
                  .withColumn("tie", F.xxhash64("id")), "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(4096, max(32, 4 * shards, 2 * count // range_rows))
    splitters = draw_splitters(rows, max(total, 1), ranges)

    part = range_of(F.col("key"), splitters)
    held = {r["part"]: r for r in rows.groupBy(part.alias("part"))
            .agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("one_text")).collect()}
    share = max(total, 1) / ranges
    pieces = [math.ceil(held[p]["size"] / (2 * share)) if p in held else 1 for p in range(len(splitters) + 1)]
    by_id = [p in held and held[p]["one_text"] for p in range(len(splitters) + 1)]
    piece = F.pmod(F.when(F.element_at(F.lit(by_id), F.col("part") + 1), F.col("tie")).otherwise(F.xxhash64("key")),
                   F.element_at(F.lit(pieces), F.col("part") + 1))
    rows = rows.withColumn("part", part).withColumn("piece", piece)

    cells = rows.groupBy("part", "piece").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("part", "piece", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first_byte"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"))

    cell = Window.partitionBy("part", "piece")
    order = cell.orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("part", "piece", "key")
    placed = (rows.withColumn("end", F.sum("size").over(order)).withColumn("nth", F.count("*").over(order))
              .withColumn("group_size", F.sum("size").over(group)).withColumn("group_end", F.max("end").over(group))
              .join(starts, ["part", "piece"]))
    whole = F.col("group_size") <= slack * total / shards
    middle = F.col("first_byte") + F.when(whole, F.col("group_end") - F.col("group_size") / 2).otherwise(
        F.col("end") - F.col("size") / 2)
    placed = stored(placed.select("id", "size", "text_crc32", (F.col("first_row") + F.col("nth") - 1).alias("place"),
                                  F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")
                                  .alias("shard")), "places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                                              (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=N`` for each shard."""
    placed = assign_shards(docs, shards, id_col, text_col).select(F.col(id_col).alias("__id"), "shard")
    (docs.drop("shard").join(placed, docs[id_col].eqNullSafe(placed["__id"])).drop("__id")
     .repartition("shard", F.pmod(F.xxhash64(id_col), F.lit(64))).write.partitionBy("shard").parquet(path))
