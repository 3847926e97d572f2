"""Documents that quote benchmark items.

Only a window of a document that shares a shingle of words with an item can resemble
it. Each shared shingle therefore places one window of the item's size, where the item
would stand. These windows and the items get SimHash fingerprints over their words.
A multi-index finds all windows within the allowed bits of their item: the 64 bits are
cut into one more block than bits may differ, so at least one block is equal. What it
finds counts as a quote only if the weighted shingle sets are similar enough.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitframe.llm.tables import stored, text_or_empty

BETWEEN_WORDS = "[^\\p{L}\\p{N}]+"


def words_of(text_col: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text_or_empty(text_col)), BETWEEN_WORDS), "")


def shingle_hashes(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order; fewer words are one run."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
                       lambda at: F.xxhash64(F.slice(F.col(words), at, F.lit(length))))


def simhash(words: str) -> Column:
    """The 64 majority bits of the words' hashes."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, bit))
    bits = F.transform(F.sequence(F.lit(63), F.lit(0)), lambda bit: F.when(2 * ones(bit) > F.size(words), "1").otherwise("0"))
    return F.conv(F.array_join(bits, ""), 2, -10).cast("long")


def index_blocks(fingerprint: str, count: int) -> Column:
    """The fingerprint's bits in ``count`` blocks, each with its number."""
    edges = [64 * i // count for i in range(count + 1)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, low)
                              .bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))))


def shared_weight(a: str, b: str) -> Column:
    """How many shingles two lists have in common, repeats included."""
    times = lambda of, s: F.size(F.filter(of, lambda x: x == s))
    return F.aggregate(F.array_distinct(a), F.lit(0), lambda sum_, s: sum_ + F.least(times(a, s), times(b, s)))


def row_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart, never null: rows without an id differ by their texts."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text"))


def quoted_windows(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                   similarity: float = 0.8, bits: int = 24, shortest_item: int = 3,
                   broadcast_rows: int = 500_000) -> DataFrame:
    """Every window of a document that quotes an item: doc (its ``row_key``), item, first_word, n_words and similarity.

    Parameters are those of ``find_benchmark_quotes``.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), words_of(item_text_col).alias("words"))
                   .where(F.size("words") >= shortest_item).distinct()
                   .withColumn("item_row", F.xxhash64("item", "words"))
                   .withColumn("shingles", shingle_hashes("words", shingle_words))
                   .withColumn("print", simhash("words")), "items")
    probes = stored(items.select("item_row", F.size("words").alias("n_words"), F.posexplode("shingles")
                                 .alias("offset", "shingle")), "probes")
    # Items of fewer words than a shingle are looked up as runs of their own length.
    run_lengths = [row[0] for row in probes.select(F.least("n_words", F.lit(shingle_words))).distinct().collect()]
    if probes.count() <= broadcast_rows:
        probes = F.broadcast(probes)

    texts = docs.select(row_key(id_col, text_col).alias("doc"), words_of(text_col).alias("words"))
    seeds = [texts.where(F.size("words") >= length)
             .select("doc", F.posexplode(shingle_hashes("words", length)).alias("at", "shingle")).join(probes, "shingle")
             for length in run_lengths or [shingle_words]]
    places = stored(reduce(DataFrame.unionByName, seeds)
                    .select("doc", "item_row", "n_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0))
                            .alias("first_word")).distinct(), "places")

    # The text itself meets its windows: split into words it would take several times the space.
    windows = stored(docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).join(places, "doc")
                     .select("doc", "item_row", "first_word", "n_words",
                             F.slice(words_of("text"), F.col("first_word") + 1, F.col("n_words")).alias("window"))
                     .where(F.size("window") >= F.least("n_words", F.lit(shingle_words))).drop("n_words")
                     .withColumn("window_print", simhash("window")), "windows")
    blocks = lambda fingerprint: F.inline(index_blocks(fingerprint, bits + 1))
    near = (windows.select("doc", "item_row", "first_word", "window_print", blocks("window_print"))
            .join(items.select("item_row", "print", blocks("print")), ["item_row", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("window_print"))) <= bits)
            .select("doc", "item_row", "first_word").distinct())
    return (near.join(windows, ["doc", "item_row", "first_word"])
            .join(items.select("item", "item_row", "shingles"), "item_row")
            .withColumn("found", shingle_hashes("window", shingle_words))
            .withColumn("shared", shared_weight("found", "shingles"))
            .withColumn("similarity", F.col("shared") / (F.size("found") + F.size("shingles") - F.col("shared")))
            .where(F.col("similarity") >= similarity)
            .select("doc", "item", "first_word", F.size("window").alias("n_words"), "similarity"))


def find_benchmark_quotes(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                          **options) -> DataFrame:
    """One row per document and item that it quotes: id, item id, first_word, n_words and similarity.

    ``similarity`` is the shared part of both multisets of shingles of ``shingle_words`` words; the best window counts,
    the earliest one if there are ties. Case and punctuation do not matter. Items of fewer words than a shingle are
    quoted by the same words in a row; those under ``shortest_item`` words occur in any text and are left out. Null and
    empty texts quote nothing. Documents that share an id, or have none, share their rows. ``bits`` is how far the
    fingerprint of a window may lie from its item's: few windows that are just similar enough differ in more than 16 bits. The items'
    shingles go to every executor while there are at most ``broadcast_rows``; beyond that both sides are shuffled.
    """
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("order"), "n_words"))
    return (quoted_windows(docs, benchmark, id_col, item_col=item_col, **options)
            .groupBy(F.col("doc.id").alias("id"), "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.order")).alias("first_word"),
                    "best.n_words", "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that quote a benchmark item, all columns kept.

    Rows are judged by their own text, also where ids are missing or repeated.
    """
    quoting = quoted_windows(docs, benchmark, id_col, text_col).select(F.col("doc").alias("__quoting")).distinct()
    return docs.join(quoting, row_key(id_col, text_col) == quoting["__quoting"], "left_anti")
