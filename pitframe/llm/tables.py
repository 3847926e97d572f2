"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitframe.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The plan after it starts from files that every executor can read, so lost
    executors cost no recomputation of what came before, and readers take only the
    columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def held_out(id_col: str) -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def hash_fraction(*cols: str) -> Column:
    """A number from 0 to 1 that depends on the columns' values alone."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30)


def rows_of(docs: DataFrame, chosen: DataFrame, keys: list[Column], version: Column) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``keys`` are a row of ``chosen``.

    Of rows with equal keys and ``version`` one stays. Null keys count as equal.
    """
    names = [f"__key{i}" for i in range(len(keys))]
    keyed = docs.select("*", *(key.alias(name) for key, name in zip(keys, names)), version.alias("__version"))
    wanted = chosen.toDF(*(f"__wanted{i}" for i in range(len(keys))))
    same = reduce(Column.__and__, [keyed[name].eqNullSafe(wanted[f"__wanted{i}"]) for i, name in enumerate(names)])
    return keyed.join(wanted, same, "left_semi").dropDuplicates([*names, "__version"]).select(*(docs.columns))
