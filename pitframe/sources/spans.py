"""First and last stored day of every symbol, kept beside a bar store.

Watermarks, history depths and reconciliation need only these, not the bars. A refresh
reads the store's files that were written since the last one and merges them in. Each
version names the files that it covers, so a run that stopped after storing bars leaves no gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.sources.arrivals import FILE_SCHEMA, files_of
from pitframe.sources.stores import KeyedStore
from pitframe.sources.versions import VersionedTable

SPAN_SCHEMA = "symbol string, first_date date, last_date date, bars bigint"
_FILE = ["file", "modified", "length"]


def stored_spans(store: KeyedStore, path: str | None = None) -> DataFrame:
    """Per symbol with stored bars: symbol, first_date, last_date, bars.

    They are kept at ``path`` (by default next to the store), with one row per symbol and file. If a covered file is gone or has changed, all files are read anew.
    """
    spark, path = store.spark, path or f"{store.path.rstrip('/')}-spans"
    table = VersionedTable(spark, path, f"{SPAN_SCHEMA}, {FILE_SCHEMA}")
    known = table.read()
    covered, files = known.where(F.col("file").isNotNull()).select(*_FILE), files_of(spark, store.path)
    spans = known.where(F.col("file").isNull()).select("symbol", "first_date", "last_date", "bars")
    rebuilt = not covered.join(files, _FILE, "left_anti").isEmpty()
    new = (files if rebuilt else files.join(covered, _FILE, "left_anti")).collect()
    if not new:
        return spans
    day = store.names.get("date", "date")
    bars = spark.read.schema(f"symbol string, {day} date").parquet(*(row.file for row in new))
    added = bars.groupBy("symbol").agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.count("*").alias("bars"))
    merged = (added if rebuilt else added.unionByName(spans)).groupBy("symbol").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("bars").alias("bars"))
    covers = spark.createDataFrame(new, FILE_SCHEMA) if rebuilt else covered.unionByName(spark.createDataFrame(new, FILE_SCHEMA))
    stored = table.replace(merged.unionByName(covers, allowMissingColumns=True))
    return stored.where("file is null").select("symbol", "first_date", "last_date", "bars")
