"""Validity and rank of stored vintages, kept beside the macro store.

Both depend on all vintages of a period, so they are derived when a series changes and not
on every read. A refresh derives the series that the store's new files touch and writes
them as a new part; a small table says which part holds each series now.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.operators.vintages import with_revision_rank, with_validity
from pitframe.sources.arrivals import Arrivals
from pitframe.sources.stores import KeyedStore, read_or_empty

_SERIES_SCHEMA = "series_id string, refresh int, part string"
#: So many series are sent to every task at most; with more, they are joined by a shuffle.
BROADCAST_SERIES = 500_000


def _base(store: KeyedStore) -> str:
    return f"{store.path.rstrip('/')}-intervals"


def refresh_intervals(store: KeyedStore) -> None:
    """Derive the series that were added to since the last refresh.

    After a stop halfway they are derived again; a part that no series refers to is never read and may be deleted.
    """
    spark, base = store.spark, _base(store)
    changes = Arrivals(spark, store.path, f"{base}/files")
    if not changes.new:
        return
    touched = changes.read("series_id string").distinct()
    history = store.read().where(F.col("value").isNotNull()).join(touched, "series_id", "left_semi")
    part, order = uuid.uuid4().hex, ["series_id", "period_start_date", "report_date"]
    (with_revision_rank(with_validity(history)).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.parquet(f"{base}/rows/part={part}"))
    refresh = (read_or_empty(spark, f"{base}/series", _SERIES_SCHEMA).agg(F.max("refresh")).first()[0] or 0) + 1
    (touched.select("series_id", F.lit(refresh).alias("refresh"), F.lit(part).alias("part")).coalesce(1)
     .write.mode("append").parquet(f"{base}/series"))
    changes.mark_read()


def read_intervals(store: KeyedStore) -> DataFrame:
    """All present vintages with valid_to_date and revision_rank, as of the last refresh. The vintages are not shuffled."""
    spark, base = store.spark, _base(store)
    series = (read_or_empty(spark, f"{base}/series", _SERIES_SCHEMA).groupBy("series_id")
              .agg(F.max_by("part", "refresh").alias("part")))
    if series.count() <= BROADCAST_SERIES:
        series = F.broadcast(series)
    schema = T.StructType([*store.schema.fields, T.StructField("valid_to_date", T.DateType()),
                           T.StructField("revision_rank", T.IntegerType()), T.StructField("part", T.StringType())])
    return read_or_empty(spark, f"{base}/rows", schema).join(series, ["series_id", "part"], "left_semi").drop("part")
