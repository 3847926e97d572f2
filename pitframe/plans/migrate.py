"""Migration of legacy per-symbol fundamentals files to the bitemporal fundamentals table.

Legacy files hold one symbol each (the symbol is the file name, or the
``symbol=`` folder of a partitioned write) with an ``as_of`` collection date,
the nine fundamental measures and five analyst fields. Each row is dated by the
latest report filing on or before its ``as_of`` date (``report_date_known``
true), or by ``as_of`` itself when no filing is known (false). Analyst fields
are dropped; the analyst table has its own job. Rows are stored first write
wins, so running the migration twice adds nothing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.functions import nan_to_null
from pitframe.operators import snapshots as S
from pitframe.operators.tables import first_by_order, net_new
from pitframe.plans._common import landing
from pitframe.plans.snapshots import fundamentals_store
from pitframe.session import scratch_path
from pitframe.sources.stores import KeyedStore

_MEASURES = [name for _, name in S.FUNDAMENTAL_FIELDS]
LEGACY_FUNDAMENTALS_SCHEMA = T.StructType(
    [T.StructField("as_of", T.DateType())]
    + [T.StructField(n, T.DoubleType()) for n in _MEASURES]
    + [T.StructField("analyst_target_mean", T.DoubleType()), T.StructField("analyst_target_low", T.DoubleType()),
       T.StructField("analyst_target_high", T.DoubleType()), T.StructField("analyst_recommendation", T.StringType()),
       T.StructField("analyst_count", T.LongType())])


def _unescaped(text: F.Column) -> F.Column:
    """``%5E`` and the like as characters; a plus sign is no escape in a path."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def symbol_from_path(path: F.Column) -> F.Column:
    """The symbol a legacy file holds: its ``symbol=`` folder, else its file name without ``.parquet``.

    A partitioned write escapes special characters in the folder's name.
    """
    folder = _unescaped(F.regexp_extract(path, r"/symbol=([^/]+)/[^/]*$", 1))
    stem = F.regexp_extract(path, r"/([^/]+?)\.parquet$", 1)
    return F.upper(F.coalesce(F.nullif(folder, F.lit("")), stem))


def read_legacy_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every readable legacy file below ``folder``, with the symbol from its path."""
    rows = (spark.read.schema(LEGACY_FUNDAMENTALS_SCHEMA)
            .option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
            .parquet(folder))
    return rows.select(symbol_from_path(_unescaped(F.col("_metadata.file_path"))).alias("symbol"), *rows.columns)


def fundamentals_migrate(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Migrate the landed rows of legacy files into the fundamentals table; one report row per symbol.

    The file's name gives the symbol, as the rows' own symbol is often missing.
    """
    land = landing(spark, root)
    legacy = land.legacy_fundamentals.withColumn("symbol", symbol_from_path(F.col("file_name")))
    legacy = legacy.withColumns({m: nan_to_null(m) for m in _MEASURES})
    store = fundamentals_store(spark, store_path or scratch_path(spark, "fundamentals"))
    return migrate_fundamentals(legacy, S.cik_map(land.ticker_map), S.filings_flatten(land.filing_payloads),
                                store).checkpoint(eager=True)


def migrate_fundamentals(legacy: DataFrame, ciks: DataFrame, filings: DataFrame, store: KeyedStore,
                         symbols: Sequence[str] | None = None, dry_run: bool = False) -> DataFrame:
    """Date, stamp and store legacy rows; one report row per symbol.

    Report columns: ``rows`` read, ``filing_hits`` and ``filing_misses`` (rows
    dated by a filing or by ``as_of``), and ``rows_written`` (net-new rows; in a
    dry run the rows that would be written, with nothing stored).
    """
    if symbols:
        legacy = legacy.where(F.col("symbol").isin([s.upper() for s in symbols]))
    probes = legacy.select("symbol", F.col("as_of").alias("collected_on"))
    dates = S.filing_as_of(probes, ciks, filings).select("symbol", F.col("collected_on").alias("as_of"),
                                                           "filing_date")
    dated = legacy.join(dates, ["symbol", "as_of"], "left")
    rows = dated.select(
        "symbol", F.coalesce("filing_date", "as_of").alias("period_start_date"),
        F.col("filing_date").isNotNull().alias("report_date_known"), *_MEASURES,
        F.col("as_of").cast("timestamp").alias("collected_at")).withColumn("year", F.year("period_start_date"))
    order = [F.col("collected_at").asc()]
    if dry_run:
        written = net_new(first_by_order(rows.select(*store.schema.fieldNames()), list(store.key), order),
                          store.read(), list(store.key) + ["year"])
    else:
        written = store.insert(rows, order)
    per_symbol = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(F.col("report_date_known")).alias("filing_hits"))
    counts = written.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_written"))
    return (per_symbol.join(counts, "symbol", "left")
            .select("symbol", F.col("rows").cast("bigint"), F.col("filing_hits").cast("bigint"),
                    (F.col("rows") - F.col("filing_hits")).cast("bigint").alias("filing_misses"),
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")))
