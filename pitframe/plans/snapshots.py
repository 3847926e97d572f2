"""Snapshot jobs: option chains, fundamentals, analyst consensus and filing dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.operators import snapshots as S
from pitframe.operators.tables import (ANALYST_ESTIMATES, FUNDAMENTALS, MARKER_POST, OPTIONS, SOURCE_PRICES,
                                       conform as conform_to, first_by_order, stamp_bitemporal as stamp)
from pitframe.plans._common import landing
from pitframe.session import scratch_path
from pitframe.sources.stores import KeyedStore

SNAPSHOT_AS_OF = _dt.date(2026, 6, 30)

# ---------------------------------------------------------------- options


def option_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, S.OPTION_STORE_SCHEMA, tuple(S.CONTRACT_KEY),
                      sort=("snapshot_date", "symbol", "expiry", "strike", "option_type"), table=OPTIONS,
                      names={"snapshot_date": "period_start_date"})


def append_options(store: KeyedStore, chains: DataFrame) -> DataFrame:
    """Store flattened contracts first-write-wins (null strikes equal); returns the net-new rows."""
    contracts = S.flatten_options(chains, keep=("landed_at",)).withColumn("year", F.year("snapshot_date"))
    return store.insert(contracts, S.options_arrival_order())


def options_flatten(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_options(landing(spark, root).option_chains)


def nearest_expiries(spark: SparkSession, root: str, n: int = S.MAX_EXPIRIES) -> DataFrame:
    return S.nearest_expiries(landing(spark, root).option_chains, n)


def options_append(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    store = option_store(spark, store_path or scratch_path(spark, "options"))
    append_options(store, landing(spark, root).option_chains)
    return store.read().select(*S.OPTION_COLUMNS)


def nearest_chains(chains: DataFrame, max_expiries: int) -> DataFrame:
    """Landed chains of the first ``max_expiries`` expiries per symbol and snapshot."""
    nearest = S.nearest_expiries(chains, max_expiries).select(
        "symbol", "snapshot_date", F.date_format("expiry", "yyyy-MM-dd").alias("_exp"))
    return chains.join(nearest, (chains["symbol"] == nearest["symbol"])
                       & (chains["snapshot_date"] == nearest["snapshot_date"])
                       & (chains["expiry"] == nearest["_exp"]), "left_semi")


def ingest_options(chains: DataFrame, store: KeyedStore, max_expiries: int = S.MAX_EXPIRIES) -> DataFrame:
    """The options job: nearest expiries only, flatten, store; per symbol contracts added and expiries.

    Every symbol with usable contracts has a row, also when all of them were stored before.
    """
    chosen = nearest_chains(chains, max_expiries)
    added = append_options(store, chosen).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("contracts_added"), F.count_distinct("expiry").alias("expiries"))
    return (S.flatten_options(chosen).select("symbol").distinct().join(added, "symbol", "left")
            .select("symbol", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("contracts_added", "expiries"))))


def options_ingest(spark: SparkSession, root: str, max_expiries: int = S.MAX_EXPIRIES,
                   store_path: str | None = None) -> DataFrame:
    store = option_store(spark, store_path or scratch_path(spark, "options"))
    return ingest_options(landing(spark, root).option_chains, store, max_expiries)


def stored_options(chains: DataFrame) -> DataFrame:
    """The keyed options table as a first-write-wins read of every landed chain."""
    contracts = S.flatten_options(chains, keep=("landed_at",))
    return first_by_order(contracts, S.CONTRACT_KEY, S.options_arrival_order()).select(*S.OPTION_COLUMNS)


def options_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.options_summary(stored_options(landing(spark, root).option_chains))


# ---------------------------------------------------------------- fundamentals and estimates

_FUND_MEASURES = [name for _, name in S.FUNDAMENTAL_FIELDS]


def fundamentals_extract(spark: SparkSession, root: str) -> DataFrame:
    return S.fundamentals_extract(landing(spark, root).quote_payloads).drop("collected_at")


def stamp_fundamentals(extracted: DataFrame) -> DataFrame:
    """Collection-dated fundamentals with the six time columns (marker post-market, vendor source)."""
    return stamp(extracted, "collected_on", SOURCE_PRICES, "collected_at", MARKER_POST)


def stamp_bitemporal(spark: SparkSession, root: str) -> DataFrame:
    rows = stamp_fundamentals(S.fundamentals_extract(landing(spark, root).quote_payloads))
    return rows.select("symbol", "market_cap", "period_start_date", "period_end_date", "report_date",
                       "report_time_marker", "source", "collected_at")


def conform_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Stamped rows of the market cap only, conformed to the fundamentals table schema."""
    stamped = stamp_bitemporal(spark, root)
    return conform_to(stamped, FUNDAMENTALS)


def conform(spark: SparkSession, root: str) -> DataFrame:
    return conform_fundamentals(spark, root).select(
        "symbol", "market_cap", "enterprise_value", "report_date_known", "period_start_date", "period_end_date",
        "report_date", "report_time_marker", "source", "collected_at")


_ANALYST_STORE = T.StructType(
    [f for f in ANALYST_ESTIMATES.schema.fields] + [T.StructField("year", T.IntegerType())])
ANALYST_COLUMNS = ["symbol", "period_start_date", "analyst_target_mean", "analyst_target_low",
                   "analyst_target_high", "analyst_recommendation", "analyst_count", "report_date_known"]


def analyst_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, _ANALYST_STORE, ("symbol", "period_start_date"),
                      sort=("period_start_date", "symbol"))


def analyst_extract(spark: SparkSession, root: str) -> DataFrame:
    return S.analyst_extract(landing(spark, root).quote_payloads).drop("collected_at")


def snapshot_analyst(quotes: DataFrame, registry: DataFrame, store: KeyedStore) -> tuple[DataFrame, DataFrame]:
    """The estimates job: one consensus row per non-fund symbol and day, first payload wins.

    Returns the net-new rows and per-symbol counts of saved and skipped payloads.
    """
    rows = S.analyst_extract(quotes).join(registry.select("symbol"), "symbol", "left_anti")
    rows = rows.withColumn("source", F.lit(SOURCE_PRICES)).withColumn("year", F.year("period_start_date"))
    added = store.insert(rows, [F.col("collected_at").asc()])
    per_symbol = (rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("payloads"))
                  .join(added.groupBy("symbol").agg(F.count(F.lit(1)).alias("saved")), "symbol", "left")
                  .select("symbol", F.coalesce("saved", F.lit(0)).alias("saved"),
                          (F.col("payloads") - F.coalesce("saved", F.lit(0))).alias("skipped")))
    return added, per_symbol


def analyst_report(quotes: DataFrame, registry: DataFrame, per_symbol: DataFrame) -> DataFrame:
    """How many requested symbols had rows saved, had only known rows (skipped), or no usable target (failed)."""
    asked = quotes.select("symbol").distinct().join(registry.select("symbol"), "symbol", "left_anti")
    return asked.join(per_symbol, "symbol", "left").agg(
        F.count_if(F.col("saved") > 0).alias("saved"), F.count_if(F.col("saved") == 0).alias("skipped"),
        F.count_if(F.col("saved").isNull()).alias("failed"))


def analyst_snapshot(spark: SparkSession, root: str, store_path: str | None = None,
                     report_path: str | None = None) -> DataFrame:
    """Store the landed estimates and return the table; the run's counts are appended to ``report_path``."""
    land = landing(spark, root)
    store = analyst_store(spark, store_path or scratch_path(spark, "analyst-estimates"))
    _, per_symbol = snapshot_analyst(land.quote_payloads, land.fund_registry, store)
    (analyst_report(land.quote_payloads, land.fund_registry, per_symbol)
     .write.mode("append").parquet(report_path or scratch_path(spark, "analyst-report")))
    return store.read().select(*ANALYST_COLUMNS)


def stored_analyst(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    rows = S.analyst_extract(quotes).join(registry.select("symbol"), "symbol", "left_anti")
    return first_by_order(rows, ["symbol", "period_start_date"], [F.col("collected_at").asc()])


def snapshot_as_of(spark: SparkSession, root: str, d: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Analyst consensus per symbol as known on ``d``."""
    land = landing(spark, root)
    stored = stored_analyst(land.quote_payloads, land.fund_registry).select(
        "symbol", "report_date", "analyst_target_mean", "analyst_recommendation", "analyst_count")
    return S.latest_as_of(stored, d)


# ---------------------------------------------------------------- filings


def cik_map(spark: SparkSession, root: str) -> DataFrame:
    return S.cik_map(landing(spark, root).ticker_map)


def filings_flatten(spark: SparkSession, root: str) -> DataFrame:
    return S.filings_flatten(landing(spark, root).filing_payloads)


def filing_dates(land) -> DataFrame:
    probes = land.quote_payloads.select("symbol", S.utc_date("collected_at").alias("collected_on"))
    return S.filing_as_of(probes, S.cik_map(land.ticker_map), S.filings_flatten(land.filing_payloads))


def filing_as_of(spark: SparkSession, root: str) -> DataFrame:
    return filing_dates(landing(spark, root))


_FUND_STORE = T.StructType([T.StructField("symbol", T.StringType()),
                            T.StructField("period_start_date", T.DateType()),
                            T.StructField("report_date_known", T.BooleanType())]
                           + [T.StructField(n, T.DoubleType()) for n in _FUND_MEASURES]
                           + [T.StructField("collected_at", T.TimestampType()),
                              T.StructField("year", T.IntegerType())])


def fundamentals_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, _FUND_STORE, ("symbol", "period_start_date"),
                      sort=("period_start_date", "symbol"), table=FUNDAMENTALS)


def dated_fundamentals(quotes: DataFrame, registry: DataFrame, filing_dates: DataFrame) -> DataFrame:
    """Fundamentals of non-fund symbols dated by their latest filing where one is known.

    Without a filing the collection date is used and ``report_date_known`` is
    false. Dating a snapshot by the last filing back-dates today's figures to
    that filing; ``collected_at`` is kept so that strict point-in-time reads can
    use the collection time instead.
    """
    rows = (S.fundamentals_extract(quotes)
            .join(registry.select("symbol"), "symbol", "left_anti")
            .join(filing_dates.select("symbol", "collected_on", "filing_date"), ["symbol", "collected_on"], "left"))
    return rows.select(
        "symbol", F.coalesce("filing_date", "collected_on").alias("period_start_date"),
        F.col("filing_date").isNotNull().alias("report_date_known"), *_FUND_MEASURES, "collected_at")


def snapshot_fundamentals(quotes: DataFrame, registry: DataFrame, filing_dates: DataFrame,
                          store: KeyedStore) -> DataFrame:
    """Store dated fundamentals in collection order, first write wins; returns net-new rows."""
    rows = dated_fundamentals(quotes, registry, filing_dates).withColumn("year", F.year("period_start_date"))
    return store.insert(rows, [F.col("collected_at").asc()])


def fundamentals_snapshot(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    land = landing(spark, root)
    store = fundamentals_store(spark, store_path or scratch_path(spark, "fundamentals"))
    snapshot_fundamentals(land.quote_payloads, land.fund_registry, filing_dates(land), store)
    return store.read().drop("year")


def stored_fundamentals(quotes: DataFrame, registry: DataFrame, filing_dates: DataFrame) -> DataFrame:
    """The fundamentals table as a first-write-wins read of every landed quote."""
    return first_by_order(dated_fundamentals(quotes, registry, filing_dates), ["symbol", "period_start_date"],
                          [F.col("collected_at").asc()])


def fundamentals_known_on(stored: DataFrame, d: _dt.date) -> DataFrame:
    """Per symbol, the latest stored fundamentals known on ``d``.

    A row is known on ``d`` when its report date is on or before ``d`` and it was
    collected by then: the filing date alone back-dates figures collected later,
    so the collection date guards against reading them early.
    """
    known = stored.where(S.utc_date("collected_at") <= F.lit(d))
    return S.latest_as_of(known.withColumnRenamed("period_start_date", "report_date"), d)


def fundamentals_as_of(spark: SparkSession, root: str, d: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    land = landing(spark, root)
    stored = stored_fundamentals(land.quote_payloads, land.fund_registry, filing_dates(land))
    return fundamentals_known_on(stored, d)
