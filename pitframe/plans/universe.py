"""Universe jobs: holdings files to a survivorship-free universe, and the work lists built on it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitframe.operators import coverage as C
from pitframe.operators import quality as Q
from pitframe.operators import universe as U
from pitframe.plans._common import landing, ledger_symbols
from pitframe.session import scratch_path
from pitframe.sources.holdings import files_without_header, scan_holdings
from pitframe.sources.stores import read_or_empty
from pitframe.sources.universe_csv import read_universe_csv, write_universe_csv

TODAY = _dt.date(2026, 12, 31)
UNIVERSE_AS_OF = _dt.date(2025, 6, 30)

_SCAN_COLUMNS = ["file_name", "index_label", "as_of", "line_no", "ticker", "name", "asset_class", "market_value_text"]


def snapshots(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Merged holdings plus missing registry funds, per snapshot date."""
    merged = U.merge_holdings(U.clean_holdings(scan_holdings(files)))
    return U.inject_funds(merged, files.select("as_of"), registry)


def universe_of(files: DataFrame, registry: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """The universe after applying the snapshots (up to ``as_of`` when given)."""
    if as_of is not None:
        files = files.where(F.col("as_of") <= F.lit(as_of))
    return U.apply_snapshots(snapshots(files, registry), files.select("as_of"))


def _universe(spark: SparkSession, root: str) -> DataFrame:
    land = landing(spark, root)
    return universe_of(land.holding_files, land.fund_registry)


def holdings_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_holdings(landing(spark, root).holding_files).select(*_SCAN_COLUMNS)


def holdings_clean(spark: SparkSession, root: str) -> DataFrame:
    return U.clean_holdings(scan_holdings(landing(spark, root).holding_files))


def holdings_merge(spark: SparkSession, root: str) -> DataFrame:
    return U.merge_holdings(U.clean_holdings(scan_holdings(landing(spark, root).holding_files)))


def funds_inject(spark: SparkSession, root: str) -> DataFrame:
    land = landing(spark, root)
    return snapshots(land.holding_files, land.fund_registry)


def universe_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _universe(spark, root).select(*U.UNIVERSE_COLUMNS)


class EmptyUniverseError(ValueError):
    """No snapshot has any symbol; the stored universe is left unchanged."""


def snapshot_problems(files: DataFrame, clean: DataFrame) -> DataFrame:
    """What a universe build must report: files without a header and snapshot dates without holdings."""
    empty = files.select("as_of").distinct().join(clean.select("as_of").distinct(), "as_of", "left_anti")
    return (files_without_header(files).select(F.lit("no header line").alias("problem"), F.col("file_name").alias("subject"))
            .unionByName(empty.select(F.lit("no holdings").alias("problem"), F.col("as_of").cast("string").alias("subject"))))


def build_universe(files: DataFrame, registry: DataFrame, out_path: str, report_path: str | None = None) -> DataFrame:
    """Read, clean and merge holdings, add funds, apply history and write the universe.

    A snapshot date without cleaned holdings is applied with the funds only, and a
    file without a header gives no rows; both are written to ``report_path``. A
    universe without any symbol is an error. The universe is written in priority
    order to ``out_path``, which must be a new location (never the input of this run).
    """
    clean = U.clean_holdings(scan_holdings(files)).checkpoint(eager=True)
    if report_path:
        snapshot_problems(files, clean).write.parquet(report_path)
    merged = U.merge_holdings(clean)
    universe = U.apply_snapshots(U.inject_funds(merged, files.select("as_of"), registry), files.select("as_of"))
    ordered = U.universe_order(universe).orderBy("priority").select(*U.UNIVERSE_COLUMNS).checkpoint(eager=True)
    if ordered.isEmpty():
        raise EmptyUniverseError("the holdings files and the fund registry give no symbol")
    ordered.write.mode("errorifexists").parquet(out_path)
    return files.sparkSession.read.parquet(out_path)


def holdings_drift(spark: SparkSession, root: str) -> DataFrame:
    """Who entered and left each index fund between snapshots, and how every weight moved.

    A symbol that is not held weighs 0; an unknown value leaves weight and drift null.
    """
    files = landing(spark, root).holding_files
    clean = U.clean_holdings(scan_holdings(files))
    values = clean.groupBy("index", "as_of", "symbol").agg(F.max("market_value").alias("value"))
    totals = values.groupBy("index", "as_of").agg(F.sum("value").alias("total"))
    by_date = Window.partitionBy("index").orderBy("as_of")
    dates = (files.select(F.col("index_label").alias("index"), "as_of").distinct()
             .withColumn("previous", F.lag("as_of").over(by_date)).withColumn("next", F.lead("as_of").over(by_date)))
    held = (values.join(totals, ["index", "as_of"]).join(dates, ["index", "as_of"])
            .withColumn("share", F.when(F.col("total") != 0, F.col("value") / F.col("total"))))
    # Every holding is the present of its own snapshot and the past of the next one.
    sides = F.explode(F.array(F.struct(F.when(F.col("previous").isNotNull(), F.col("as_of")).alias("at"), F.lit(True).alias("now")),
                              F.struct(F.col("next").alias("at"), F.lit(False).alias("now"))))
    both = (held.select("index", "symbol", "share", sides.alias("side")).where("side.at is not null")
            .groupBy("index", F.col("side.at").alias("as_of"), "symbol")
            .agg(F.max("side.now").alias("is_held"), F.min("side.now").alias("only_now"),
                 F.max(F.when(F.col("side.now"), F.col("share"))).alias("now"),
                 F.max(F.when(~F.col("side.now"), F.col("share"))).alias("before")))
    weight = F.when(F.col("is_held"), F.col("now")).otherwise(0.0)
    previous = F.when(F.col("only_now"), 0.0).otherwise(F.col("before"))
    return both.select("index", "as_of", "symbol", weight.alias("weight"), previous.alias("previous_weight"),
                       (weight - previous).alias("drift"),
                       F.when(F.col("only_now"), "entered").when(F.col("is_held"), "stayed").otherwise("left").alias("change"))


UNIVERSE_VERSIONS = ("symbol string, name string, market_value double, index string, date_added date, date_removed date, "
                     "as_of date, version int")


def update_universe(files: DataFrame, registry: DataFrame, path: str, as_of: _dt.date | None = None,
                    report_path: str | None = None) -> DataFrame:
    """Merge the newest holdings snapshot into the universe stored at ``path``; gives the symbols that changed.

    Only files of snapshots after the stored one are read. If several have landed since, all are merged in
    date order, and the changes of the last are given. The first run starts from the earlier snapshots. Every
    merge writes a new version, never over its input. A date without files, or one merged already, changes nothing;
    a date before the stored one is an error. Snapshots without holdings are written to ``report_path``.
    """
    spark = files.sparkSession
    versions = read_or_empty(spark, path, UNIVERSE_VERSIONS)
    newest = versions.agg(F.max(F.struct("version", "as_of")).alias("v")).first().v
    dates = sorted(r.as_of for r in files.select("as_of").distinct().collect())
    as_of = as_of or max(dates, default=None)
    nothing = spark.createDataFrame([], "symbol string, change string, name string, market_value double, index string, "
                                        "date_added date, date_removed date")
    if as_of not in dates or newest and newest.as_of == as_of:
        return nothing
    if newest and newest.as_of > as_of:
        raise ValueError(f"the stored universe is of {newest.as_of}; {as_of} can no longer be merged into it")
    if newest:
        version, universe = newest.version, versions.where(F.col("version") == newest.version)
        pending = [d for d in dates if newest.as_of < d <= as_of]
    else:
        version, universe, pending = 0, universe_of(files.where(F.col("as_of") < F.lit(as_of)), registry), [as_of]
    for day in pending:
        landed = files.where(F.col("as_of") == F.lit(day))
        clean = U.clean_holdings(scan_holdings(landed)).checkpoint(eager=True)
        if report_path:
            snapshot_problems(landed, clean).write.mode("append").parquet(report_path)
        snapshot = U.inject_funds(U.merge_holdings(clean), landed.select("as_of"), registry)
        merged = U.merge_snapshot(universe, snapshot, day).checkpoint(eager=True)
        version += 1
        folder = f"{path.rstrip('/')}/version={version}"
        merged.drop("change").withColumn("as_of", F.lit(day)).write.parquet(folder)
        universe = merged.drop("change")
    return merged.where("change is not null").select(*nothing.columns)


def universe_update(spark: SparkSession, root: str, as_of: _dt.date | None = None, store_path: str | None = None,
                    report_path: str | None = None) -> DataFrame:
    land = landing(spark, root)
    return update_universe(land.holding_files, land.fund_registry, store_path or scratch_path(spark, "universe-versions"), as_of,
                           report_path or scratch_path(spark, "universe-problems"))


def universe_build(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    land = landing(spark, root)
    return build_universe(land.holding_files, land.fund_registry, out_path or scratch_path(spark, "universe"),
                          scratch_path(spark, "universe-problems"))


def universe_order(spark: SparkSession, root: str) -> DataFrame:
    return U.universe_order(_universe(spark, root)).select("symbol", "market_value", "priority")


def universe_summary(spark: SparkSession, root: str) -> DataFrame:
    return U.universe_summary(_universe(spark, root))


def universe_top10(spark: SparkSession, root: str) -> DataFrame:
    return U.universe_top(_universe(spark, root), 10).select("rank", "symbol", "name", "market_value", "index")


def universe_as_of(spark: SparkSession, root: str, d: _dt.date = UNIVERSE_AS_OF) -> DataFrame:
    """Members active on ``d``: only snapshots up to ``d`` are applied."""
    land = landing(spark, root)
    u = universe_of(land.holding_files, land.fund_registry, as_of=d)
    return U.active_on(u).select("symbol", "name", "market_value", "index", "date_added")


def universe_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the universe as one CSV file in priority order and read it back."""
    path = path or scratch_path(spark, "universe-csv")
    write_universe_csv(U.universe_order(_universe(spark, root)).orderBy("priority").select(*U.UNIVERSE_COLUMNS),
                       path)
    return read_universe_csv(spark, path).drop("file_order")


def _quarantined(land) -> DataFrame:
    return Q.quarantined_symbols(Q.failure_streaks(land.fetch_outcomes))


def index_members(spark: SparkSession, root: str) -> DataFrame:
    land = landing(spark, root)
    return U.index_members(universe_of(land.holding_files, land.fund_registry),
                           ledger_symbols(land.ledger_entries, "onboarded"))


def update_candidates(spark: SparkSession, root: str, today: _dt.date = TODAY) -> DataFrame:
    land = landing(spark, root)
    return C.update_candidates(universe_of(land.holding_files, land.fund_registry), land.ledger_entries,
                               _quarantined(land), today)


def onboard_candidates(spark: SparkSession, root: str, n: int | None = 50) -> DataFrame:
    land = landing(spark, root)
    return C.onboard_candidates(universe_of(land.holding_files, land.fund_registry), land.ledger_entries,
                                _quarantined(land), land.fund_registry, n)


def rotation_batch(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    land = landing(spark, root)
    onboarded = ledger_symbols(land.ledger_entries, "onboarded")
    funds = land.fund_registry.join(onboarded, "symbol", "left_semi").select("symbol", "priority")
    members = U.index_members(universe_of(land.holding_files, land.fund_registry), onboarded)
    batch, _covered = C.rotation_batch(funds, members, land.ledger_entries, n)
    return batch


def coverage_progress(spark: SparkSession, root: str, batch_size: int | None = 50) -> DataFrame:
    land = landing(spark, root)
    return C.coverage_progress(universe_of(land.holding_files, land.fund_registry), land.ledger_entries,
                               _quarantined(land), batch_size)
