"""Membership and coverage jobs: spans, gaps, history depth, ledgers and backfills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.operators import bars as B
from pitframe.operators import coverage as C
from pitframe.operators import membership as M
from pitframe.operators.tables import first_by_order, net_new
from pitframe.plans._common import landing
from pitframe.plans.bars import bar_store
from pitframe.session import scratch_path
from pitframe.sources.spans import stored_spans
from pitframe.sources.stores import KeyedStore, read_or_empty

TODAY = _dt.date(2026, 12, 31)


def store_membership(spans: DataFrame, path: str) -> DataFrame:
    """Write the membership table, rebuilt from the full history, to a new location."""
    spans.write.mode("errorifexists").parquet(path)
    return spans.sparkSession.read.parquet(path)


def membership_parse(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    spans = M.parse_membership(landing(spark, root).membership_rows)
    return store_membership(spans, out_path or scratch_path(spark, "membership"))


def membership_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.membership_summary(M.parse_membership(landing(spark, root).membership_rows))


def bars_with_membership(spark: SparkSession, root: str) -> DataFrame:
    land = landing(spark, root)
    stored = B.stored_bars(land.price_bars).select("symbol", "date", "close")
    return B.tag_membership(stored, M.parse_membership(land.membership_rows))


def survivorship_coverage(spark: SparkSession, root: str, today: _dt.date = TODAY) -> DataFrame:
    """Per month, how many index members of its days have a stored bar on such a day."""
    land = landing(spark, root)
    last = F.least(F.coalesce(F.date_sub("date_removed", 1), F.lit(today)), F.lit(today))
    spans = M.parse_membership(land.membership_rows).withColumn("last", last).where(F.col("date_added") <= F.col("last"))
    month = lambda day: F.trunc(day, "month")
    members = spans.select("ticker", F.explode(F.sequence(month("date_added"), month("last"), F.expr("interval 1 month")))
                           .alias("month")).distinct()
    bars = B.normalize_bars(land.price_bars).where(F.col("date") <= F.lit(today)).select("symbol", "date")
    covered = (B.tag_membership(bars, spans).where("in_index")
               .select(F.col("symbol").alias("ticker"), month("date").alias("month"), F.lit(True).alias("has_bar")).distinct())
    counts = members.join(covered, ["ticker", "month"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("members"), F.count("has_bar").alias("covered"))
    return counts.select("month", "members", "covered", (F.col("members") - F.col("covered")).alias("missing"),
                         (F.col("covered") / F.col("members")).alias("coverage"))


def _ledger(spark: SparkSession, land, path: str | None) -> DataFrame:
    """The landed ledger and what earlier runs wrote to ``path``."""
    landed = land.ledger_entries
    return landed.unionByName(read_or_empty(spark, path, landed.schema)) if path else landed


def _symbols_with_bars(spark: SparkSession, land, store_path: str | None = None) -> DataFrame:
    """Symbols that have a stored bar by the spans of ``store_path``, or else any landed row."""
    return (stored_spans(bar_store(spark, store_path)) if store_path else land.price_bars).select("symbol")


def _gaps(land, ledger: DataFrame | None = None, store_path: str | None = None) -> DataFrame:
    return C.backfill_gaps(M.parse_membership(land.membership_rows), land.ledger_entries if ledger is None else ledger,
                           _symbols_with_bars(land.spark, land, store_path))


def backfill_gaps(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    return _gaps(landing(spark, root), store_path=store_path)


def gap_batch(spark: SparkSession, root: str, batch_size: int | None = 50) -> DataFrame:
    return C.take_batch(_gaps(landing(spark, root)), "ticker", batch_size)


def history_depth(spark: SparkSession, root: str, earliest_target: _dt.date = C.EARLIEST_TARGET,
                  store_path: str | None = None) -> DataFrame:
    """How deep the history of every onboarded symbol is, by the spans of ``store_path`` or else by all landed bars."""
    land = landing(spark, root)
    bars = (stored_spans(bar_store(spark, store_path)).select("symbol", F.col("first_date").alias("date")) if store_path
            else B.normalize_bars(land.price_bars))
    return C.history_depth(land.ledger_entries, bars, earliest_target)


def _mark(outcomes: DataFrame, id_col: str, done: str, failed: str, today: _dt.date, path: str) -> None:
    (outcomes.select(F.col(id_col).alias("symbol"),
                     F.when(F.col("outcome") == "completed", F.lit(done)).otherwise(F.lit(failed)).alias("ledger"),
                     F.lit(today).alias("entered_on"))
     .write.mode("append").parquet(path))


def run_backfill(raw: DataFrame, gaps: DataFrame, store: KeyedStore, ledger_path: str | None,
                 today: _dt.date = TODAY, dry_run: bool = False) -> DataFrame:
    """Fetch each gap's span from the landed vendor answers and store it.

    One row per gap ticker: rows_written and outcome (``completed`` with at least
    one stored row, else ``failed``; ``pending`` in a dry run, which writes
    nothing and reports what would be written). Marked tickers are appended to
    the done/failed ledger, so a rerun finds no gaps for them.
    """
    requests = gaps.select(F.col("ticker").alias("symbol"), F.col("start").alias("lo"), F.col("end").alias("hi"))
    norm = B.normalize_bars(raw, keep=["landed_at", "source_file"])
    fetched = B.bars_for_requests(norm, requests).withColumn("year", F.year("date"))
    if dry_run:
        would = net_new(first_by_order(fetched, B.BAR_KEY, B.landing_order()), store.read(), B.BAR_KEY)
        counts = would.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = store.insert(fetched, B.landing_order()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    out = (gaps.select("ticker")
           .join(counts.withColumnRenamed("symbol", "ticker"), "ticker", "left")
           .select("ticker", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written")))
    if dry_run:
        return out.withColumn("outcome", F.lit("pending"))
    out = out.withColumn("outcome", F.when(F.col("rows_written") > 0, F.lit("completed"))
                         .otherwise(F.lit("failed"))).checkpoint(eager=True)
    if ledger_path:
        _mark(out, "ticker", "backfill_done", "backfill_failed", today, ledger_path)
    return out


def backfill_report(outcomes: DataFrame, remaining: int) -> DataFrame:
    """Fetched, skipped (dry run), failed and remaining ticker counts of one backfill run."""
    return outcomes.agg(F.count_if(F.col("outcome") == "completed").alias("fetched"),
                        F.count_if(F.col("outcome") == "pending").alias("skipped"),
                        F.count_if(F.col("outcome") == "failed").alias("failed"),
                        F.lit(remaining).cast("bigint").alias("remaining"))


def history_backfill(spark: SparkSession, root: str, batch_size: int | None = None, dry_run: bool = False,
                     store_path: str | None = None, ledger_path: str | None = None,
                     report_path: str | None = None) -> DataFrame:
    """Backfill the open gaps; tickers that a run marked at ``ledger_path`` are not gaps for the next one.

    The run's counts are appended to ``report_path``.
    """
    land = landing(spark, root)
    gaps = _gaps(land, _ledger(spark, land, ledger_path)).checkpoint(eager=True)
    batch = C.take_batch(gaps, "ticker", batch_size).drop("remaining")
    store = bar_store(spark, store_path or scratch_path(spark, "ohlcv"))
    outcomes = run_backfill(land.price_bars, batch, store,
                            None if dry_run else (ledger_path or scratch_path(spark, "ledger-backfill")),
                            dry_run=dry_run)
    if not dry_run:
        report = backfill_report(outcomes, gaps.count() - outcomes.count())
        report.write.mode("append").parquet(report_path or scratch_path(spark, "backfill-report"))
    return outcomes


def run_extend(raw: DataFrame, depth: DataFrame, store: KeyedStore, ledger_path: str | None,
               today: _dt.date = TODAY, dry_run: bool = False) -> DataFrame:
    """Deepen shallow histories: load bars dated before each symbol's first stored bar.

    ``already_deep`` symbols are completed without loading. ``needs_fetch`` ones
    are completed when rows were added, else failed.
    """
    requests = depth.where(F.col("status") == "needs_fetch").select(
        "symbol", F.lit(None).cast("date").alias("lo"), F.date_sub("first_date", 1).alias("hi"))
    norm = B.normalize_bars(raw, keep=["landed_at", "source_file"])
    fetched = B.bars_for_requests(norm, requests).withColumn("year", F.year("date"))
    if dry_run:
        counts = fetched.select("symbol", "date").distinct().groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = store.insert(fetched, B.landing_order()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    out = (depth.join(counts, "symbol", "left")
           .select("symbol", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written")))
    if dry_run:
        return out.withColumn("outcome", F.lit("pending"))
    out = out.withColumn("outcome", F.when((F.col("status") == "already_deep") | (F.col("rows_written") > 0),
                                           F.lit("completed")).otherwise(F.lit("failed"))).checkpoint(eager=True)
    if ledger_path:
        _mark(out, "symbol", "extend_done", "extend_failed", today, ledger_path)
    return out


def history_extend(spark: SparkSession, root: str, earliest_target: _dt.date = C.EARLIEST_TARGET,
                   dry_run: bool = False, store_path: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """Load what lies before each symbol's first stored bar; for symbols not stored yet, its first landed bar counts."""
    land = landing(spark, root)
    store = bar_store(spark, store_path or scratch_path(spark, "ohlcv"))
    stored, landed = store.read().select(*B.BAR_KEY), B.normalize_bars(land.price_bars).select(*B.BAR_KEY)
    known = stored.unionByName(landed.join(stored.select("symbol").distinct(), "symbol", "left_anti"))
    depth = C.history_depth(_ledger(spark, land, ledger_path), known, earliest_target).checkpoint(eager=True)
    return run_extend(land.price_bars, depth, store,
                      None if dry_run else (ledger_path or scratch_path(spark, "ledger-extend")), dry_run=dry_run)


def reconcile(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    land = landing(spark, root)
    return C.reconcile(land.ledger_entries, _symbols_with_bars(spark, land, store_path))


def ledger_repair(spark: SparkSession, root: str, out_path: str | None = None,
                  report_path: str | None = None) -> DataFrame:
    """Write the repaired onboarding ledger to a new path and return it; ``report_path`` gets the number removed."""
    land = landing(spark, root)
    repaired = C.repair_ledger(land.ledger_entries, land.price_bars.select("symbol"))
    out_path = out_path or scratch_path(spark, "ledger-repaired")
    repaired.write.mode("errorifexists").parquet(out_path)
    removed = ledger_ghosts_removed(land.ledger_entries, land.price_bars.select("symbol"))
    (spark.range(1).select(F.lit(removed).cast("bigint").alias("removed"))
     .write.mode("append").parquet(report_path or scratch_path(spark, "repair-report")))
    return spark.read.parquet(out_path)


def ledger_ghosts_removed(ledger: DataFrame, landed_symbols: DataFrame) -> int:
    """How many ghosts a repair removes."""
    return C.reconcile(ledger, landed_symbols).where(F.col("status") == "ghost").count()


def equities_only(spark: SparkSession, root: str) -> DataFrame:
    land = landing(spark, root)
    return C.equities_only(land.ledger_entries, land.fund_registry)
