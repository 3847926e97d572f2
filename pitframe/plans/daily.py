"""The whole daily run: universe, onboarding, updates, snapshots, macro, progress and a summary.

Every step is one of the batch jobs applied to the landed vendor answers; the
per-symbol loops of a fetch-and-sleep runner become joins against request
tables. Progress lives in a state folder (``state_path``):

* ``universe``      the universe dimension, with the date it was built
* ``ohlcv``         the keyed bar table
* ``ledger``        ledger entries written by runs (onboarded)
* ``options_cycle`` symbols covered by the options rotation, by cycle number
* ``outcomes``      one outcome per requested symbol and step, in the landed outcome-log layout
* ``analyst_estimates``, ``fundamentals``, ``options``, ``macro``  snapshot stores

A second run on the same day finds nothing new to onboard or store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.operators import bars as B
from pitframe.operators import coverage as C
from pitframe.operators import quality as Q
from pitframe.operators import snapshots as S
from pitframe.operators import universe as U
from pitframe.plans._common import landing, ledger_symbols
from pitframe.plans.bars import bar_store, index_store, ingest_indices, last_days
from pitframe.plans.snapshots import (analyst_store, fundamentals_store, ingest_options, option_store,
                                      snapshot_analyst, snapshot_fundamentals)
from pitframe.plans.universe import universe_of
from pitframe.plans.vintages import load_macro_batches, macro_store
from pitframe.session import scratch_path
from pitframe.sources.arrivals import Arrivals
from pitframe.sources.landed import LANDED_SCHEMAS, landed_path
from pitframe.sources.stores import read_or_empty

TODAY = _dt.date(2026, 12, 31)
BATCH_SIZE = 50
HISTORY_YEARS = 10
UNIVERSE_MAX_AGE_DAYS = 90

SUMMARY_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("symbols", T.LongType()),
    T.StructField("succeeded", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("detail", T.StringType()),
])
_UNIVERSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market_value", T.DoubleType()),
    T.StructField("index", T.StringType()),
    T.StructField("date_added", T.DateType()),
    T.StructField("date_removed", T.DateType()),
    T.StructField("built_on", T.DateType()),
])
_LEDGER_SCHEMA = LANDED_SCHEMAS["ledger_entries"]
_OUTCOME_SCHEMA = LANDED_SCHEMAS["fetch_outcomes"]


def _stored_universe(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, _UNIVERSE_SCHEMA)


def current_universe(spark: SparkSession, files: DataFrame, registry: DataFrame, path: str, today: _dt.date,
                     max_age_days: int = UNIVERSE_MAX_AGE_DAYS) -> tuple[DataFrame, bool]:
    """The universe, rebuilt from the holdings files when missing or older than ``max_age_days``.

    Each build goes to a new folder below ``path`` named by its date, so the
    universe being read is never overwritten; one built today is always kept.
    """
    stored = _stored_universe(spark, f"{path}/*")
    newest = stored.agg(F.max("built_on")).first()[0]
    if newest is not None and (today - newest).days < max(max_age_days, 1):
        return stored.where(F.col("built_on") == F.lit(newest)).drop("built_on"), False
    fresh = universe_of(files.where(F.col("as_of") <= F.lit(today)), registry).select(*U.UNIVERSE_COLUMNS)
    fresh.withColumn("built_on", F.lit(today)).write.mode("errorifexists").parquet(f"{path}/built={today.isoformat()}")
    return _stored_universe(spark, f"{path}/built={today.isoformat()}").drop("built_on"), True


def _summary(step: str, df: DataFrame, ok: F.Column, rows: F.Column, detail: str = "") -> DataFrame:
    return df.agg(F.lit(step).alias("step"), F.count(F.lit(1)).cast("bigint").alias("symbols"),
                  F.count_if(ok).cast("bigint").alias("succeeded"),
                  F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("rows_written"),
                  F.lit(detail).alias("detail"))


def _outcome_log(outcomes: DataFrame, run_id: str, data_type: str, started: _dt.datetime, seq0: int) -> DataFrame:
    """Per-symbol outcomes in the landed outcome-log layout, numbered after ``seq0``."""
    finished = _dt.datetime.now(_dt.timezone.utc)
    numbered = C.positions_at_scale(outcomes, "symbol", name="_pos")
    return numbered.select(
        (F.lit(seq0) + F.col("_pos")).cast("bigint").alias("seq"), F.lit(run_id).alias("run_id"),
        F.lit(data_type).alias("data_type"), "symbol", "success", F.col("rows_written").cast("bigint"),
        F.when(~F.col("success"), F.lit("No data returned")).alias("reason"),
        F.lit(finished).cast("timestamp").alias("ts"), F.lit(started).cast("timestamp").alias("run_started_at"),
        F.lit(finished).cast("timestamp").alias("run_finished_at"))


def next_options_batch(spark: SparkSession, funds: DataFrame, members: DataFrame, ledger: DataFrame, cycle_path: str,
                       n: int, today: _dt.date) -> DataFrame:
    """The next ``n`` symbols of the options rotation, which are marked as covered at ``cycle_path``.

    Only the current cycle's marks count, so a new cycle starts afresh. The first run
    takes over what the landed ``options_cycle`` ledger has covered as marks of cycle 1.
    """
    marks = read_or_empty(spark, cycle_path, "cycle int, symbol string, entered_on date")
    cycle = marks.agg(F.max("cycle")).first()[0]
    if cycle is None:
        (ledger_symbols(ledger, "options_cycle").select(F.lit(1).alias("cycle"), "symbol", F.lit(today).alias("entered_on"))
         .write.mode("append").parquet(cycle_path))
        marks, cycle = read_or_empty(spark, cycle_path, "cycle int, symbol string, entered_on date"), 1
    covered = marks.where(F.col("cycle") == cycle).select("symbol", F.lit("options_cycle").alias("ledger"), "entered_on")
    batch, _ = C.rotation_batch(funds, members, covered, n)
    batch = batch.checkpoint(eager=True)
    afresh = not batch.join(ledger_symbols(covered, "options_cycle"), "symbol", "left_semi").isEmpty()
    (batch.select(F.lit(cycle + afresh).cast("int").alias("cycle"), "symbol", F.lit(today).alias("entered_on"))
     .write.mode("append").parquet(cycle_path))
    return batch


def run_daily(spark: SparkSession, root: str, state_path: str, today: _dt.date = TODAY,
              batch_size: int | None = BATCH_SIZE, history_years: int = HISTORY_YEARS,
              universe_max_age_days: int = UNIVERSE_MAX_AGE_DAYS, snapshots: bool = True, options: bool = True,
              macro: bool = True, options_batch: int = BATCH_SIZE) -> DataFrame:
    """Run every daily step against the state in ``state_path``; returns one summary row per step."""
    land = landing(spark, root)
    started = _dt.datetime.now(_dt.timezone.utc)
    run_tag = f"daily-{today.isoformat()}-{started.strftime('%H%M%S%f')}"
    registry = land.fund_registry
    universe, refreshed = current_universe(spark, land.holding_files, registry, f"{state_path}/universe", today,
                                           universe_max_age_days)
    universe = universe.checkpoint(eager=True)
    ledger_path, outcomes_path = f"{state_path}/ledger", f"{state_path}/outcomes"
    ledger = land.ledger_entries.unionByName(read_or_empty(spark, ledger_path, _LEDGER_SCHEMA))
    log = land.fetch_outcomes.unionByName(read_or_empty(spark, outcomes_path, _OUTCOME_SCHEMA))
    quarantined = Q.quarantined_symbols(Q.failure_streaks(log)).checkpoint(eager=True)
    parts = [universe.agg(F.lit("universe").alias("step"), F.count(F.lit(1)).cast("bigint").alias("symbols"),
                          F.count(F.lit(1)).cast("bigint").alias("succeeded"),
                          F.lit(0).cast("bigint").alias("rows_written"),
                          F.lit("refreshed" if refreshed else "kept").alias("detail"))]

    # Bars: onboard pending symbols with full history, update the onboarded ones from their own watermark.
    onboard = C.onboard_candidates(universe, ledger, quarantined, registry, batch_size).select("symbol")
    update = C.update_candidates(universe, ledger, quarantined, today).join(onboard, "symbol", "left_anti")
    requests = (onboard.withColumn("mode", F.lit("onboard"))
                .unionByName(update.withColumn("mode", F.lit("update")))).checkpoint(eager=True)
    store = bar_store(spark, f"{state_path}/ohlcv")
    marks = B.bar_watermarks(requests, last_days(store), today, history_years)
    lo_history, _ = B.history_bounds(today, history_years)
    bounds = requests.join(marks.select("symbol", "resume_from"), "symbol", "left").select(
        "symbol",
        F.when(F.col("mode") == "onboard", lo_history).otherwise(F.col("resume_from")).alias("lo"),
        # History requests exclude today; incremental ones include it.
        F.when(F.col("mode") == "onboard", F.date_sub(F.lit(today), 1)).otherwise(F.lit(today)).alias("hi"))
    fetched = B.bars_for_requests(B.normalize_bars(land.price_bars, keep=["landed_at", "source_file"]), bounds)
    added = store.insert(fetched.withColumn("year", F.year("date")), B.landing_order())
    written = added.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_written"))
    bar_outcomes = (requests.join(written, "symbol", "left")
                    .select("symbol", "mode", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))
                    .withColumn("success", (F.col("mode") == "update") | (F.col("rows_written") > 0))
                    .checkpoint(eager=True))
    onboarded_now = bar_outcomes.where((F.col("mode") == "onboard") & F.col("success")).select("symbol")
    onboarded_now.select("symbol", F.lit("onboarded").alias("ledger"), F.lit(today).alias("entered_on")) \
        .write.mode("append").parquet(ledger_path)
    seq0 = log.agg(F.max("seq")).first()[0] or 0

    def record(step: str, data_type: str, outcomes: DataFrame) -> None:
        """Summarise one step and append its per-symbol outcomes to the outcome log."""
        outcomes = outcomes.checkpoint(eager=True)
        parts.append(_summary(step, outcomes, F.col("success"), F.col("rows_written")))
        log_outcomes(data_type, outcomes)

    def log_outcomes(data_type: str, outcomes: DataFrame) -> None:
        nonlocal seq0
        _outcome_log(outcomes, f"{run_tag}-{data_type}", data_type, started, seq0) \
            .write.mode("append").parquet(outcomes_path)
        seq0 += outcomes.count()

    for mode, data_type in (("onboard", "ohlcv_onboard"), ("update", "ohlcv")):
        record(mode, data_type, bar_outcomes.where(F.col("mode") == mode).drop("mode"))

    def outcomes_of(requested: DataFrame, usable: DataFrame, written: DataFrame) -> DataFrame:
        """One outcome per requested symbol: success when usable data arrived, rows it stored."""
        return (requested.select("symbol").distinct()
                .join(usable.select("symbol").distinct().withColumn("_usable", F.lit(True)), "symbol", "left")
                .join(written, "symbol", "left")
                .select("symbol", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                        F.coalesce("_usable", F.lit(False)).alias("success")))

    onboarded = ledger_symbols(land.ledger_entries.unionByName(read_or_empty(spark, ledger_path, _LEDGER_SCHEMA)),
                               "onboarded").checkpoint(eager=True)
    if snapshots:
        equities = onboarded.join(registry.select("symbol"), "symbol", "left_anti")
        quotes = land.quote_payloads.join(equities, "symbol", "left_semi")
        _, per_symbol = snapshot_analyst(quotes, registry, analyst_store(spark, f"{state_path}/analyst_estimates"))
        record("analyst_estimates", "analyst_estimates",
               outcomes_of(equities, S.analyst_extract(quotes),
                           per_symbol.select("symbol", F.col("saved").alias("rows_written"))))
        probes = quotes.select("symbol", S.utc_date("collected_at").alias("collected_on"))
        filing_dates = S.filing_as_of(probes, S.cik_map(land.ticker_map), S.filings_flatten(land.filing_payloads))
        added_f = snapshot_fundamentals(quotes, registry, filing_dates,
                                        fundamentals_store(spark, f"{state_path}/fundamentals"))
        record("fundamentals", "fundamentals",
               outcomes_of(equities, S.fundamentals_extract(quotes),
                           added_f.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_written"))))
    if options:
        funds = registry.join(onboarded, "symbol", "left_semi").select("symbol", "priority")
        members = U.index_members(universe, onboarded)
        batch = next_options_batch(spark, funds, members, land.ledger_entries, f"{state_path}/options_cycle",
                                   options_batch, today)
        chains = land.option_chains.join(batch.select("symbol"), "symbol", "left_semi")
        added_o = ingest_options(chains, option_store(spark, f"{state_path}/options"))
        record("options", "options",
               outcomes_of(batch, S.flatten_options(chains),
                           added_o.select("symbol", F.col("contracts_added").alias("rows_written"))))
    index_raw = land.index_bars
    index_outcomes = ingest_indices(index_raw, index_raw.select("symbol").distinct(),
                                    index_store(spark, f"{state_path}/indices"), today, history_years)
    record("indices", "indices", index_outcomes.select("symbol", "rows_written", "success"))
    if macro:
        extracts = Arrivals(spark, landed_path(root, "vintage_obs"), f"{state_path}/macro-files")
        loaded = load_macro_batches(macro_store(spark, f"{state_path}/macro"), extracts.read(LANDED_SCHEMAS["vintage_obs"]),
                                    land.series_registry)
        extracts.mark_read()
        parts.append(loaded.agg(F.lit("macro").alias("step"),
                                F.count_distinct("series_id").cast("bigint").alias("symbols"),
                                F.count_distinct(F.when(F.col("rows_added") > 0, F.col("series_id")))
                                .cast("bigint").alias("succeeded"),
                                F.coalesce(F.sum("rows_added"), F.lit(0)).cast("bigint").alias("rows_written"),
                                F.format_string("%d revisions", F.coalesce(F.sum("revisions"), F.lit(0)))
                                .alias("detail")))
        per_series = loaded.groupBy(F.col("series_id").alias("symbol")).agg(F.sum("rows_added").alias("rows_written"))
        log_outcomes("macro", per_series.withColumn("success", F.lit(True)).checkpoint(eager=True))
    after = ledger.unionByName(read_or_empty(spark, ledger_path, _LEDGER_SCHEMA))
    progress = C.coverage_progress(universe, after, quarantined, batch_size)
    parts.append(progress.select(
        F.lit("progress").alias("step"), F.col("universe").alias("symbols"), F.col("onboarded").alias("succeeded"),
        F.lit(0).cast("bigint").alias("rows_written"),
        F.format_string("%d remaining, %d quarantined, %s runs left", "remaining", "quarantined",
                        F.coalesce(F.col("runs_left").cast("string"), F.lit("unbounded"))).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SUMMARY_SCHEMA.fieldNames()).checkpoint(eager=True)


def daily_run(spark: SparkSession, root: str, today: _dt.date = TODAY, state_path: str | None = None,
              batch_size: int | None = BATCH_SIZE) -> DataFrame:
    return run_daily(spark, root, state_path or scratch_path(spark, "daily-run"), today, batch_size)
