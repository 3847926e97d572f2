"""The options rotation replayed over all landed run days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.operators import coverage as C
from pitframe.operators import snapshots as S
from pitframe.operators import universe as U
from pitframe.plans._common import landing, ledger_symbols
from pitframe.plans.snapshots import append_options, nearest_chains, option_store
from pitframe.plans.universe import universe_of
from pitframe.session import scratch_path
from pitframe.sources.stores import read_or_empty

RUN_LOG = "run_date date, symbol string, cycle int, position int, contracts_added bigint, success boolean"


def rotation_schedule(days: DataFrame, eligible: DataFrame, log: DataFrame, n: int) -> DataFrame:
    """Which symbols the runs of ``days`` take: run_date, symbol, cycle and position.

    The first runs finish the cycle that the log of earlier runs is in: they take the
    eligible symbols (symbol, nth) that it does not list there. All later runs go through whole cycles.
    """
    cycle = log.agg(F.max("cycle")).first()[0] or 1
    covered = log.where(F.col("cycle") == cycle).select("symbol")
    pending = C.positions(eligible.join(covered, "symbol", "left_anti"), "nth", name="place").drop("nth")
    left, whole = (-(-symbols.count() // n) for symbols in (pending, eligible))
    runs = C.positions(days, "run_date", name="run").withColumn("run", F.col("run") - 1)
    later = F.col("run") - left
    cycles = runs.where(later >= 0).select("run_date", (later % max(whole, 1)).alias("batch"),
                                           (F.floor(later / max(whole, 1)) + cycle + 1).cast("int").alias("cycle"))
    current = runs.where(later < 0).select("run_date", F.col("run").alias("batch"), F.lit(cycle).alias("cycle"))
    batch = F.floor((F.col("place") - 1) / n).cast("int").alias("batch")
    position = (F.col("place") - F.col("batch") * n).cast("int").alias("position")
    return (pending.select("symbol", "place", batch).join(current, "batch")
            .unionByName(eligible.select("symbol", F.col("nth").alias("place")).select("symbol", "place", batch).join(cycles, "batch"))
            .select("run_date", "symbol", "cycle", position))


def options_cycle(spark: SparkSession, root: str, n: int = 50, max_expiries: int = S.MAX_EXPIRIES,
                  store_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Store every run day's batch of option chains; each cycle covers every eligible symbol once.

    Runs are logged at ``log_path``. Days found there are not run again, and the symbols that it
    lists for the current cycle are covered. Contracts are counted in the store, so a run that stopped before it was
    logged is logged with them later.
    """
    land = landing(spark, root)
    onboarded = ledger_symbols(land.ledger_entries, "onboarded").checkpoint(eager=True)
    funds = land.fund_registry.join(onboarded, "symbol", "left_semi").select("symbol", "priority")
    members = U.index_members(universe_of(land.holding_files, land.fund_registry), onboarded)
    eligible = C.positions(C.rotation_order(funds, members), "_grp", "_p", "symbol", name="nth").checkpoint(eager=True)
    days = land.run_chains.select(F.col("snapshot_date").alias("run_date")).distinct()
    log_path = log_path or scratch_path(spark, "options-runs")
    log = read_or_empty(spark, log_path, RUN_LOG)
    runs = rotation_schedule(days.join(log, "run_date", "left_anti"), eligible, log, n).checkpoint(eager=True)
    wanted = runs.select("symbol", F.col("run_date").alias("snapshot_date"))
    chains = land.run_chains.join(wanted, ["symbol", "snapshot_date"], "left_semi")
    store = option_store(spark, store_path or scratch_path(spark, "options"))
    append_options(store, nearest_chains(chains, max_expiries))
    counts = (store.read().join(wanted, ["symbol", "snapshot_date"], "left_semi")
              .groupBy("symbol", F.col("snapshot_date").alias("run_date")).agg(F.count(F.lit(1)).alias("added")))
    (runs.join(counts, ["symbol", "run_date"], "left")
     .select("run_date", "symbol", "cycle", "position", F.coalesce("added", F.lit(0)).alias("contracts_added"),
             F.col("added").isNotNull().alias("success"))
     .write.mode("append").parquet(log_path))
    return read_or_empty(spark, log_path, RUN_LOG)
