"""Coverage of the security universe: gaps to backfill, shallow histories, work lists.

These operators replace per-symbol loops over JSON ledgers with joins against
ledger tables. Symbols compare exactly (case and spaces matter).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARLIEST_TARGET = _dt.date(1995, 1, 3)


def _ledger(ledger: DataFrame, *names: str) -> DataFrame:
    return ledger.where(F.col("ledger").isin(list(names))).select("symbol").distinct()


def backfill_gaps(spans: DataFrame, ledger: DataFrame, landed_symbols: DataFrame) -> DataFrame:
    """Delisted members still to backfill: one (ticker, start, end) per ticker.

    Closed spans collapse to the earliest add and the latest removal; a ticker
    that left and rejoined still qualifies. Tickers already marked done or failed,
    and tickers with any landed bar, are excluded.
    """
    closed = (spans.where(F.col("date_removed").isNotNull())
              .groupBy("ticker").agg(F.min("date_added").alias("start"), F.max("date_removed").alias("end")))
    done = _ledger(ledger, "backfill_done", "backfill_failed").withColumnRenamed("symbol", "ticker")
    have = landed_symbols.select(F.col("symbol").alias("ticker")).distinct()
    return closed.join(done, "ticker", "left_anti").join(have, "ticker", "left_anti")


def history_depth(ledger: DataFrame, bars: DataFrame, earliest_target: _dt.date = EARLIEST_TARGET) -> DataFrame:
    """Onboarded symbols not yet extended, by whether their first bar reaches the target.

    Symbols without any bar are omitted; ``already_deep`` when the first bar is
    on or before ``earliest_target``, else ``needs_fetch``.
    """
    todo = _ledger(ledger, "onboarded").join(_ledger(ledger, "extend_done", "extend_failed"), "symbol", "left_anti")
    first = bars.groupBy("symbol").agg(F.min("date").alias("first_date"))
    return (todo.join(first, "symbol", "inner")
            .withColumn("status", F.when(F.col("first_date") <= F.lit(earliest_target), F.lit("already_deep"))
                        .otherwise(F.lit("needs_fetch"))))


def take_batch(items: DataFrame, order_col: str, batch_size: int | None) -> DataFrame:
    """The first ``batch_size`` items by ``order_col`` with the count left after them.

    ``None`` means no limit and 0 means an empty batch. ``remaining`` is the same on
    every row: total items minus the rows of this batch.
    """
    total = items.count()
    if batch_size is None:
        batch = items
        taken = total
    else:
        batch = items.orderBy(order_col).limit(batch_size)
        taken = min(total, batch_size)
    return batch.withColumn("remaining", F.lit(total - taken).cast("bigint"))


def reconcile(ledger: DataFrame, landed_symbols: DataFrame) -> DataFrame:
    """Ghosts (ledger entry, no data) and orphans (data, no ledger entry)."""
    led = _ledger(ledger, "onboarded").withColumn("_in_ledger", F.lit(True))
    data = landed_symbols.select("symbol").distinct().withColumn("_in_data", F.lit(True))
    both = led.join(data, "symbol", "full_outer")
    return (both.where(F.col("_in_ledger").isNull() | F.col("_in_data").isNull())
            .select("symbol", F.when(F.col("_in_data").isNull(), F.lit("ghost")).otherwise(F.lit("orphan"))
                    .alias("status")))


def repair_ledger(ledger: DataFrame, landed_symbols: DataFrame) -> DataFrame:
    """The onboarding ledger without ghosts: one row per onboarded symbol that has data.

    ``entered_on`` is the earliest entry. Orphans are not added; repairing twice
    gives the same rows.
    """
    data = landed_symbols.select("symbol").distinct()
    return (ledger.where(F.col("ledger") == "onboarded")
            .join(data, "symbol", "left_semi")
            .groupBy("symbol").agg(F.min("entered_on").alias("entered_on")))


def equities_only(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Onboarded symbols split into non-funds and registry funds (with their priority).

    The registry is a fixed list of funds; Spark broadcasts it by its measured size.
    """
    reg = registry.select("symbol", F.col("priority").alias("fund_priority"))
    return (_ledger(ledger, "onboarded").join(reg, "symbol", "left")
            .select("symbol", F.col("fund_priority").isNotNull().alias("is_fund"),
                    F.col("fund_priority").cast("int").alias("fund_priority")))


def positions(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, for lists of bounded length such as one run's batch.

    A single task orders them all; ``positions_at_scale`` numbers whole tables.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def positions_at_scale(df: DataFrame, *order, name: str = "position", kind: str = "int") -> DataFrame:
    """1-based position of every row in a total order, for tables of any length.

    Rows are cut into ranges of the order. Each range numbers its own rows and adds
    how many rows lie in the ranges before it. The ranges are checkpointed, because a
    range computed anew could be cut at another place.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_nth", within).join(starts, "_range")
            .select(*df.columns, (F.col("_start") + F.col("_nth")).cast(kind).alias(name)))


def active_members(universe: DataFrame) -> DataFrame:
    """Universe rows not stamped removed (all rows when the universe has no removal column)."""
    return universe.where(F.col("date_removed").isNull()) if "date_removed" in universe.columns else universe


def update_candidates(universe: DataFrame, ledger: DataFrame, quarantined: DataFrame, today: _dt.date,
                      active_only: bool = False) -> DataFrame:
    """Universe symbols onboarded before ``today``, not onboarded today, not quarantined.

    Removed symbols stay candidates unless ``active_only``.
    """
    if active_only:
        universe = active_members(universe)
    onboarded = ledger.where(F.col("ledger") == "onboarded")
    earlier = onboarded.where(F.col("entered_on") < F.lit(today)).select("symbol")
    today_rows = onboarded.where(F.col("entered_on") == F.lit(today)).select("symbol")
    return (universe.select("symbol").distinct()
            .join(earlier, "symbol", "left_semi")
            .join(today_rows, "symbol", "left_anti")
            .join(quarantined, "symbol", "left_anti"))


def onboard_candidates(universe: DataFrame, ledger: DataFrame, quarantined: DataFrame, registry: DataFrame,
                       n: int | None = 50, active_only: bool = False) -> DataFrame:
    """Next symbols to onboard: pending registry funds by priority, then the ``n`` largest others.

    ``n=0`` gives no stocks and ``None`` no limit. Pending means in the universe,
    not onboarded and not quarantined. Stocks are taken as a top-n, so no task
    sees all of them. Removed symbols stay candidates unless ``active_only``.
    """
    if active_only:
        universe = active_members(universe)
    pending = (universe.select("symbol", "market_value").dropDuplicates(["symbol"])
               .join(_ledger(ledger, "onboarded"), "symbol", "left_anti")
               .join(quarantined, "symbol", "left_anti")
               .join(registry.select("symbol", F.col("priority").alias("_p")), "symbol", "left")
               .select("symbol", F.col("_p").isNotNull().alias("is_fund"), "_p",
                       F.when(F.col("_p").isNull(), F.col("market_value")).alias("_mv")))
    order = [F.col("is_fund").desc(), F.col("_p"), F.col("_mv").desc_nulls_last(), F.col("symbol")]
    if n is None:
        return positions_at_scale(pending, *order).select("symbol", "is_fund", "position")
    pending = pending.checkpoint(eager=True)
    chosen = pending.where("is_fund").unionByName(pending.where("not is_fund").orderBy(*order).limit(n))
    return positions(chosen, *order).select("symbol", "is_fund", "position")


def rotation_order(fund_order: DataFrame, member_order: DataFrame) -> DataFrame:
    """Symbols of the options rotation, each once: funds (``_grp`` 0) by priority, then index members."""
    ordered = (fund_order.select("symbol", F.lit(0).alias("_grp"), F.col("priority").alias("_p"))
               .unionByName(member_order.select("symbol", F.lit(1).alias("_grp"), F.col("priority").alias("_p"))))
    first = ordered.groupBy("symbol").agg(F.min(F.struct("_grp", "_p")).alias("_k"))
    return first.select("symbol", F.col("_k._grp").alias("_grp"), F.col("_k._p").alias("_p"))


def rotation_batch(fund_order: DataFrame, member_order: DataFrame, ledger: DataFrame,
                   n: int = 50) -> tuple[DataFrame, DataFrame]:
    """The next ``n`` symbols of the options cycle and the covered set after this batch.

    Order: onboarded funds by priority, then index members by priority. Symbols
    covered this cycle are skipped; when none is pending the cycle restarts. The
    new covered set is empty once a batch completes the cycle.
    """
    ordered = rotation_order(fund_order, member_order)
    covered = _ledger(ledger, "options_cycle")
    pending = ordered.join(covered, "symbol", "left_anti")
    pending_count = pending.count()
    if pending_count == 0:
        pending, covered = ordered, covered.limit(0)
        pending_count = ordered.count()
    batch = positions(pending.orderBy("_grp", "_p", "symbol").limit(n), "_grp", "_p", "symbol")
    complete = n >= pending_count
    out = batch.select("symbol", "position", F.lit(complete).alias("cycle_complete"))
    new_covered = covered.limit(0) if complete else covered.unionByName(batch.select("symbol")).distinct()
    return out, new_covered


def coverage_progress(universe: DataFrame, ledger: DataFrame, quarantined: DataFrame,
                      batch_size: int | None = 50) -> DataFrame:
    """Universe size, onboarded, quarantined (not onboarded), remaining and runs left."""
    u = universe.select("symbol").distinct()
    flags = (u.join(_ledger(ledger, "onboarded").withColumn("_on", F.lit(True)), "symbol", "left")
              .join(quarantined.distinct().withColumn("_q", F.lit(True)), "symbol", "left"))
    counts = flags.agg(F.count(F.lit(1)).alias("universe"),
                       F.count_if(F.col("_on").isNotNull()).alias("onboarded"),
                       F.count_if(F.col("_q").isNotNull() & F.col("_on").isNull()).alias("quarantined"))
    remaining = F.col("universe") - F.col("onboarded") - F.col("quarantined")
    runs = F.lit(None).cast("bigint") if not batch_size else F.ceil(remaining / F.lit(batch_size)).cast("bigint")
    return counts.select(F.col("universe").cast("bigint"), F.col("onboarded").cast("bigint"),
                         F.col("quarantined").cast("bigint"), remaining.cast("bigint").alias("remaining"),
                         runs.alias("runs_left"))
