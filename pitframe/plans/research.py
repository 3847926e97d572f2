"""Jobs that judge stored histories before a backtest trusts them: holes, restated prices, revisions, survivorship, volatility."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitframe.operators import bars as B
from pitframe.operators import membership as M
from pitframe.operators import vintages as V
from pitframe.plans._common import landing
from pitframe.plans.bars import bar_store
from pitframe.plans.snapshots import stored_options
from pitframe.session import scratch_path

TODAY = _dt.date(2026, 12, 31)


def bars_holes(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Runs of trading days that a symbol misses between its first and its last stored bar.

    A day is a trading day if any symbol has a bar on it. The calendar is numbered once;
    two bars of a symbol with a gap in these numbers enclose a hole. Bars come from ``store_path``, or else from all that landed.
    """
    stored = bar_store(spark, store_path).read() if store_path else B.stored_bars(landing(spark, root).price_bars)
    stored = stored.select(*B.BAR_KEY)
    calendar = Window.orderBy("date")  # one row per trading day
    days = stored.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("nth"), F.lag("date").over(calendar).alias("day_before"),
        F.lead("date").over(calendar).alias("day_after"))
    history = Window.partitionBy("symbol").orderBy("nth")
    missing = F.col("nth") - F.lag("nth").over(history) - 1
    return (stored.join(days, "date")
            .select("symbol", F.lag("day_after").over(history).alias("first_missing"), F.col("day_before").alias("last_missing"),
                    missing.cast("bigint").alias("missing_days"))
            .where("missing_days > 0"))


def bars_reload(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Replace all stored bars of symbols that the vendor has re-adjusted by its latest ones.

    A symbol counts as re-adjusted if any stored close differs from the vendor's latest. The corrected bar table,
    with all other symbols as they are, goes to ``out_path``, a new location. Gives the replaced bars with their old close.
    """
    raw = landing(spark, root).price_bars
    rows = B.normalize_bars(raw, keep=["landed_at", "source_file"])
    arrival, prices = ["landed_at", "source_file", "close"], ["open", "high", "low", "close", "volume"]
    keys = rows.groupBy(*B.BAR_KEY).agg(F.min(F.struct(*arrival)).alias("old"),
                                        F.max(F.struct(*arrival, "open", "high", "low", "volume")).alias("new"))
    restated = keys.where(F.col("old.close") != F.col("new.close")).select("symbol").distinct()
    replaced = (keys.join(restated, "symbol", "left_semi")
                .select(*B.BAR_KEY, *(F.col(f"new.{p}").alias(p) for p in prices), F.col("old.close").alias("old_close"))
                .checkpoint(eager=True))
    kept = B.stored_bars(raw).join(replaced.select("symbol").distinct(), "symbol", "left_anti")
    corrected = bar_store(spark, out_path or scratch_path(spark, "ohlcv-reloaded"))
    corrected.append(kept.unionByName(replaced.drop("old_close")).withColumn("year", F.year("date")))
    return replaced


def revision_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far the current values of each macro series are from those first published, and how late these came."""
    periods = V.clean_vintages(landing(spark, root).vintage_obs).groupBy("series_id", "period_start_date").agg(
        F.min_by("value", "report_date").alias("first"), F.max_by("value", "report_date").alias("current"),
        F.min("report_date").alias("published"))
    revision = F.abs(F.col("current") - F.col("first"))
    return periods.groupBy("series_id").agg(
        F.count("*").alias("periods"), F.count_if(F.col("current") != F.col("first")).alias("revised_periods"),
        F.avg(revision).alias("mean_abs_revision"), F.max(revision).alias("max_abs_revision"),
        F.avg(F.datediff("published", "period_start_date")).alias("mean_lag_days"))


def survivorship_bias(spark: SparkSession, root: str, today: _dt.date = TODAY) -> DataFrame:
    """Mean monthly return of the index members of the time, and of those among them that are members today.

    Members of a month are those of the last day before it. A return needs a close in the month and one in the month before.
    """
    land, month = landing(spark, root), lambda day: F.trunc(day, "month")
    today = F.lit(today)
    spans = M.parse_membership(land.membership_rows).where(F.col("date_added") <= today)
    until = F.least(F.coalesce("date_removed", today), today)
    eve = F.last_day("before")
    members = (spans.where(F.col("date_added") <= until)
               .withColumn("before", F.explode(F.sequence(month("date_added"), month(until), F.expr("interval 1 month"))))
               .where((F.col("date_removed").isNull() | (eve < F.col("date_removed"))) & (eve < today))
               .select("ticker", F.date_add(eve, 1).alias("month")).where(F.col("month") <= today).distinct())
    survivors = (spans.where(F.col("date_removed").isNull() | (F.col("date_removed") > today))
                 .select("ticker", F.lit(True).alias("survives")).distinct())
    closes = (B.stored_bars(land.price_bars).where(F.col("date") <= today)
              .groupBy(F.col("symbol").alias("ticker"), month("date").alias("month")).agg(F.max_by("close", "date").alias("close")))
    earlier = closes.select("ticker", F.add_months("month", 1).alias("month"), F.col("close").alias("earlier"))
    returns = closes.join(earlier, ["ticker", "month"]).where("earlier != 0").select(
        "ticker", "month", (F.col("close") / F.col("earlier") - 1).alias("gain"))
    survived = F.when(F.col("survives"), F.col("gain"))
    return (members.join(returns, ["ticker", "month"], "left").join(survivors, "ticker", "left").groupBy("month")
            .agg(F.count("*").alias("members"), F.count("gain").alias("priced"), F.count(survived).alias("survivors"),
                 F.avg("gain").alias("member_return"), F.avg(survived).alias("survivor_return")))


def iv_history(spark: SparkSession, root: str) -> DataFrame:
    """Implied volatility at the money per symbol, day and expiry.

    Stored contracts hold no price of the underlying, so the strike at the money is the one
    whose call and put cost most nearly the same, the smallest among equals.
    """
    contracts = stored_options(landing(spark, root).option_chains).where(
        "strike is not null and last_price is not null and implied_vol is not null")
    expiry = ["symbol", "snapshot_date", "expiry"]
    side = lambda kind, value: F.max(F.when(F.col("option_type") == kind, F.col(value)))
    strikes = contracts.groupBy(*expiry, "strike").agg(
        F.abs(side("call", "last_price") - side("put", "last_price")).alias("apart"),
        ((side("call", "implied_vol") + side("put", "implied_vol")) / 2).alias("vol")).where("apart is not null")
    return (strikes.groupBy(*expiry).agg(F.min(F.struct("apart", "strike", "vol")).alias("atm"))
            .select(*expiry, F.col("atm.strike").alias("atm_strike"), F.col("atm.vol").alias("atm_implied_vol"),
                    F.datediff("expiry", "snapshot_date").alias("days_to_expiry")))
