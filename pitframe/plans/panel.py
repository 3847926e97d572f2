"""The panel that backtests read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.functions import utc_date
from pitframe.operators import vintages as V
from pitframe.operators.panel import add_series_value, known_by_symbol
from pitframe.plans._common import landing
from pitframe.plans.coverage import bars_with_membership
from pitframe.plans.snapshots import filing_dates, stored_analyst, stored_fundamentals

PANEL_SERIES = "POLICYRATED"


def backtest_panel(spark: SparkSession, root: str, series: str = PANEL_SERIES) -> DataFrame:
    """Every stored bar with the membership, fundamentals, estimate and ``series`` value known on its day.

    Fundamentals count from the day on which they were both reported and collected, so
    figures that were filed earlier but collected later never reach an earlier bar.
    """
    land = landing(spark, root)
    fundamentals = stored_fundamentals(land.quote_payloads, land.fund_registry, filing_dates(land)).select(
        "symbol", F.greatest("period_start_date", utc_date("collected_at")).alias("known_on"),
        F.struct("period_start_date", "market_cap", "trailing_pe").alias("fact"))
    estimates = stored_analyst(land.quote_payloads, land.fund_registry).select(
        "symbol", F.col("report_date").alias("known_on"), F.struct("report_date", "analyst_target_mean").alias("fact"))
    panel = known_by_symbol(bars_with_membership(spark, root), {"fundamentals": fundamentals, "estimate": estimates})
    vintages = V.clean_vintages(land.vintage_obs.where(F.col("series_id") == series))
    return add_series_value(panel, vintages).select(
        "symbol", "date", "close", "in_index", "fundamentals.market_cap", "fundamentals.trailing_pe",
        "estimate.analyst_target_mean", "macro_value")
