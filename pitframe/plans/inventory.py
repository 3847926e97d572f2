"""All stored tables loaded through their jobs, read back by name, and reconciled with what landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.functions import SENTINEL_END
from pitframe.functions.columns import iso_date, lenient_double, nan_to_null, usable_number
from pitframe.operators import snapshots as S
from pitframe.operators.tables import TABLES
from pitframe.plans import bars, snapshots, vintages
from pitframe.plans._common import landing
from pitframe.session import scratch_path
from pitframe.sources.stores import read_table


def load_tables(spark: SparkSession, root: str, data_dir: str) -> None:
    """Store everything landed in the six declared tables below ``data_dir``; loading twice adds nothing."""
    land = landing(spark, root)
    bars.append_bars(bars.bar_store(spark, f"{data_dir}/ohlcv"), land.price_bars)
    bars.append_index_levels(bars.index_store(spark, f"{data_dir}/indices"), land.index_bars)
    snapshots.fundamentals_snapshot(spark, root, f"{data_dir}/fundamentals")
    snapshots.analyst_snapshot(spark, root, f"{data_dir}/analyst_estimates")
    snapshots.options_append(spark, root, f"{data_dir}/options")
    vintages.macro_update(spark, root, f"{data_dir}/macro")


def store_inventory(spark: SparkSession, root: str, data_dir: str | None = None) -> DataFrame:
    """Rows, ids and dates of every stored table by year; for macro also the vintages that are current."""
    data_dir = data_dir or scratch_path(spark, "store")
    load_tables(spark, root, data_dir)

    def years(name: str) -> DataFrame:
        macro = name == "macro"
        day = F.col("period_start_date")
        is_open = F.count_if(F.col("valid_to_date") == F.lit(SENTINEL_END)) if macro else F.lit(None).cast("bigint")
        return (read_table(spark, data_dir, name).groupBy(F.year(day).alias("year"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct("series_id" if macro else "symbol").alias("id_count"),
                     F.min(day).alias("first_date"), F.max(day).alias("last_date"), is_open.alias("open_rows"))
                .select(F.lit(name).alias("table_name"), "*"))

    return reduce(DataFrame.unionByName, map(years, TABLES))


def landed_rows(land) -> dict[str, DataFrame]:
    """Per stored table, its landed rows as ``record`` with how many they count for and why they can't be stored.

    ``reason`` is null for usable rows. A chain counts for all its contracts.
    """
    funds = land.fund_registry.select("symbol", F.lit(True).alias("is_fund")).distinct()
    quotes = S.parse_quotes(land.quote_payloads).join(funds, "symbol", "left")
    sides = F.coalesce(F.size("calls"), F.lit(0)) + F.coalesce(F.size("puts"), F.lit(0))

    def judged(rows: DataFrame, usable: Column, reason: str, count: Column = F.lit(1), fund: Column | None = None) -> DataFrame:
        why = F.when(~F.coalesce(usable, F.lit(False)), reason)
        if fund is not None:
            why = F.when(fund, "symbol is a fund").otherwise(why)
        return rows.select(F.to_json(F.struct("*")).alias("record"), count.cast("bigint").alias("rows"), why.alias("reason"))

    has_number = lambda name: usable_number(lenient_double(F.col(f"q.{name}")))
    present = lambda name: nan_to_null(name).isNotNull()
    return {
        "ohlcv": judged(land.price_bars, present("Close"), "no close"),
        "indices": judged(land.index_bars, present("Close"), "no close"),
        "fundamentals": judged(quotes, has_number("marketCap"), "no market value", fund=F.col("is_fund")),
        "analyst_estimates": judged(quotes, has_number("targetMeanPrice"), "no mean target", fund=F.col("is_fund")),
        "options": judged(land.option_chains, iso_date("expiry").isNotNull(), "expiry is no date", sides),
        "macro": judged(land.vintage_obs, present("value"), "no value"),
    }


def landing_audit(spark: SparkSession, root: str, data_dir: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """How many landed rows each stored table took, rejected, or had already under the same key.

    Everything landed is stored below ``data_dir`` first. Rows that can't be stored go to ``quarantine_path``, as JSON with the reason.
    """
    data_dir = data_dir or scratch_path(spark, "store")
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    load_tables(spark, root, data_dir)
    counts = []
    for name, rows in landed_rows(landing(spark, root)).items():
        rows.where("reason is not null").write.parquet(f"{quarantine_path}/table_name={name}")
        total = rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("landed"),
                         F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("rows"))), F.lit(0)).alias("rejected"))
        stored = read_table(spark, data_dir, name).agg(F.count("*").alias("stored"))
        counts.append(total.join(stored).select(F.lit(name).alias("table_name"), "landed", "rejected",
                                                (F.col("landed") - F.col("rejected") - F.col("stored")).alias("superseded"), "stored"))
    return reduce(DataFrame.unionByName, counts)
