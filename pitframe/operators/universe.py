"""Survivorship-free security universe built from holdings snapshots.

Holdings lines are cleaned, merged across the two indices per snapshot date,
completed with the fixed fund registry, and applied in date order: a symbol is
added the first time it is seen, keeps its add date, takes the latest
attributes, and is stamped removed on the first snapshot that lacks it (a
rejoin clears the stamp). Applying snapshots one at a time is a fold; here it
is expressed with per-symbol aggregates over all snapshots, which gives the same
universe in a single pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitframe.functions import nan_to_null
from pitframe.operators.coverage import positions, positions_at_scale

# Vendor tickers of class shares written without the class separator, and their
# corrected symbols.
SYMBOL_CORRECTIONS = {"BRKB": "BRK-B", "BFB": "BF-B", "GEFB": "GEF-B", "CRDA": "CRD-A", "MOGA": "MOG-A"}
# Holdings whose name contains one of these whole words are not common stock.
NON_EQUITY_WORDS = ["CVR", "RIGHT", "RIGHTS", "ESCROW", "WARRANT"]
JUNK_TICKERS = ["-", "", "CASH"]
BOTH_INDICES = "SP500,RUT2000"
FUND_LABELS = {"sector": "SECTOR_ETF", "broad": "BROAD_ETF"}
UNIVERSE_COLUMNS = ["symbol", "name", "market_value", "index", "date_added", "date_removed"]


def clean_holdings(lines: DataFrame) -> DataFrame:
    """Drop junk and non-equity lines, correct symbols, parse market values.

    Dropped: null, ``-``, empty and ``CASH`` tickers (exact); lines whose asset
    class is not ``Equity`` when the file has that column; names containing a
    non-equity word (whole word, any case; null names stay). ``$1,234.50`` parses
    to 1234.5; unparseable or empty values are null.
    """
    corrections = F.create_map(*[F.lit(x) for kv in SYMBOL_CORRECTIONS.items() for x in kv])
    words = r"(?i)\b(" + "|".join(NON_EQUITY_WORDS) + r")\b"
    has_ac = F.col("has_asset_class") if "has_asset_class" in lines.columns else F.lit(True)
    keep = (F.col("ticker").isNotNull() & ~F.col("ticker").isin(JUNK_TICKERS)
            & (~has_ac | F.coalesce(F.col("asset_class") == "Equity", F.lit(False)))
            & ~F.coalesce(F.col("name").rlike(words), F.lit(False)))
    value = nan_to_null(F.regexp_replace("market_value_text", r"[$,]", "").try_cast("double"))
    return lines.where(keep).select(
        "file_name", "as_of", "line_no",
        F.coalesce(F.try_element_at(corrections, F.col("ticker")), F.col("ticker")).alias("symbol"),
        "name", value.alias("market_value"), F.col("index_label").alias("index"))


def merge_holdings(clean: DataFrame) -> DataFrame:
    """One row per (as_of, symbol) across both indices.

    The largest value; the first non-null name by descending value (nulls last,
    then the smaller name); ``SP500,RUT2000`` when the symbol is in both indices.
    """
    name_key = F.when(F.col("name").isNotNull(),
                      F.struct(F.col("market_value").isNull().alias("n"), (-F.col("market_value")).alias("v"),
                               F.col("name").alias("name")))
    merged = clean.groupBy("as_of", "symbol").agg(
        F.max("market_value").alias("market_value"),
        F.min(name_key).alias("_name"),
        F.bool_or(F.col("index") == "SP500").alias("_sp"),
        F.bool_or(F.col("index") == "RUT2000").alias("_rut"),
        F.max("index").alias("_label"))
    return merged.select(
        "as_of", "symbol", F.col("_name.name").alias("name"), "market_value",
        F.when(F.col("_sp") & F.col("_rut"), F.lit(BOTH_INDICES)).otherwise(F.col("_label")).alias("index"))


def fund_rows(registry: DataFrame) -> DataFrame:
    label = F.when(F.col("kind") == "sector", F.lit(FUND_LABELS["sector"])).otherwise(F.lit(FUND_LABELS["broad"]))
    return registry.select("symbol", F.col("fund_name").alias("name"),
                           F.lit(None).cast("double").alias("market_value"), label.alias("index"))


def inject_funds(merged: DataFrame, snapshot_dates: DataFrame, registry: DataFrame) -> DataFrame:
    """Add every registry fund missing from a snapshot, with null value and a fund label.

    Every fund gets a candidate row per snapshot date (the dates are a scalar
    subquery: one per landed snapshot, exploded per fund, no join); per
    (date, symbol) a merged holding wins over a fund candidate. The merged
    holdings are read once. Present symbols are unchanged; applying it twice
    changes nothing.
    """
    all_dates = snapshot_dates.agg(F.sort_array(F.collect_set("as_of"))).scalar()
    attrs = ["name", "market_value", "index"]
    funds = fund_rows(registry).select(F.explode(all_dates).alias("as_of"), "symbol", *attrs,
                                       F.lit(1).alias("_src"))
    both = merged.select("as_of", "symbol", *attrs, F.lit(0).alias("_src")).unionByName(funds)
    first = both.groupBy("as_of", "symbol").agg(F.min_by(F.struct(*attrs), "_src").alias("_r"))
    return first.select("as_of", "symbol", *[F.col(f"_r.{a}").alias(a) for a in attrs])


def apply_snapshots(snapshots: DataFrame, snapshot_dates: DataFrame | None = None) -> DataFrame:
    """The universe after applying every snapshot in date order.

    Per symbol: first and last snapshot seen and the attributes of the last one.
    A symbol missing from the latest snapshot was removed on the first snapshot
    after its last appearance; snapshot dates are a short list, so the next-date
    lookup is an equi-join against a date -> next date table. ``snapshot_dates``
    (rows with ``as_of``) saves deriving the dates from the snapshots a second time.
    """
    dates = (snapshot_dates if snapshot_dates is not None else snapshots).select("as_of").distinct()
    next_date = dates.withColumn("next_as_of", F.lead("as_of").over(Window.orderBy("as_of")))
    per_symbol = snapshots.groupBy("symbol").agg(
        F.min("as_of").alias("date_added"),
        F.max("as_of").alias("last_seen"),
        F.max_by(F.struct("name", "market_value", "index"), "as_of").alias("_a"))
    out = per_symbol.join(next_date, per_symbol["last_seen"] == next_date["as_of"], "left")
    return out.select("symbol", F.col("_a.name").alias("name"), F.col("_a.market_value").alias("market_value"),
                      F.col("_a.index").alias("index"), "date_added",
                      F.col("next_as_of").alias("date_removed"))


def merge_snapshot(universe: DataFrame, snapshot: DataFrame, as_of: _dt.date) -> DataFrame:
    """The universe after one more snapshot, with what changed for each symbol.

    ``change`` is ``added`` for a new symbol, ``rejoined`` for one that had been removed,
    ``removed`` for a member missing from the snapshot, ``updated`` where name, market value or index differ, else null.
    Merging every snapshot in date order gives what ``apply_snapshots`` gives.
    """
    attributes = ["name", "market_value", "index"]
    old = universe.select("symbol", F.struct(*attributes).alias("old"), "date_added", "date_removed", F.lit(True).alias("known"))
    new = snapshot.select("symbol", F.struct(*attributes).alias("new"), F.lit(True).alias("held"))
    day, held = F.lit(as_of).cast("date"), F.col("held").isNotNull()
    change = (F.when(F.col("known").isNull(), "added").when(held & F.col("date_removed").isNotNull(), "rejoined")
              .when(~held & F.col("date_removed").isNull(), "removed")
              .when(held & ~F.col("old").eqNullSafe(F.col("new")), "updated"))
    now = F.when(held, F.col("new")).otherwise(F.col("old"))
    return old.join(new, "symbol", "full").select(
        "symbol", *(now[a].alias(a) for a in attributes), F.coalesce("date_added", day).alias("date_added"),
        F.when(~held, F.coalesce("date_removed", day)).alias("date_removed"), change.alias("change"))


def universe_order(universe: DataFrame) -> DataFrame:
    """Work priority: market value descending (nulls last), then symbol."""
    return positions_at_scale(universe, F.col("market_value").desc_nulls_last(), F.col("symbol").asc(), name="priority")


def universe_summary(universe: DataFrame) -> DataFrame:
    return universe.groupBy("index").agg(F.count(F.lit(1)).alias("symbols"))


def universe_top(universe: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest symbols with rank 1..n (a top-k, not a full sort)."""
    top = universe.orderBy(F.col("market_value").desc_nulls_last(), F.col("symbol").asc()).limit(n)
    return positions(top, F.col("market_value").desc_nulls_last(), F.col("symbol").asc(), name="rank")


def active_on(universe: DataFrame) -> DataFrame:
    return universe.where(F.col("date_removed").isNull())


def index_members(universe: DataFrame | None, onboarded: DataFrame, index_label: str = "SP500",
                  active_only: bool = False) -> DataFrame:
    """Onboarded symbols whose universe label contains ``index_label``, in priority order.

    Removed symbols stay eligible unless ``active_only``. A universe without an ``index`` column makes
    every onboarded universe symbol eligible; without a universe at all, every
    onboarded symbol is, ordered by name.
    """
    symbols = onboarded.select("symbol").distinct()
    if universe is None:
        return positions_at_scale(symbols, "symbol", name="priority").select("symbol", "priority")
    if active_only and "date_removed" in universe.columns:
        universe = universe.where(F.col("date_removed").isNull())
    members = universe.where(F.col("index").contains(index_label)) if "index" in universe.columns else universe
    members = members.join(symbols, "symbol", "left_semi")
    return universe_order(members).select("symbol", "priority")
