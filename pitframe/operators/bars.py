"""Daily bars: normalisation, first-write-wins storage order, windows and summaries.

Bars are keyed on (symbol, date) where date is the exchange-local calendar day.
The same key lands again in later files, sometimes with re-adjusted prices; the
first landed copy wins. One hot symbol may carry a large share of all rows, so
nothing here partitions by symbol alone: deduplication partitions by
(symbol, date), and per-symbol figures are partial aggregates (combined map-side).
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.functions import add_years, nan_to_null, ny_date
from pitframe.operators.tables import asc_nulls_last, first_by_order
from pitframe.session import scratch_path

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
BAR_KEY = ["symbol", "date"]

STORED_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


def normalize_bars(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Vendor bars -> (date, symbol, open, high, low, close, volume).

    The date is the New York calendar day of the bar's timestamp; rows without a
    close (null or NaN) are dropped and NaN prices become null. Absent vendor
    columns (e.g. no volume) are filled with nulls. ``keep`` passes extra columns
    through (arrival order for deduplication).
    """
    def price(name: str) -> Column:
        return nan_to_null(F.col(name)) if name in raw.columns else F.lit(None).cast("double")

    return (raw.where(F.col("Close").isNotNull() & ~F.isnan("Close"))
               .select(ny_date("ts").alias("date"), "symbol",
                       price("Open").alias("open"), price("High").alias("high"), price("Low").alias("low"),
                       price("Close").alias("close"), price("Volume").alias("volume"), *keep))


def landing_order() -> list[Column]:
    """Arrival order of landed bars: landing time, then file name, then the smaller close."""
    return [F.col("landed_at").asc(), F.col("source_file").asc(), *asc_nulls_last("close")]


def file_order() -> list[Column]:
    """Consolidation order: the first file name wins, then the smaller close."""
    return [F.col("source_file").asc(), *asc_nulls_last("close")]


def dedup_landed(raw: DataFrame) -> DataFrame:
    """First landed row per (symbol, ts) with every landed column kept."""
    order = [F.col("landed_at").asc(), F.col("source_file").asc(), *asc_nulls_last("Close")]
    return first_by_order(raw, ["symbol", "ts"], order)


def stored_bars(raw: DataFrame) -> DataFrame:
    """The keyed bar table: the first landed normalized row per (symbol, date)."""
    norm = normalize_bars(raw, keep=["landed_at", "source_file"])
    return first_by_order(norm, BAR_KEY, landing_order()).select(*BAR_COLUMNS)


def consolidate(raw: DataFrame) -> DataFrame:
    """Per-symbol files merged: one row per (date, symbol), the first file name wins."""
    norm = normalize_bars(raw, keep=["source_file"])
    return (first_by_order(norm, ["date", "symbol"], file_order())
            .select("date", "symbol", "open", "high", "low", "close", "volume"))


def bars_summary(bars: DataFrame) -> DataFrame:
    """Rows, distinct symbols and distinct trading days of a bar table."""
    return bars.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("symbol").alias("symbols"),
                    F.count_distinct("date").alias("trading_days"))


def bar_watermarks(symbols: DataFrame, bars: DataFrame, today: _dt.date, history_years: int) -> DataFrame:
    """Per symbol, where the next fetch starts.

    With stored bars, the last stored date itself (an inclusive overlap catches
    late corrections); without, ``today`` minus ``history_years`` years.
    """
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    both = symbols.select("symbol").distinct().join(last, "symbol", "left")
    return both.select(
        "symbol", "last_date",
        F.coalesce(F.col("last_date"), add_years(F.lit(today), -history_years)).alias("resume_from"),
        F.when(F.col("last_date").isNull(), F.lit("bootstrap")).otherwise(F.lit("incremental")).alias("mode"))


def history_bounds(today: _dt.date, years: int) -> tuple[Column, Column]:
    """The history window ``[today - years, today)``; today itself is excluded."""
    return add_years(F.lit(today), -years), F.lit(today)


def bars_in_window(bars: DataFrame, lo: Column | None, hi: Column | None, hi_inclusive: bool = False) -> DataFrame:
    """Bars with ``lo <= date`` and ``date < hi`` (or ``<= hi``); a null bound is open.

    The four request forms are this one filter with different bounds: history
    ``[today - N years, today)``, everything ``(None, None)``, incremental
    ``[since, today]`` and range ``[start, end or today]``.
    """
    out = bars
    if lo is not None:
        out = out.where(F.col("date") >= lo)
    if hi is not None:
        out = out.where(F.col("date") <= hi if hi_inclusive else F.col("date") < hi)
    return out


def bars_for_requests(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Bars matching a per-symbol request table (symbol, lo, hi), bounds inclusive, null open.

    A range semi-join: each bar is kept once however many requests cover it.

    The requests are written to the scratch folder first. From the size of the files Spark
    knows that they are few and sends them to the bars, so no task gathers all bars
    of a symbol. The result is spread by symbol and day.
    """
    path = scratch_path(requests.sparkSession, "bar-bounds")
    requests.select(F.col("symbol").alias("_rs"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi")).write.parquet(path)
    r = requests.sparkSession.read.schema("_rs string, _lo date, _hi date").parquet(path)
    cond = ((bars["symbol"] == r["_rs"])
            & (r["_lo"].isNull() | (bars["date"] >= r["_lo"]))
            & (r["_hi"].isNull() | (bars["date"] <= r["_hi"])))
    return bars.join(r, cond, "left_semi").repartition(*BAR_KEY)


def tag_membership(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``in_index``: the bar's date lies in some span of a ticker equal to its symbol.

    Spans are half-open ``[date_added, date_removed)``, open while date_removed is
    null. Each ticker's distinct spans are gathered into one small array (a handful per
    ticker), so the bars meet them in a single equi-join on the symbol: every bar
    is read once and appears once, however many spans overlap.
    """
    per_ticker = spans.groupBy(F.col("ticker").alias("_t")).agg(
        F.collect_set(F.struct(F.col("date_added").alias("a"), F.col("date_removed").alias("r"))).alias("_spans"))
    joined = bars.join(per_ticker, bars["symbol"] == per_ticker["_t"], "left")
    inside = F.exists(F.coalesce(F.col("_spans"), F.array()),
                      lambda s: (F.col("date") >= s["a"]) & (s["r"].isNull() | (F.col("date") < s["r"])))
    return joined.select(*bars.columns, F.coalesce(inside, F.lit(False)).alias("in_index"))
