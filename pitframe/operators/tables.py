"""Stored-table specs and the generic keyed-table operators.

A stored table is plain Parquet with a declared schema, a key, a sort order and
an optional ``year`` partition. Writes are first-write-wins: a key that is
already stored is never replaced, and among new rows the first in an explicit
arrival order wins.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six business-time and provenance columns every bitemporal table carries.
BT_COLUMNS = [
    ("period_start_date", T.DateType()),
    ("period_end_date", T.DateType()),
    ("report_date", T.DateType()),
    ("report_time_marker", T.StringType()),
    ("source", T.StringType()),
    ("collected_at", T.TimestampType()),
]
BT_NAMES = [n for n, _ in BT_COLUMNS]

# Report-time markers and vendor source labels.
MARKER_PRE = "pre-market"
MARKER_DURING = "during-hours"
MARKER_POST = "post-market"
SOURCE_PRICES = "yfinance"
SOURCE_MACRO = "fred"
SOURCE_HOLDINGS = "ishares"


@dataclass(frozen=True)
class TableSpec:
    name: str
    data_columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    sort: tuple[str, ...]
    year_partitioned: bool
    bitemporal: bool = True

    @property
    def schema(self) -> T.StructType:
        cols = list(self.data_columns) + (BT_COLUMNS if self.bitemporal else [])
        return T.StructType([T.StructField(n, t) for n, t in cols])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_D, _S, _B, _L, _I = T.DoubleType(), T.StringType(), T.BooleanType(), T.LongType(), T.IntegerType()
_BAR = (("symbol", _S), ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D))

OHLCV = TableSpec("ohlcv", _BAR, ("symbol", "period_start_date"), ("period_start_date", "symbol"), True)
INDICES = TableSpec("indices", _BAR, ("symbol", "period_start_date"), ("period_start_date", "symbol"), False)
FUNDAMENTALS = TableSpec(
    "fundamentals",
    (("symbol", _S), ("market_cap", _D), ("enterprise_value", _D), ("trailing_pe", _D), ("forward_pe", _D),
     ("price_to_book", _D), ("trailing_eps", _D), ("forward_eps", _D), ("total_revenue", _D),
     ("profit_margin", _D), ("report_date_known", _B)),
    ("symbol", "period_start_date"), ("period_start_date", "symbol"), True)
ANALYST_ESTIMATES = TableSpec(
    "analyst_estimates",
    (("symbol", _S), ("analyst_target_mean", _D), ("analyst_target_low", _D), ("analyst_target_high", _D),
     ("analyst_recommendation", _S), ("analyst_count", _L), ("report_date_known", _B)),
    ("symbol", "period_start_date"), ("period_start_date", "symbol"), True)
MACRO = TableSpec(
    "macro",
    (("series_id", _S), ("value", _D), ("valid_to_date", T.DateType()), ("revision_rank", _I),
     ("release_name", _S)),
    ("series_id", "period_start_date", "report_date"), ("period_start_date", "series_id", "report_date"), False)
OPTIONS = TableSpec(
    "options",
    (("symbol", _S), ("expiry", T.DateType()), ("strike", _D), ("option_type", _S), ("last_price", _D),
     ("bid", _D), ("ask", _D), ("volume", _D), ("open_interest", _D), ("implied_vol", _D),
     ("in_the_money", _B)),
    ("symbol", "period_start_date", "expiry", "strike", "option_type"),
    ("period_start_date", "symbol", "expiry", "strike", "option_type"), True)

TABLES = {t.name: t for t in (OHLCV, INDICES, FUNDAMENTALS, ANALYST_ESTIMATES, MACRO, OPTIONS)}


def table_spec(name: str) -> TableSpec:
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return TABLES[name]


class MissingColumnsError(ValueError):
    """Raised when rows lack required time columns; names every missing one."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to a table's schema, in its column order.

    All six time columns must be present (every missing one is named in a single
    error); absent data columns are filled with typed nulls and extra columns are
    dropped.
    """
    if spec.bitemporal:
        missing = [c for c in BT_NAMES if c not in df.columns]
        if missing:
            raise MissingColumnsError(f"missing bitemporal columns: {', '.join(missing)}")
    out = []
    for f in spec.schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        out.append(src.cast(f.dataType).alias(f.name))
    return df.select(*out)


def stamp_bitemporal(df: DataFrame, period: Column | str, source: str, collected_at: Column | str,
                     marker: str = MARKER_POST, report_date: Column | str | None = None) -> DataFrame:
    """Add period start and end (equal), report date, marker, source and collection time."""
    period = F.col(period) if isinstance(period, str) else period
    report = period if report_date is None else (F.col(report_date) if isinstance(report_date, str) else report_date)
    collected = F.col(collected_at) if isinstance(collected_at, str) else collected_at
    return df.withColumns({
        "period_start_date": period.cast("date"),
        "period_end_date": period.cast("date"),
        "report_date": report.cast("date"),
        "report_time_marker": F.lit(marker),
        "source": F.lit(source),
        "collected_at": collected.cast("timestamp"),
    })


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Ordering terms that put nulls after every value (NaN already sorts above numbers)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull().asc(), c.asc()]


def first_by_order(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in an explicit order.

    Unlike ``dropDuplicates``, the winner is defined: ``order`` first, then every
    remaining column, so results never depend on file order or partitioning.
    The ``row_number() == 1`` filter lets Catalyst insert a partial per-key limit
    before the shuffle, so repeated copies are reduced map-side.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*order, *rest)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def null_safe_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Join condition where null equals null, as a key comparison should."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def net_new(incoming: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet (nulls in keys compare equal).

    Repeated stored keys cannot change an anti-join's result, so the stored
    side is only projected to its key, never deduplicated.
    """
    stored_keys = stored.select(*key)
    return incoming.join(stored_keys, null_safe_match(incoming, stored_keys, key), "left_anti")


def with_year(df: DataFrame, date_col: str = "period_start_date") -> DataFrame:
    return df.withColumn("year", F.year(F.col(date_col)))


def table_scan(df: DataFrame, *, date_col: str = "period_start_date", start: _dt.date | str | None = None,
               end: _dt.date | str | None = None, symbols: Sequence[str] | DataFrame | None = None,
               series_ids: Sequence[str] | DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Filter a stored table by inclusive date bounds and id lists, then project.

    ``None`` means no filter and an empty list means no rows. An id filter the
    table has no column for is ignored. Bounds on the date also bound ``year``
    when the table is year-partitioned, which lets Parquet partition pruning work
    (a date predicate alone prunes nothing). Filters apply before the projection.
    """
    out = df
    if start is not None:
        out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
        if "year" in df.columns:
            out = out.where(F.col("year") >= F.year(F.lit(start).cast("date")))
    if end is not None:
        out = out.where(F.col(date_col) <= F.lit(end).cast("date"))
        if "year" in df.columns:
            out = out.where(F.col("year") <= F.year(F.lit(end).cast("date")))
    for col, ids in (("symbol", symbols), ("series_id", series_ids)):
        if ids is None or col not in df.columns:
            continue
        if isinstance(ids, DataFrame):
            id_col = ids.columns[0]
            out = out.join(ids.select(F.col(id_col).alias(col)).distinct(), col, "left_semi")
        else:
            ids = list(ids)
            out = out.where(F.col(col).isin(ids) if ids else F.lit(False))
    if columns is not None:
        out = out.select(*columns)
    return out
