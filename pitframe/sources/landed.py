"""Schemas and readers of the landed (raw) tables.

Every landed table is read with an explicit schema so that a missing or
differently-inferred column fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CONTRACT = T.StructType([
    T.StructField("strike", T.DoubleType()),
    T.StructField("lastPrice", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("openInterest", T.DoubleType()),
    T.StructField("impliedVolatility", T.DoubleType()),
    T.StructField("inTheMoney", T.BooleanType()),
])

LANDED_SCHEMAS: dict[str, str | T.StructType] = {
    "price_bars": (
        "symbol string, ts timestamp, Open double, High double, Low double, Close double, "
        "Volume double, Dividends double, Stock_Splits double, source_file string, landed_at timestamp"
    ),
    "vintage_obs": (
        "series_id string, date date, realtime_start date, value double, extract_id string, landed_at timestamp"
    ),
    "holding_files": "file_name string, index_label string, as_of date, landed_at timestamp, content string",
    "membership_rows": "ticker string, start_date string, end_date string",
    "quote_payloads": "symbol string, collected_at timestamp, payload string",
    "option_chains": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("expiry", T.StringType()),
        T.StructField("calls", T.ArrayType(_CONTRACT)),
        T.StructField("puts", T.ArrayType(_CONTRACT)),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "filing_payloads": "cik bigint, fetched_at timestamp, payload string",
    "ticker_map": "entry bigint, cik_str bigint, ticker string, title string",
    "fetch_outcomes": (
        "seq bigint, run_id string, data_type string, symbol string, success boolean, rows_written bigint, "
        "reason string, ts timestamp, run_started_at timestamp, run_finished_at timestamp"
    ),
    "ledger_entries": "symbol string, ledger string, entered_on date",
    "legacy_fundamentals": (
        "entry bigint, file_name string, as_of date, symbol string, market_cap double, enterprise_value double, "
        "trailing_pe double, forward_pe double, price_to_book double, trailing_eps double, forward_eps double, "
        "total_revenue double, profit_margin double, analyst_target_mean double, analyst_target_low double, "
        "analyst_target_high double, analyst_recommendation string, analyst_count bigint"
    ),
    "fund_registry": "symbol string, kind string, priority int, fund_name string",
    "series_registry": "series_id string, frequency string, lookback_days int, release_name string",
}

LANDED_SCHEMAS["index_bars"] = LANDED_SCHEMAS["price_bars"]
LANDED_SCHEMAS["run_chains"] = LANDED_SCHEMAS["option_chains"]
LANDED_SCHEMAS["run_quotes"] = LANDED_SCHEMAS["quote_payloads"]


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table below ``root`` with its declared schema."""
    if name not in LANDED_SCHEMAS:
        raise KeyError(f"unknown landed table {name!r}")
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(root, name))


class Landing:
    """Lazy access to the landed tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_SCHEMAS:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
