"""Snapshots: option chains, quote payloads (fundamentals and analyst consensus) and filings.

Vendor payloads are parsed with built-in JSON and array expressions. JSON
numbers are read as text and cast leniently, because the vendor sends some
numbers as strings, and NaN becomes null at the source.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.functions import iso_date, lenient_double, lenient_long, nan_to_null, shortest_decimal_text, \
    usable_number, utc_date
from pitframe.operators.tables import MARKER_POST

# ---------------------------------------------------------------- option chains

CONTRACT_KEY = ["symbol", "snapshot_date", "expiry", "strike", "option_type"]
OPTION_COLUMNS = ["symbol", "snapshot_date", "expiry", "strike", "option_type", "last_price", "bid", "ask",
                  "volume", "open_interest", "implied_vol", "in_the_money"]
OPTION_STORE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("expiry", T.DateType()), T.StructField("strike", T.DoubleType()),
    T.StructField("option_type", T.StringType()), T.StructField("last_price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("open_interest", T.DoubleType()),
    T.StructField("implied_vol", T.DoubleType()), T.StructField("in_the_money", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
])
MAX_EXPIRIES = 4


def _valid_expiry(chains: DataFrame) -> DataFrame:
    return chains.withColumn("expiry_date", iso_date("expiry")).where(F.col("expiry_date").isNotNull())


def nearest_expiries(chains: DataFrame, n: int = MAX_EXPIRIES) -> DataFrame:
    """The ``n`` earliest distinct valid expiries per (symbol, snapshot_date), ranked 1..n.

    Vendor row order does not matter. The rank filter lets Catalyst apply a
    per-group limit before the shuffle.
    """
    exp = _valid_expiry(chains).select("symbol", "snapshot_date", F.col("expiry_date").alias("expiry")).distinct()
    rank = F.dense_rank().over(Window.partitionBy("symbol", "snapshot_date").orderBy("expiry"))
    return exp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def flatten_options(chains: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per contract of every chain with a valid ISO expiry, with its side.

    Calls and puts are tagged and concatenated into one array, so each chain row
    is exploded once; null or empty sides give nothing; NaN becomes null;
    repeated contracts stay.
    """
    side_type = chains.schema["calls"].dataType

    def tagged(col: str, side: str) -> Column:
        arr = F.coalesce(F.col(col), F.array().cast(side_type))
        return F.transform(arr, lambda c: F.struct(c.alias("c"), F.lit(side).alias("side")))

    rows = _valid_expiry(chains).select(
        "symbol", "snapshot_date", F.col("expiry_date").alias("expiry"), *keep,
        F.explode(F.concat(tagged("calls", "call"), tagged("puts", "put"))).alias("_k"))
    c = F.col("_k.c")
    return rows.select(
        "snapshot_date", "symbol", "expiry",
        nan_to_null(c["strike"]).alias("strike"),
        F.col("_k.side").alias("option_type"),
        nan_to_null(c["lastPrice"]).alias("last_price"),
        nan_to_null(c["bid"]).alias("bid"),
        nan_to_null(c["ask"]).alias("ask"),
        nan_to_null(c["volume"]).alias("volume"),
        nan_to_null(c["openInterest"]).alias("open_interest"),
        nan_to_null(c["impliedVolatility"]).alias("implied_vol"),
        c["inTheMoney"].alias("in_the_money"),
        *keep)


def options_arrival_order() -> list[Column]:
    """Contracts land in chain landing order, then the smaller last price (nulls last)."""
    return [F.col("landed_at").asc(), F.col("last_price").isNull().asc(), F.col("last_price").asc()]


def options_summary(options: DataFrame) -> DataFrame:
    """Per symbol: stored contracts and distinct expiries."""
    return options.groupBy("symbol").agg(F.count(F.lit(1)).alias("contracts"),
                                         F.count_distinct("expiry").alias("expiries"))


# ---------------------------------------------------------------- quote payloads

# Vendor quote keys and the stored fundamentals columns they fill, in table order.
FUNDAMENTAL_FIELDS = [
    ("marketCap", "market_cap"), ("enterpriseValue", "enterprise_value"), ("trailingPE", "trailing_pe"),
    ("forwardPE", "forward_pe"), ("priceToBook", "price_to_book"), ("trailingEps", "trailing_eps"),
    ("forwardEps", "forward_eps"), ("totalRevenue", "total_revenue"), ("profitMargins", "profit_margin"),
]
ANALYST_FIELDS = [
    ("targetMeanPrice", "analyst_target_mean"), ("targetLowPrice", "analyst_target_low"),
    ("targetHighPrice", "analyst_target_high"),
]
_QUOTE_KEYS = [k for k, _ in FUNDAMENTAL_FIELDS + ANALYST_FIELDS] + ["recommendationMean", "numberOfAnalystOpinions"]
# Every key is read as text: the vendor sends numbers both as JSON numbers and as strings.
QUOTE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in _QUOTE_KEYS])


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows with the parsed payload in ``q`` (null when the JSON does not parse)."""
    return quotes.withColumn("q", F.from_json("payload", QUOTE_SCHEMA, {"mode": "PERMISSIVE"}))


def fundamentals_extract(quotes: DataFrame) -> DataFrame:
    """The nine fundamental measures of every payload with a usable market cap.

    Absent, null, NaN or non-numeric measures are null; a missing or zero market
    cap drops the record. ``collected_on`` is the UTC date of collection.
    """
    q = parse_quotes(quotes)
    measures = [lenient_double(F.col("q")[k]).alias(name) for k, name in FUNDAMENTAL_FIELDS]
    return (q.where(usable_number(lenient_double(F.col("q.marketCap"))))
            .select("symbol", utc_date("collected_at").alias("collected_on"), *measures, "collected_at"))


def analyst_extract(quotes: DataFrame) -> DataFrame:
    """Analyst consensus of every payload with a usable mean target, dated by collection.

    The recommendation is kept as its shortest decimal text (``'1.8'``) and the
    analyst count as an integer. Every business date is the collection date and
    ``report_date_known`` is false: the vendor does not say when the consensus formed.
    """
    q = parse_quotes(quotes)
    on = utc_date("collected_at")
    return (q.where(usable_number(lenient_double(F.col("q.targetMeanPrice"))))
            .select("symbol",
                    *[lenient_double(F.col("q")[k]).alias(name) for k, name in ANALYST_FIELDS],
                    shortest_decimal_text(F.col("q.recommendationMean")).alias("analyst_recommendation"),
                    lenient_long(F.col("q.numberOfAnalystOpinions")).alias("analyst_count"),
                    F.lit(False).alias("report_date_known"),
                    on.alias("period_start_date"), on.alias("period_end_date"), on.alias("report_date"),
                    F.lit(MARKER_POST).alias("report_time_marker"),
                    "collected_at"))


def latest_as_of(snapshots: DataFrame, d: _dt.date | str, key: str = "symbol",
                 date_col: str = "report_date") -> DataFrame:
    """Per key, the row with the latest ``date_col`` on or before ``d`` (a point-in-time read).

    A per-key partial aggregate (max of a struct led by the date), not a window.
    """
    cols = [c for c in snapshots.columns if c not in (key, date_col)]
    known = snapshots.where(F.col(date_col) <= F.lit(d).cast("date"))
    latest = known.groupBy(key).agg(F.max(F.struct(date_col, *cols)).alias("_l"))
    return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in [date_col] + cols])


# ---------------------------------------------------------------- filings

REPORT_FORMS = ["10-K", "10-Q"]
FILINGS_SCHEMA = ("filings struct<recent: struct<accessionNumber: array<string>, form: array<string>, "
                  "filingDate: array<string>>>")


def cik_map(ticker_map: DataFrame) -> DataFrame:
    """Upper-case ticker -> company id (and its ten-digit form); the last listed entry wins."""
    return (ticker_map.where(F.col("ticker").isNotNull() & F.col("cik_str").isNotNull())
            .groupBy(F.upper("ticker").alias("ticker_key"))
            .agg(F.max_by("cik_str", "entry").alias("cik"))
            .withColumn("cik10", F.format_string("%010d", F.col("cik"))))


def filings_flatten(payloads: DataFrame) -> DataFrame:
    """Annual and quarterly report filings, one row per distinct (cik, form, filing_date).

    ``form`` and ``filingDate`` are parallel arrays, paired up to the shorter
    length. Only exactly ``10-K`` and ``10-Q`` with a valid ISO date are kept;
    payloads that do not parse or lack the arrays give no rows.
    """
    recent = F.from_json("payload", FILINGS_SCHEMA)["filings"]["recent"]
    rows = payloads.select("cik", recent["form"].alias("f"), recent["filingDate"].alias("d"))
    n = F.least(F.size("f"), F.size("d"))
    paired = rows.select("cik", n.alias("n"), F.posexplode(F.arrays_zip("f", "d")).alias("pos", "z"))
    return (paired.where(F.col("pos") < F.col("n"))
            .select("cik", F.col("z.f").alias("form"), iso_date(F.col("z.d")).alias("filing_date"))
            .where(F.col("form").isin(REPORT_FORMS) & F.col("filing_date").isNotNull())
            .distinct())


def filing_as_of(probes: DataFrame, ciks: DataFrame, filings: DataFrame) -> DataFrame:
    """Backward as-of join: for each (symbol, collected_on) probe, the latest filing on or before it.

    The symbol is upper-cased and looked up in the ticker map. Probes and filings
    are unioned per company and a running ``last(filing_date, ignorenulls)``
    carries the latest filing forward; filings sort before probes on the same
    day, so a filing on the probe date qualifies. This is one sort per company,
    not a probes x filings range join. No match (or no known company) gives null.
    """
    p = (probes.select("symbol", "collected_on").distinct()
         .join(ciks.select("ticker_key", "cik"), F.upper(F.col("symbol")) == F.col("ticker_key"), "left")
         .drop("ticker_key"))
    known = p.where(F.col("cik").isNotNull())
    events = (known.select("cik", "symbol", F.col("collected_on").alias("d"), F.lit(1).alias("kind"),
                           F.lit(None).cast("date").alias("filing_date"))
              .unionByName(filings.select("cik", F.lit(None).cast("string").alias("symbol"),
                                          F.col("filing_date").alias("d"), F.lit(0).alias("kind"),
                                          "filing_date").distinct()))
    w = (Window.partitionBy("cik").orderBy("d", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (events.withColumn("asof", F.last("filing_date", ignorenulls=True).over(w))
               .where(F.col("kind") == 1)
               .select("symbol", F.col("d").alias("collected_on"), "cik", F.col("asof").alias("filing_date")))
    unknown = p.where(F.col("cik").isNull()).select("symbol", "collected_on", "cik",
                                                    F.lit(None).cast("date").alias("filing_date"))
    return matched.unionByName(unknown)
