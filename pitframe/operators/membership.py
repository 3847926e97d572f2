"""Index membership spans: parsing raw text rows into typed intervals and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitframe.functions import iso_date

MEMBERSHIP_COLUMNS = ["ticker", "start_date", "end_date"]
LARGE_CAP_INDEX = "SP500"


def parse_membership(raw: DataFrame, index_label: str = LARGE_CAP_INDEX) -> DataFrame:
    """Raw ``ticker, start_date, end_date`` text rows -> (ticker, index, date_added, date_removed).

    Headers and values are trimmed of spaces. Rows with a blank ticker or a start
    that is not an ISO date are dropped; an empty or unparseable end means the
    span is still active (null). Repeated spans stay. A missing column is an error.
    """
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [c for c in MEMBERSHIP_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"membership rows lack column(s): {', '.join(missing)}")
    ticker = F.trim(F.col("ticker"))
    added = iso_date(F.trim(F.col("start_date")))
    return (renamed.select(ticker.alias("ticker"), added.alias("date_added"),
                           iso_date(F.trim(F.col("end_date"))).alias("date_removed"))
            .where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("date_added").isNotNull())
            .select("ticker", F.lit(index_label).alias("index"), "date_added", "date_removed"))


def membership_summary(spans: DataFrame) -> DataFrame:
    """Distinct tickers, spans, active spans (no removal date) and ended spans."""
    return spans.agg(F.count_distinct("ticker").alias("tickers"),
                     F.count(F.lit(1)).alias("spans"),
                     F.count_if(F.col("date_removed").isNull()).alias("active_spans"),
                     F.count_if(F.col("date_removed").isNotNull()).alias("ended_spans"))
