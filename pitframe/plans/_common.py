"""Shared pieces of the jobs: landing access and ledger selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitframe.session import prepare
from pitframe.sources.landed import Landing


def landing(spark: SparkSession, root: str) -> Landing:
    return Landing(prepare(spark), root)


def ledger_symbols(ledger: DataFrame, *names: str) -> DataFrame:
    """Distinct symbols with an entry in any of the named ledgers."""
    return ledger.where(F.col("ledger").isin(list(names))).select("symbol").distinct()
