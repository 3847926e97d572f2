"""The universe as a CSV interchange file.

Older files may lack ``date_added``, ``index`` or ``date_removed``; reading
supplies the defaults such files imply.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEGACY_DATE_ADDED = _dt.date(2000, 1, 1)
LEGACY_INDEX = "RUT2000"


def write_universe_csv(universe: DataFrame, path: str) -> None:
    """Write one CSV file with a header, keeping the row order given and padded values as they are.

    The universe is a dimension (one row per symbol), so a single ordered file is
    the interchange format; ``coalesce(1)`` keeps the sorted order of the input.
    """
    (universe.withColumn("date_added", F.date_format("date_added", "yyyy-MM-dd"))
     .withColumn("date_removed", F.date_format("date_removed", "yyyy-MM-dd"))
     .coalesce(1).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a universe CSV; absent columns get their legacy defaults; ``file_order`` keeps row order."""
    raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path)).withColumn("file_order", F.monotonically_increasing_id())
    if "symbol" not in raw.columns:
        raise ValueError(f"universe file {path} has no symbol column")
    def col(name, default):
        return F.col(name) if name in raw.columns else default
    return raw.select(
        "symbol",
        col("name", F.lit(None)).cast("string").alias("name"),
        col("market_value", F.lit(None)).try_cast("double").alias("market_value"),
        col("index", F.lit(LEGACY_INDEX)).cast("string").alias("index"),
        F.coalesce(col("date_added", F.lit(None)).try_cast("date"),
                   F.lit(LEGACY_DATE_ADDED) if "date_added" not in raw.columns else F.lit(None).cast("date"))
         .alias("date_added"),
        col("date_removed", F.lit(None)).try_cast("date").alias("date_removed"),
        "file_order")


def universe_symbols(universe_file: DataFrame) -> DataFrame:
    """The symbol list: non-null symbols in file order."""
    return universe_file.where(F.col("symbol").isNotNull()).orderBy("file_order").select("symbol")
