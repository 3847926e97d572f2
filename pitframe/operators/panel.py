"""Point-in-time panels: daily bars with what was known about each symbol and the economy on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_by_symbol(bars: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Add to every bar, per entry of ``facts``, the latest fact of its symbol known on its date.

    ``facts`` maps a column name to rows of (symbol, known_on, fact), where ``fact`` is
    a struct led by the date that makes one fact later than another. Bars and facts are
    ordered together, so each symbol is sorted once however many facts it has. ``bars``
    has one row per symbol and date, so no symbol has more rows than days and facts.
    """
    events = bars.withColumn("is_bar", F.lit(True))
    for name, rows in facts.items():
        events = events.unionByName(rows.select("symbol", F.col("known_on").alias("date"), F.col("fact").alias(name)),
                                    allowMissingColumns=True)
    # The range takes in all rows of the same date: what is learned on a day counts on that day.
    so_far = Window.partitionBy("symbol").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumns({name: F.max(name).over(so_far) for name in facts}).where("is_bar").drop("is_bar")


def latest_value_by_day(vintages: DataFrame) -> DataFrame:
    """(day, value): the latest period's value of one series for every day from its first report to its last one.

    From a period's first report on, one of its vintages is always current. So the
    value known on a day belongs to the largest (period, report date) reported by then.
    """
    reports = vintages.groupBy("report_date").agg(
        F.max(F.struct("period_start_date", "report_date", "value")).alias("newest"))
    by_day = Window.orderBy("report_date")  # one row per day with a report
    steps = reports.select("report_date", F.max("newest").over(by_day).alias("newest"),
                           F.coalesce(F.date_sub(F.lead("report_date").over(by_day), 1), "report_date").alias("until"))
    return steps.select(F.explode(F.sequence("report_date", "until")).alias("day"), F.col("newest.value").alias("value"))


def add_series_value(bars: DataFrame, vintages: DataFrame, name: str = "macro_value") -> DataFrame:
    """Add the latest period's value of one series as known on each bar's date; null before its first report."""
    last_report = vintages.agg(F.max("report_date")).scalar()  # its value holds for all later days
    days = latest_value_by_day(vintages).withColumnRenamed("value", name)
    return (bars.withColumn("day", F.least("date", last_report)).join(days, "day", "left").drop("day"))
