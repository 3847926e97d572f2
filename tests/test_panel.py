"""Point-in-time facts beside bars, and positions of tables that many tasks order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitframe.operators.coverage import positions, positions_at_scale
from pitframe.operators.panel import add_series_value, known_by_symbol
from pitframe.plans.panel import backtest_panel

DAY = [dt.date(2024, 1, d) for d in range(1, 11)]


def test_facts_count_from_the_day_they_are_known(spark):
    bars = spark.createDataFrame([("A", d) for d in DAY[:6]] + [("a", DAY[5]), ("B", DAY[5])], "symbol string, date date")
    # Symbol, day known, report date, figure. The second report arrives last but is older than the third.
    facts = spark.createDataFrame(
        [("A", DAY[1], DAY[0], 1.0), ("A", DAY[4], DAY[1], 2.0), ("A", DAY[3], DAY[3], None), ("B", DAY[6], DAY[0], 9.0)],
        "symbol string, known_on date, reported date, cap double")
    found = known_by_symbol(bars, {"fact": facts.select("symbol", "known_on", F.struct("reported", "cap").alias("fact"))})
    rows = {(r["symbol"], r["date"].day): r["fact"] and (r["fact"]["reported"].day, r["fact"]["cap"]) for r in found.collect()}
    assert rows == {("A", 1): None, ("A", 2): (1, 1.0), ("A", 3): (1, 1.0), ("A", 4): (4, None), ("A", 5): (4, None),
                    ("A", 6): (4, None), ("a", 6): None, ("B", 6): None}


def test_series_value_is_the_latest_periods_current_vintage(spark):
    bars = spark.createDataFrame([(d,) for d in DAY], "date date")
    vintages = spark.createDataFrame(
        [(DAY[0], DAY[1], 1.0), (DAY[1], DAY[3], 2.0), (DAY[0], DAY[5], 1.5), (DAY[1], DAY[6], 2.5)],
        "period_start_date date, report_date date, value double")
    rows = {r["date"].day: r["macro_value"] for r in add_series_value(bars, vintages).collect()}
    assert rows == {1: None, 2: 1.0, 3: 1.0, 4: 2.0, 5: 2.0, 6: 2.0, 7: 2.5, 8: 2.5, 9: 2.5, 10: 2.5}
    none = add_series_value(bars, vintages.limit(0)).collect()
    assert len(none) == len(DAY) and all(r["macro_value"] is None for r in none)


def test_panel_keeps_every_bar_and_knows_something(spark, data_root):
    panel = backtest_panel(spark, f"{data_root}/sf0.01")
    counts = panel.agg(F.count("*"), F.count_distinct("symbol", "date"), F.count("market_cap"),
                       F.count("analyst_target_mean"), F.count("macro_value")).first()
    assert counts[0] == counts[1] and min(counts) > 0


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_positions_of_many_ranges_equal_those_of_one_task(spark, rows):
    df = spark.range(rows).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 13).alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("id")]
    assert sorted(positions_at_scale(df, *order).collect()) == sorted(positions(df, *order).collect())
