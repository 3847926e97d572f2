"""Reading and writing declared tables by name."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitframe.operators import snapshots as S
from pitframe.operators import vintages as V
from pitframe.operators.tables import FUNDAMENTALS, MissingColumnsError
from pitframe.plans.snapshots import stamp_fundamentals
from pitframe.sources.landed import read_landed
from pitframe.sources.stores import read_table, write_table
from tests.frames import assert_same_rows, rows_of_spark


def test_write_then_read_fundamentals(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    rows = stamp_fundamentals(S.fundamentals_extract(read_landed(spark, root, "quote_payloads")))
    data_dir = str(tmp_path / "store")
    added = write_table(rows, "fundamentals", data_dir)
    assert added == rows.select("symbol", "period_start_date").distinct().count() > 0
    assert write_table(rows, "fundamentals", data_dir) == 0
    everything = read_table(spark, data_dir, "fundamentals")
    assert everything.columns == FUNDAMENTALS.columns and everything.count() == added
    some = rows.select("symbol").first()[0]
    window = read_table(spark, data_dir, "fundamentals", start="2025-01-01", end="2025-12-31", symbols=[some],
                        series_ids=["ignored: no such column"], columns=["symbol", "market_cap"])
    expected = everything.where((F.col("symbol") == some) & F.col("period_start_date").between(
        dt.date(2025, 1, 1), dt.date(2025, 12, 31))).select("symbol", "market_cap")
    assert_same_rows(rows_of_spark(window), rows_of_spark(expected))
    assert read_table(spark, data_dir, "fundamentals", symbols=[]).count() == 0


def test_missing_and_unknown_tables(spark, tmp_path):
    empty = read_table(spark, str(tmp_path), "options")
    assert empty.count() == 0 and "option_type" in empty.columns and "year" not in empty.columns
    with pytest.raises(KeyError):
        read_table(spark, str(tmp_path), "no_such_table")
    rows = spark.createDataFrame([("AAA", 1.0)], "symbol string, market_cap double")
    with pytest.raises(MissingColumnsError):
        write_table(rows, "fundamentals", str(tmp_path))


def test_macro_as_of_through_the_table_api(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    macro = V.vintages_normalize(read_landed(spark, root, "vintage_obs"), read_landed(spark, root, "series_registry"))
    data_dir = str(tmp_path / "store")
    assert write_table(macro, "macro", data_dir) == macro.count()
    series = sorted(r[0] for r in macro.select("series_id").distinct().collect())[:3]
    stored = read_table(spark, data_dir, "macro", series_ids=series)
    got = V.vintage_as_of(stored, "2026-06-30")
    expected = V.vintage_as_of(macro.where(F.col("series_id").isin(series)), "2026-06-30")
    assert_same_rows(rows_of_spark(got.drop("collected_at")), rows_of_spark(expected.drop("collected_at")))
