"""Properties every keyed load and point-in-time read must keep, and plan checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitframe.operators import bars as B
from pitframe.operators import vintages as V
from pitframe.operators.tables import first_by_order
from pitframe.plans import bars as bar_jobs
from pitframe.plans import universe, vintages
from pitframe.sources.landed import read_landed
from tests.frames import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_second_insert_adds_nothing(spark, root, tmp_path):
    store = bar_jobs.bar_store(spark, str(tmp_path / "ohlcv"))
    raw = read_landed(spark, root, "price_bars")
    first = bar_jobs.append_bars(store, raw).count()
    assert first > 0
    assert bar_jobs.append_bars(store, raw).count() == 0
    assert store.read().count() == first


def test_loading_in_batches_equals_one_load(spark, root, tmp_path):
    raw = read_landed(spark, root, "price_bars")
    cuts = raw.select(F.percentile_approx("landed_at", [0.3, 0.7])).first()[0]
    batched = bar_jobs.bar_store(spark, str(tmp_path / "batched"))
    for part in (raw.where(F.col("landed_at") <= cuts[0]),
                 raw.where((F.col("landed_at") > cuts[0]) & (F.col("landed_at") <= cuts[1])),
                 raw.where(F.col("landed_at") > cuts[1])):
        bar_jobs.append_bars(batched, part)
    whole = bar_jobs.bar_store(spark, str(tmp_path / "whole"))
    bar_jobs.append_bars(whole, raw)
    assert_same_rows(rows_of_spark(batched.read()), rows_of_spark(whole.read()))


@pytest.mark.parametrize("d", ["1999-12-31", "2015-06-30", "2024-01-17", "2026-12-31"])
def test_one_visible_vintage_per_period(spark, data_root, d):
    macro = vintages.macro_rows(spark, f"{data_root}/sf0.01")
    seen = V.vintage_as_of(macro, d)
    assert seen.where(F.col("report_date") > F.lit(d).cast("date")).count() == 0
    assert seen.groupBy("series_id", "period_start_date").count().where("count > 1").count() == 0
    # Every period released by d is visible on d.
    released = macro.where(F.col("report_date") <= F.lit(d).cast("date")).select(
        "series_id", "period_start_date").distinct()
    assert released.count() == seen.count()


def test_results_do_not_depend_on_partitioning(spark, root):
    raw = read_landed(spark, root, "price_bars")
    one = B.stored_bars(raw.repartition(1))
    many = B.stored_bars(raw.repartition(13, "source_file"))
    assert_same_rows(rows_of_spark(one), rows_of_spark(many))


def test_table_scan_prunes_year_partitions(spark, root, tmp_path):
    bar_jobs.bars_append(spark, root, store_path=str(tmp_path / "ohlcv"))
    df = bar_jobs.table_scan(spark, root, start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 31),
                             store_path=str(tmp_path / "ohlcv"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert df.where(F.year("date") != 2020).count() == 0


def _scans(df):
    df.write.format("noop").mode("overwrite").save()
    return [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Scan parquet" in line]


def test_bar_scan_reads_only_the_symbol_column_for_gaps(spark, root):
    from pitframe.plans import coverage
    scans = [s for s in _scans(coverage.backfill_gaps(spark, root)) if "price_bars" in s]
    assert scans and all("ReadSchema: struct<symbol:string>" in s for s in scans)


def test_table_scan_pushes_date_bounds(spark, root, tmp_path):
    bar_jobs.bars_append(spark, root, store_path=str(tmp_path / "ohlcv"))
    df = bar_jobs.table_scan(spark, root, start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 31),
                             store_path=str(tmp_path / "ohlcv"))
    store_scans = [s for s in _scans(df) if "period_start_date" in s]
    assert store_scans
    assert all("GreaterThanOrEqual(period_start_date,2020-01-01)" in s
               and "LessThanOrEqual(period_start_date,2020-12-31)" in s for s in store_scans)
    assert all("ReadSchema: struct<symbol:string,close:double,period_start_date:date>" in s for s in store_scans)


def test_table_scan_gives_the_same_rows_with_and_without_a_store(spark, root, tmp_path):
    bar_jobs.bars_append(spark, root, store_path=str(tmp_path / "ohlcv"))
    for bounds in ({}, {"start": None}, {"start": None, "end": None}):
        derived = bar_jobs.table_scan(spark, root, **bounds)
        stored = bar_jobs.table_scan(spark, root, store_path=str(tmp_path / "ohlcv"), **bounds)
        assert_same_rows(rows_of_spark(derived), rows_of_spark(stored))
    scans = [s for s in _scans(bar_jobs.table_scan(spark, root)) if "Close" in s]
    assert scans and all("GreaterThanOrEqual(ts," in s and "LessThan(ts," in s for s in scans)


def test_bars_window_pushes_its_bounds(spark, root):
    scans = [s for s in _scans(bar_jobs.bars_window(spark, root)) if "Close" in s]
    assert scans and all("GreaterThanOrEqual(ts," in s and "LessThan(ts," in s for s in scans)


def test_insert_reads_only_partitions_the_batch_touches(spark, root, tmp_path):
    raw = read_landed(spark, root, "price_bars")
    path = tmp_path / "ohlcv"
    store = bar_jobs.bar_store(spark, str(path))
    bar_jobs.append_bars(store, raw.where(F.year("ts") < 2026))
    # A made-up unreadable file in a year the next batch does not touch: reading it would fail.
    (path / "year=1990").mkdir()
    (path / "year=1990" / "part-unreadable.parquet").write_bytes(b"not a parquet file")
    fresh = bar_jobs.append_bars(store, raw.where(F.year("ts") >= 2026))
    assert fresh.count() > 0
    assert fresh.where(F.col("year") < 2026).count() == 0


def _reads(df, table, column):
    import re
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [re.search(r"ReadSchema: (\S+)", l).group(1) for l in plan.split("\n")
               if "Scan parquet" in l and f"/{table}.parquet" in l]
    return sum(f"{column}:" in s for s in schemas)


def test_universe_parses_holdings_text_once(spark, root):
    assert _reads(universe.universe_refresh(spark, root), "holding_files", "content") == 1


def test_membership_tagging_reads_bars_once(spark, root):
    from pitframe.plans import coverage
    assert _reads(coverage.bars_with_membership(spark, root), "price_bars", "Close") == 1


def test_fetched_bars_of_one_symbol_are_spread_over_tasks(spark):
    days = spark.createDataFrame([("AA", dt.date(2020, 1, 1) + dt.timedelta(i), 1.0) for i in range(400)],
                                 "symbol string, date date, close double")
    requests = spark.createDataFrame([("AA", dt.date(2020, 1, 11), None)], "symbol string, lo date, hi date")
    # As with more requests than Spark sends to every task, and without joining small tasks again.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        first = first_by_order(B.bars_for_requests(days, requests), B.BAR_KEY, [F.col("close")])
        tasks = first.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 1 and sum(task["count"] for task in tasks) == 390
