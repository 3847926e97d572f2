"""Jobs that go on from what earlier runs stored: landed files, spans of symbols, the options rotation, the macro table."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitframe.plans import bars, coverage, inventory, rotation, vintages
from pitframe.plans.daily import next_options_batch
from pitframe.sources.landed import LANDED_SCHEMAS, landed_path
from pitframe.sources.spans import stored_spans
from pitframe.sources.stores import read_table
from tests.frames import assert_same_rows, rows_of_spark
from tests.test_reruns import D, LANDED, bar, land, rows


def make_unreadable(table):
    """Overwrites the bytes of a table's files but keeps their length and time, as if only their content were lost."""
    files = list(Path(table).rglob("*.parquet"))
    for file in files:
        before = file.stat()
        file.write_bytes(b"x" * before.st_size)
        os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))
    return files


def test_bar_ingest_opens_only_new_files(spark, land, tmp_path):
    root = land(price_bars=[bar("AA", D(2026, 1, 5), 1.0, LANDED), bar("BB", D(2026, 1, 5), 1.0, LANDED)],
                ledger_entries=[("AA", "onboarded", D(2026, 1, 1)), ("BB", "onboarded", D(2026, 1, 1))])
    paths = {k: str(tmp_path / k) for k in ("store_path", "ledger_path", "requests_path")}
    assert rows(bars.bars_ingest(spark, root, **paths)) == [("AA", "update", 1, True), ("BB", "update", 1, True)]
    assert make_unreadable(landed_path(root, "price_bars"))
    later = spark.createDataFrame([bar("AA", D(2026, 1, 6), 2.0, LANDED), bar("AA", D(2026, 1, 5), 9.0, LANDED)], LANDED_SCHEMAS["price_bars"])
    later.coalesce(1).write.mode("append").parquet(landed_path(root, "price_bars"))
    assert rows(bars.bars_ingest(spark, root, **paths)) == [("AA", "update", 1, True), ("BB", "update", 0, True)]
    assert rows(bars.bars_ingest(spark, root, **paths)) == [("AA", "update", 0, True), ("BB", "update", 0, True)]
    stored = bars.bar_store(spark, paths["store_path"]).read()
    assert rows(stored.select("symbol", "date", "close")) == [
        ("AA", D(2026, 1, 5), 1.0), ("AA", D(2026, 1, 6), 2.0), ("BB", D(2026, 1, 5), 1.0)]
    asked = rows(spark.read.parquet(paths["requests_path"]).where("symbol = 'AA'").select("last_date", "resume_from"))
    assert asked == [(None, D(2016, 12, 31)), (D(2026, 1, 5), D(2026, 1, 5)), (D(2026, 1, 6), D(2026, 1, 6))]


def test_spans_answer_for_the_stored_bars(spark, data_root, tmp_path):
    root, path = f"{data_root}/sf0.001", str(tmp_path / "ohlcv")
    store = bars.bar_store(spark, path)
    raw = spark.read.parquet(landed_path(root, "price_bars"))
    for part in (raw.where("symbol < 'M'"), raw):
        bars.append_bars(store, part)
        stored = store.read().groupBy("symbol").agg({"date": "min"}).join(store.read().groupBy("symbol").agg({"date": "max", "*": "count"}), "symbol")
        assert_same_rows(rows_of_spark(stored_spans(store)), rows_of_spark(stored.select("symbol", "min(date)", "max(date)", "count(1)")))
    for job in (bars.bar_watermarks, coverage.history_depth):
        assert_same_rows(rows_of_spark(job(spark, root, store_path=path)), rows_of_spark(job(spark, root)))
    assert coverage.reconcile(spark, root, store_path=path).count() >= coverage.reconcile(spark, root).count()
    make_unreadable(path)
    assert stored_spans(store).count() > 0


CONTRACT = (10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.2, True)


def chain(symbol, month):
    return (symbol, D(2026, month, 1), "2026-12-18", [CONTRACT], [], LANDED)


@pytest.fixture
def rotate(spark, land, tmp_path):
    """Runs the options rotation over the given months and funds."""
    def run(name, months, funds, n=2):
        root = land(run_chains=[chain(s, m) for m in months for s in funds], fund_registry=[(f, "broad", int(f[1:]) + 1, f) for f in funds],
                    ledger_entries=[(f, "onboarded", D(2026, 1, 1)) for f in funds])
        os.rename(root, tmp_path / name)
        return rotation.options_cycle(spark, str(tmp_path / name), n=n, store_path=str(tmp_path / "options"), log_path=str(tmp_path / "log"))
    return run


def test_a_symbol_onboarded_in_mid_cycle(rotate):
    """F0 comes first in the order, but F1 and F2 are covered already."""
    rotate("first", [1], ["F1", "F2", "F3"])
    log = rotate("second", [1, 2, 3, 4], ["F0", "F1", "F2", "F3"])
    assert rows(log.select("run_date", "cycle", "position", "symbol")) == [
        (D(2026, 1, 1), 1, 1, "F1"), (D(2026, 1, 1), 1, 2, "F2"), (D(2026, 2, 1), 1, 1, "F0"), (D(2026, 2, 1), 1, 2, "F3"),
        (D(2026, 3, 1), 2, 1, "F0"), (D(2026, 3, 1), 2, 2, "F1"), (D(2026, 4, 1), 2, 1, "F2"), (D(2026, 4, 1), 2, 2, "F3")]


def test_a_stop_before_the_log_is_written(rotate, tmp_path):
    expected = rows(rotate("first", [1, 2], ["F1", "F2", "F3"]))
    os.rename(tmp_path / "log", tmp_path / "lost")
    assert rows(rotate("second", [1, 2], ["F1", "F2", "F3"])) == expected
    assert all(r[-2:] == (1, True) for r in expected)


def test_the_daily_rotation_goes_on_from_the_landed_ledger(spark, tmp_path):
    funds = spark.createDataFrame([(f"F{i}", i) for i in range(6)], "symbol string, priority int")
    members = spark.createDataFrame([], "symbol string, priority int")
    ledger = spark.createDataFrame([(f, "options_cycle", D(2026, 1, 1)) for f in ("F0", "F1")], LANDED_SCHEMAS["ledger_entries"])
    runs = [sorted(r.symbol for r in next_options_batch(spark, funds, members, ledger, str(tmp_path / "c"), 2, D(2026, 1, i + 1)).collect())
            for i in range(5)]
    assert runs == [["F2", "F3"], ["F4", "F5"], ["F0", "F1"], ["F2", "F3"], ["F4", "F5"]]


def test_the_stored_macro_table_is_whole(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    paths = {"store_path": str(tmp_path / "macro"), "report_path": str(tmp_path / "report")}
    updated = vintages.macro_update(spark, root, **paths)
    stored = read_table(spark, str(tmp_path), "macro")
    columns = [c for c in stored.columns if c != "collected_at"]
    expected = rows_of_spark(vintages.vintages_normalize(spark, root).select(columns))
    assert_same_rows(rows_of_spark(stored.select(columns)), expected)
    assert_same_rows(rows_of_spark(updated.select(columns)), expected)
    assert stored.where("release_name is not null").count() > 0
    report = spark.read.parquet(paths["report_path"])
    assert report.agg({"rows_added": "sum"}).first()[0] == len(expected)
    vintages.macro_update(spark, root, **paths)
    assert spark.read.parquet(paths["report_path"]).count() == report.count() and read_table(spark, str(tmp_path), "macro").count() == len(expected)


def test_every_landed_row_is_accounted_for(spark, data_root, tmp_path):
    for folder in ("odd", "sf0.001"):
        quarantine = str(tmp_path / folder)
        audit = {r.table_name: r for r in inventory.landing_audit(spark, f"{data_root}/{folder}", quarantine_path=quarantine).collect()}
        assert len(audit) == 6 and all(min(r.landed, r.rejected, r.superseded, r.stored) >= 0 for r in audit.values())
        landed = {n: spark.read.parquet(landed_path(f"{data_root}/{folder}", t)) for n, t in (("ohlcv", "price_bars"), ("macro", "vintage_obs"))}
        assert all(audit[name].landed == table.count() for name, table in landed.items())
        bad = {r.table_name: r.rows for r in spark.read.parquet(quarantine).groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()}
        assert {name: r.rejected for name, r in audit.items() if r.rejected} == {name: n for name, n in bad.items() if n}


def test_an_as_of_read_of_the_macro_store_shuffles_no_vintages(spark, data_root, tmp_path):
    root, path = f"{data_root}/sf0.001", str(tmp_path / "macro")
    vintages.macro_update(spark, root, path)
    known = vintages.vintage_as_of(spark, root, store_path=path)
    assert_same_rows(rows_of_spark(known), rows_of_spark(vintages.vintage_as_of(spark, root)))
    plan = known._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_later_vintage_closes_the_stored_interval_of_its_series_only(spark, tmp_path):
    registry = spark.createDataFrame([("GDP", "Q", 400, "Accounts")], LANDED_SCHEMAS["series_registry"])
    store = vintages.macro_store(spark, str(tmp_path / "macro"))
    obs = lambda series, reported, value, extract: (series, D(2026, 1, 1), reported, value, extract, LANDED)
    load = lambda *observed: vintages.load_macro_batches(store, spark.createDataFrame(observed, LANDED_SCHEMAS["vintage_obs"]), registry)
    current = lambda: rows(vintages.read_macro(store, registry).select("series_id", "value", "valid_to_date", "revision_rank", "release_name"))
    load(obs("GDP", D(2026, 2, 1), 1.0, "a"), obs("CPI", D(2026, 2, 1), 5.0, "a"))
    end = D(9999, 12, 31)
    assert current() == [("CPI", 5.0, end, 1, None), ("GDP", 1.0, end, 1, "Accounts")]
    first = {f.name for f in (tmp_path / "macro-intervals" / "rows").iterdir()}
    load(obs("GDP", D(2026, 3, 1), 2.0, "b"))
    assert current() == current() == [("CPI", 5.0, end, 1, None), ("GDP", 1.0, D(2026, 2, 28), 1, "Accounts"), ("GDP", 2.0, end, 2, "Accounts")]
    (added,) = {f.name for f in (tmp_path / "macro-intervals" / "rows").iterdir()} - first
    assert [r.series_id for r in spark.read.parquet(str(tmp_path / "macro-intervals" / "rows" / added)).select("series_id").distinct().collect()] == ["GDP"]
