"""Jobs run again over what they wrote, and jobs over small made-up landings with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pitframe.operators import vintages as V
from pitframe.plans import bars, coverage, inventory, rotation, snapshots, universe, vintages
from pitframe.plans.daily import next_options_batch
from pitframe.sources.landed import LANDED_SCHEMAS, landed_path
from pitframe.sources.stores import read_table, write_table

D, TS = dt.date, dt.datetime


def bar(symbol, day, close, landed, file="a"):
    return (symbol, TS(day.year, day.month, day.day, 5), close, close, close, close, 1.0, 0.0, 0.0, file, landed)


@pytest.fixture
def land(spark, tmp_path):
    """Writes tables to a landing folder of its own; tables that are not given are empty."""
    def write(**tables):
        root = str(tmp_path / "landing")
        for name, schema in LANDED_SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(landed_path(root, name))
        return root
    return write


def rows(df, key=None):
    return sorted((tuple(r) for r in df.collect()), key=str)


LANDED = TS(2026, 2, 1)


def test_bar_ingest_reads_the_ledger_it_wrote(spark, land, tmp_path):
    root = land(price_bars=[bar("FUND", D(2026, 1, 5), 1.0, LANDED)], fund_registry=[("FUND", "broad", 1, "Fund"), ("NONE", "broad", 2, "None")])
    paths = {"store_path": str(tmp_path / "ohlcv"), "ledger_path": str(tmp_path / "ledger")}
    assert rows(bars.bars_ingest(spark, root, **paths)) == [("FUND", "onboard", 1, True), ("NONE", "onboard", 0, False)]
    assert rows(bars.bars_ingest(spark, root, **paths)) == [("FUND", "update", 0, True), ("NONE", "onboard", 0, False)]


def test_backfill_marks_its_gaps(spark, land, tmp_path):
    root = land(membership_rows=[("GONE", "2000-01-01", "2001-01-01"), ("LOST", "2000-01-01", "2001-01-01")])
    paths = {k: str(tmp_path / k) for k in ("store_path", "ledger_path", "report_path")}
    first = coverage.history_backfill(spark, root, batch_size=1, **paths)
    assert rows(first) == [("GONE", 0, "failed")]
    assert rows(coverage.history_backfill(spark, root, **paths)) == [("LOST", 0, "failed")]
    assert rows(coverage.history_backfill(spark, root, **paths)) == []
    assert rows(spark.read.parquet(paths["report_path"])) == [(0, 0, 0, 0), (0, 0, 1, 0), (0, 0, 1, 1)]


def test_extension_deepens_a_shallow_store(spark, land, tmp_path):
    days = [D(2001, 1, 2), D(2010, 1, 5), D(2020, 1, 6)]
    landed = [bar("AA", d, 1.0, LANDED) for d in days]
    root = land(price_bars=landed, ledger_entries=[("AA", "onboarded", D(2026, 1, 1))])
    store, ledger = str(tmp_path / "ohlcv"), str(tmp_path / "ledger")
    bars.append_bars(bars.bar_store(spark, store), spark.createDataFrame(landed[2:], LANDED_SCHEMAS["price_bars"]))
    run = lambda: rows(coverage.history_extend(spark, root, store_path=store, ledger_path=ledger))
    assert run() == [("AA", "needs_fetch", 2, "completed")] and run() == []


def test_insert_new_counts_symbols_with_nothing_new(spark, land):
    early, late = TS(2025, 5, 1), TS(2026, 5, 1)
    root = land(price_bars=[bar("AA", D(2025, 1, 6), 1.0, early), bar("AA", D(2025, 1, 6), 2.0, late),
                            bar("BB", D(2025, 1, 6), 1.0, late), bar("CC", D(2025, 1, 6), 1.0, early)])
    assert rows(bars.insert_new(spark, root)) == [("AA", 0), ("BB", 1)]


def test_restated_and_withdrawn_bars(spark, land):
    bad, later = TS(2026, 6, 30, 9), TS(2026, 7, 1)
    root = land(price_bars=[bar("AA", D(2026, 1, 5), 1.0, LANDED), bar("AA", D(2026, 1, 5), 2.0, bad),
                            bar("AA", D(2026, 1, 6), 3.0, bad), bar("AA", D(2026, 1, 6), 4.0, later),
                            bar("AA", D(2026, 1, 7), 5.0, bad), bar("BB", D(2026, 1, 5), 1.0, LANDED)])
    assert rows(bars.bars_restated(spark, root)) == [("AA", 3, 2, D(2026, 1, 5), D(2026, 1, 6), later)]
    assert rows(bars.bars_withdraw(spark, root)) == [("AA", D(2026, 1, 6), 3.0, 4.0, "refilled"),
                                                     ("AA", D(2026, 1, 7), 5.0, None, "removed")]


def test_survivorship_by_month(spark, land):
    root = land(membership_rows=[("AA", "2026-01-15", "2026-03-01"), ("BB", "2026-02-10", ""), ("CC", "2026-02-01", "2026-02-01")],
                price_bars=[bar("AA", D(2026, 1, 5), 1.0, LANDED), bar("AA", D(2026, 2, 3), 1.0, LANDED), bar("BB", D(2026, 3, 2), 1.0, LANDED)])
    assert rows(coverage.survivorship_coverage(spark, root, today=D(2026, 3, 31))) == [
        (D(2026, 1, 1), 1, 0, 1, 0.0), (D(2026, 2, 1), 2, 1, 1, 0.5), (D(2026, 3, 1), 1, 1, 0, 1.0)]


def holdings(day, *lines):
    text = "Fund\nTicker,Name,Asset Class,Market Value\n" + "".join(f"{t},{t} Inc,Equity,{v}\n" for t, v in lines)
    return (f"{day}.csv", "SP500", day, LANDED, text)


def test_holdings_drift_and_universe_with_an_empty_snapshot(spark, land):
    files = [holdings(D(2026, 1, 1), ("AA", 75), ("BB", 25)), holdings(D(2026, 4, 1), ("AA", 50), ("CC", 50)), holdings(D(2026, 7, 1))]
    root = land(holding_files=files, fund_registry=[("FUND", "broad", 1, "Fund")])
    first, second = D(2026, 4, 1), D(2026, 7, 1)
    assert rows(universe.holdings_drift(spark, root)) == [
        ("SP500", first, "AA", 0.5, 0.75, -0.25, "stayed"), ("SP500", first, "BB", 0.0, 0.25, -0.25, "left"),
        ("SP500", first, "CC", 0.5, 0.0, 0.5, "entered"), ("SP500", second, "AA", 0.0, 0.5, -0.5, "left"),
        ("SP500", second, "CC", 0.0, 0.5, -0.5, "left")]
    built = {r.symbol: r.date_removed for r in universe.universe_build(spark, root).collect()}
    assert built == {"AA": second, "BB": first, "CC": second, "FUND": None}


def test_macro_batches_leave_one_current_value(spark, tmp_path):
    registry = spark.createDataFrame([], LANDED_SCHEMAS["series_registry"])
    store = str(tmp_path)
    for batch in ([("GDP", D(2026, 1, 1), D(2026, 2, 1), 1.0, "e1", LANDED)], [("GDP", D(2026, 1, 1), D(2026, 3, 1), 2.0, "e2", LANDED)]):
        obs = spark.createDataFrame(batch, LANDED_SCHEMAS["vintage_obs"])
        assert write_table(V.vintages_normalize(obs, registry), "macro", store) == 1
    macro = read_table(spark, store, "macro")
    assert rows(macro.select("value", "valid_to_date", "revision_rank")) == [(1.0, D(2026, 2, 28), 1), (2.0, D(9999, 12, 31), 2)]
    assert [r.value for r in V.vintage_as_of(macro, "2026-06-30").collect()] == [2.0]


def test_watermark_of_a_withdrawn_series(spark, land):
    root = land(vintage_obs=[("X", D(2026, 1, 1), D(2026, 2, 1), None, "e", LANDED)])
    assert rows(vintages.vintage_watermarks(spark, root)) == [("X", None, 7, D(1990, 1, 1), "bootstrap")]


def test_rows_without_a_date_are_stored_once(spark, tmp_path):
    row = spark.createDataFrame([("AA", 1.0, None, None, None, "post-market", "x", LANDED)],
                                "symbol string, close double, period_start_date date, period_end_date date, report_date date, "
                                "report_time_marker string, source string, collected_at timestamp")
    assert [write_table(row, "ohlcv", str(tmp_path)) for _ in range(3)] == [1, 0, 0]


def test_inventory_reads_every_table_by_name(spark, data_root, tmp_path):
    root, store = f"{data_root}/sf0.001", str(tmp_path / "store")
    first = rows(inventory.store_inventory(spark, root, store))
    assert {r[0] for r in first} == {"ohlcv", "indices", "fundamentals", "analyst_estimates", "options", "macro"}
    assert all(r[1] == r[4].year == r[5].year for r in first)
    assert rows(inventory.store_inventory(spark, root, store)) == first
    year, count = next(r[1:3] for r in first if r[0] == "ohlcv")
    assert read_table(spark, store, "ohlcv", start=f"{year}-01-01", end=f"{year}-12-31").count() == count


def test_options_rotation_covers_every_symbol_once_per_cycle(spark, tmp_path):
    funds = spark.createDataFrame([("F1", 1), ("F2", 2)], "symbol string, priority int")
    members = spark.createDataFrame([("M1", 1), ("M2", 2), ("M3", 3)], "symbol string, priority int")
    ledger = spark.createDataFrame([], LANDED_SCHEMAS["ledger_entries"])
    runs = [sorted(r.symbol for r in next_options_batch(spark, funds, members, ledger, str(tmp_path / "c"), 2, D(2026, 1, i + 1)).collect())
            for i in range(7)]
    assert runs == [["F1", "F2"], ["M1", "M2"], ["M3"], ["F1", "F2"], ["M1", "M2"], ["M3"], ["F1", "F2"]]


def test_options_cycle_over_landed_days(spark, land, tmp_path):
    contract = (10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.2, True)
    chain = lambda symbol, month: (symbol, D(2026, month, 1), "2026-12-18", [contract], [], LANDED)
    funds = [(f"F{i}", "broad", i, "Fund") for i in (1, 2, 3)]
    root = land(run_chains=[chain("F1", 1), chain("F3", 1), chain("F3", 2), chain("F1", 3)], fund_registry=funds,
                ledger_entries=[(f[0], "onboarded", D(2026, 1, 1)) for f in funds])
    paths = {"store_path": str(tmp_path / "options"), "log_path": str(tmp_path / "log")}
    expected = [(D(2026, 1, 1), "F1", 1, 1, 1, True), (D(2026, 1, 1), "F2", 1, 2, 0, False), (D(2026, 2, 1), "F3", 1, 1, 1, True),
                (D(2026, 3, 1), "F1", 2, 1, 1, True), (D(2026, 3, 1), "F2", 2, 2, 0, False)]
    assert rows(rotation.options_cycle(spark, root, n=2, **paths)) == expected
    assert rows(rotation.options_cycle(spark, root, n=2, **paths)) == expected


def test_options_ingest_reports_known_symbols(spark, land, tmp_path):
    contract = (10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.2, True)
    root = land(option_chains=[("AA", D(2026, 1, 5), "2026-12-18", [contract], [], LANDED)])
    run = lambda: rows(snapshots.options_ingest(spark, root, store_path=str(tmp_path / "options")))
    assert run() == [("AA", 1, 1)] and run() == [("AA", 0, 0)]
