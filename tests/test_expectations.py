"""Summaries, snapshots and ledgers over small made-up landings, with results worked out by hand."""

import json

from pitframe.plans import bars, coverage, snapshots, universe
from tests.test_reruns import D, LANDED, TS, bar, holdings, land, rows


def outcome(seq, run, symbol, ok, written=0, reason=None, kind="ohlcv"):
    start = TS(2026, 1, run, 10)
    return (seq, f"run{run}", kind, symbol, ok, written, reason, start, start, TS(2026, 1, run, 10, 1, 30))


def test_ledger_against_landed_bars(spark, land, tmp_path):
    entry = lambda symbol, day, ledger="onboarded": (symbol, ledger, D(2026, 1, day))
    root = land(ledger_entries=[entry("AA", 5), entry("AA", 3), entry("GHOST", 1), entry("FUND", 2), entry("LATE", 1, "extend_done")],
                fund_registry=[("FUND", "sector", 7, "A fund"), ("OTHER", "broad", 8, "Another")],
                price_bars=[bar(s, D(2026, 1, 5), 1.0, LANDED) for s in ("AA", "FUND", "ORPHAN")])
    assert rows(coverage.equities_only(spark, root)) == [("AA", False, None), ("FUND", True, 7), ("GHOST", False, None)]
    assert rows(coverage.reconcile(spark, root)) == [("GHOST", "ghost"), ("ORPHAN", "orphan")]
    report = str(tmp_path / "report")
    repaired = coverage.ledger_repair(spark, root, str(tmp_path / "ledger"), report)
    assert rows(repaired) == [("AA", D(2026, 1, 3)), ("FUND", D(2026, 1, 2))] and rows(spark.read.parquet(report)) == [(1,)]


def test_consolidated_bars_take_the_first_file(spark, land):
    nan = float("nan")
    root = land(price_bars=[bar("AA", D(2026, 1, 5), 3.0, LANDED, "b"), bar("AA", D(2026, 1, 5), 2.0, TS(2026, 6, 1), "a"),
                            bar("AA", D(2026, 1, 5), 1.0, TS(2026, 7, 1), "a"), bar("AA", D(2026, 1, 6), nan, LANDED, "a"),
                            bar("BB", D(2026, 1, 5), 5.0, LANDED, "c"), bar("AA", D(2026, 1, 2), 4.0, LANDED, "z")])
    found = [(r.date, r.symbol, r.close) for r in bars.bars_consolidate(spark, root).collect()]
    assert found == [(D(2026, 1, 2), "AA", 4.0), (D(2026, 1, 5), "AA", 1.0), (D(2026, 1, 5), "BB", 5.0)]
    assert rows(bars.bars_summary(spark, root)) == [(3, 2, 2)]


def test_summaries_of_universe_and_options(spark, land):
    contract = lambda strike: (strike, 1.0, 1.0, 1.0, 1.0, 1.0, 0.2, True)
    chain = lambda symbol, expiry, *strikes: (symbol, D(2026, 1, 5), expiry, [contract(s) for s in strikes], [contract(9.0)], LANDED)
    root = land(holding_files=[holdings(D(2026, 1, 1), ("AA", 75), ("BB", 25)), holdings(D(2026, 4, 1), ("AA", 50), ("CC", 50))],
                fund_registry=[("FUND", "broad", 1, "A fund")], ledger_entries=[("AA", "onboarded", D(2026, 1, 1)), ("XX", "onboarded", D(2026, 1, 1))],
                fetch_outcomes=[outcome(n, n, "BB", False) for n in range(1, 6)],
                option_chains=[chain("AA", "2026-02-20", 1.0, 1.0, 2.0), chain("AA", "2026-03-20"), chain("BB", "not-listed", 1.0)])
    summary = dict(rows(universe.universe_summary(spark, root)))
    assert summary.pop("SP500") == 3 and [*summary.values()] == [1]
    assert rows(snapshots.options_summary(spark, root)) == [("AA", 4, 2)]
    # Of AA, BB, CC and the fund, AA is onboarded and BB has failed five times running.
    assert rows(universe.coverage_progress(spark, root, batch_size=1)) == [(4, 1, 1, 2, 2)]
    assert rows(universe.coverage_progress(spark, root, batch_size=0)) == [(4, 1, 1, 2, None)]


def test_snapshots_keep_the_first_payload_of_a_date(spark, land):
    quote = lambda symbol, day, hour, **fields: (symbol, TS(2026, 3, day, hour), json.dumps({"symbol": symbol, **fields}))
    filings = {"filings": {"recent": {"accessionNumber": ["1"], "form": ["10-Q"], "filingDate": ["2026-03-02"]}}}
    root = land(quote_payloads=[quote("AA", 5, 9, marketCap=10, targetMeanPrice=7.5), quote("AA", 5, 8, marketCap=9, targetMeanPrice=6.5),
                                quote("AA", 6, 8, marketCap=11, targetMeanPrice=0), quote("BB", 6, 8, marketCap="3"), quote("BB", 7, 8, targetMeanPrice=1),
                                quote("FUND", 5, 8, marketCap=5, targetMeanPrice=5)],
                fund_registry=[("FUND", "broad", 1, "A fund")], ticker_map=[(0, 77, "AA", "Double A")], filing_payloads=[(77, LANDED, json.dumps(filings))])
    analysts = snapshots.analyst_snapshot(spark, root).select("symbol", "period_start_date", "analyst_target_mean")
    assert rows(analysts) == [("AA", D(2026, 3, 5), 6.5), ("BB", D(2026, 3, 7), 1.0)]
    measures = snapshots.fundamentals_snapshot(spark, root).select("symbol", "period_start_date", "report_date_known", "market_cap")
    assert rows(measures) == [("AA", D(2026, 3, 2), True, 9.0), ("BB", D(2026, 3, 6), False, 3.0)]
