"""Semantic decisions on small hand-built rows, odd rows included.

All rows here are made up for the tests: invented symbols, series and prices.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitframe.functions import SENTINEL_END
from pitframe.operators import bars as B
from pitframe.operators import snapshots as S
from pitframe.operators import universe as U
from pitframe.operators import vintages as V
from pitframe.plans.bars import append_bars, bar_store
from pitframe.plans.snapshots import append_options, option_store
from pitframe.plans.vintages import load_macro_batches, macro_store, read_macro
from pitframe.sources.holdings import files_without_header, scan_holdings
from pitframe.sources.landed import LANDED_SCHEMAS

D = dt.date
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a)


def _obs(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["vintage_obs"])


def _registry(spark):
    return spark.createDataFrame([("GDPX", "Q", 400, "Made-up Output")], LANDED_SCHEMAS["series_registry"])


# Three vintages of one quarter: first print, a revision and a withdrawn value.
VINTAGES = [
    ("GDPX", D(2024, 1, 1), D(2024, 4, 25), 100.0, "e1", ts(2024, 4, 26)),
    ("GDPX", D(2024, 1, 1), D(2024, 5, 30), 101.5, "e2", ts(2024, 5, 31)),
    ("GDPX", D(2024, 1, 1), D(2024, 5, 30), 999.0, "e3", ts(2024, 6, 1)),   # later copy of a stored key
    ("GDPX", D(2024, 1, 1), D(2024, 6, 27), None, "e3", ts(2024, 6, 1)),    # withdrawn: dropped
    ("GDPX", D(2024, 4, 1), D(2024, 7, 25), 0.0, "e3", ts(2024, 6, 1)),
    ("GDPX", D(2024, 4, 1), D(2024, 8, 29), 2.0, "e4", ts(2024, 9, 1)),
    ("GDPX", D(2024, 4, 1), D(2024, 8, 29), float("nan"), "e4", ts(2024, 9, 1)),
]


def test_validity_rank_and_as_of_end_tests(spark):
    macro = V.vintages_normalize(_obs(spark, VINTAGES), _registry(spark))
    rows = {(r["period_start_date"], r["report_date"]): r for r in macro.collect()}
    first, second = rows[(D(2024, 1, 1), D(2024, 4, 25))], rows[(D(2024, 1, 1), D(2024, 5, 30))]
    assert first["valid_to_date"] == D(2024, 5, 29) and first["revision_rank"] == 1
    assert second["valid_to_date"] == SENTINEL_END and second["value"] == 101.5
    assert second["release_name"] == "Made-up Output"
    # On the last day of the first vintage the default read still sees it; the strict one does not.
    eve = "2024-05-29"
    assert V.vintage_as_of(macro, eve).where(F.col("period_start_date") == D(2024, 1, 1)).count() == 1
    assert V.vintage_as_of(macro, eve, strict_end=True).where(
        F.col("period_start_date") == D(2024, 1, 1)).count() == 0


def test_percent_change_from_zero_is_null(spark):
    chain = V.revision_chain(V.clean_vintages(_obs(spark, VINTAGES)), ["GDPX"], D(2024, 4, 1)).collect()
    first, second = sorted(chain, key=lambda r: r["revision_rank"])
    assert first["value_change"] is None and first["value_change_pct"] is None
    assert second["value_change"] == 2.0 and second["value_change_pct"] is None


def test_intervals_close_across_batches(spark, tmp_path):
    store = macro_store(spark, str(tmp_path / "macro"))
    obs = _obs(spark, VINTAGES)
    registry = _registry(spark)
    load_macro_batches(store, obs.where(F.col("extract_id") == "e1"), registry)
    report = load_macro_batches(store, obs.where(F.col("extract_id") != "e1"), registry).collect()
    by_extract = {r["extract_id"]: r for r in report}
    assert by_extract["e2"]["revisions"] == 1 and by_extract["e2"]["rows_added"] == 1
    assert by_extract["e4"]["revisions"] == 1
    macro = read_macro(store, registry)
    # Exactly one open vintage per period once every batch is in.
    open_ = macro.where(F.col("valid_to_date") == F.lit(SENTINEL_END)).groupBy("period_start_date").count()
    assert sorted(r["count"] for r in open_.collect()) == [1, 1]


def _bars(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["price_bars"])


def _bar(symbol, when, close, file, landed, volume=1000.0):
    return (symbol, when, close, close, close, close, volume, 0.0, 0.0, file, landed)


def test_bars_first_landed_wins_and_new_york_date(spark, tmp_path):
    rows = [
        _bar("ABC", ts(2024, 3, 8, 5), 10.0, "ABC-1.parquet", ts(2024, 3, 9)),      # winter: 05:00 UTC
        _bar("ABC", ts(2024, 3, 11, 4), 11.0, "ABC-1.parquet", ts(2024, 3, 12)),    # summer time: 04:00 UTC
        _bar("ABC", ts(2024, 3, 8, 5), 9.5, "ABC-2.parquet", ts(2025, 1, 1)),       # re-adjusted later: loses
        _bar("ABC", ts(2024, 3, 12, 4), float("nan"), "ABC-1.parquet", ts(2024, 3, 13)),   # no close: dropped
        _bar("ABC", ts(2024, 3, 13, 4), None, "ABC-1.parquet", ts(2024, 3, 14)),           # no close: dropped
        _bar("abc", ts(2024, 3, 8, 5), 50.0, "abc.parquet", ts(2024, 3, 9), None),  # another symbol, null volume
    ]
    store = bar_store(spark, str(tmp_path / "ohlcv"))
    append_bars(store, _bars(spark, rows))
    got = {(r["symbol"], r["date"]): r for r in store.read().collect()}
    assert set(got) == {("ABC", D(2024, 3, 8)), ("ABC", D(2024, 3, 11)), ("abc", D(2024, 3, 8))}
    assert got[("ABC", D(2024, 3, 8))]["close"] == 10.0
    assert got[("abc", D(2024, 3, 8))]["volume"] is None
    assert append_bars(store, _bars(spark, rows)).count() == 0


def _chain(symbol, snap, expiry, calls, puts, landed):
    return (symbol, snap, expiry, calls, puts, landed)


def _contract(strike, last=1.0):
    return (strike, last, 0.9, 1.1, None, 10.0, 0.2, False)


def test_option_keys_with_null_strikes_are_stored_once(spark, tmp_path):
    chains = spark.createDataFrame([
        _chain("ABC", D(2024, 5, 1), "2024-06-21", [_contract(None), _contract(100.0)], [_contract(100.0)],
               ts(2024, 5, 1, 20)),
        _chain("ABC", D(2024, 5, 1), "2024-06-21", [_contract(None, 2.0)], None, ts(2024, 5, 1, 21)),
        _chain("ABC", D(2024, 5, 1), "not-listed", [_contract(90.0)], [], ts(2024, 5, 1, 20)),
        _chain("ABC", D(2024, 5, 1), "2024-07-19", [], None, ts(2024, 5, 1, 20)),
    ], LANDED_SCHEMAS["option_chains"])
    store = option_store(spark, str(tmp_path / "options"))
    added = append_options(store, chains)
    assert added.count() == 3   # null-strike call, 100 call, 100 put
    assert append_options(store, chains).count() == 0
    null_call = store.read().where(F.col("strike").isNull()).collect()
    assert len(null_call) == 1 and null_call[0]["last_price"] == 1.0


def test_universe_removal_and_rejoin(spark):
    snaps = spark.createDataFrame([
        (D(2024, 3, 31), "AAA", "Alpha", 10.0, "SP500"),
        (D(2024, 3, 31), "BBB", "Beta", 5.0, "RUT2000"),
        (D(2024, 6, 30), "AAA", "Alpha", 11.0, "SP500"),
        (D(2024, 9, 30), "BBB", "Beta Two", 6.0, "RUT2000"),
    ], "as_of date, symbol string, name string, market_value double, index string")
    u = {r["symbol"]: r for r in U.apply_snapshots(snaps).collect()}
    assert u["AAA"]["date_added"] == D(2024, 3, 31) and u["AAA"]["date_removed"] == D(2024, 9, 30)
    # BBB left on 2024-06-30 and came back: the removal is cleared, the add date kept.
    assert u["BBB"]["date_added"] == D(2024, 3, 31) and u["BBB"]["date_removed"] is None
    assert u["BBB"]["name"] == "Beta Two"


# A made-up holdings file: preamble, CRLF endings, quoted names with commas,
# junk tickers, a warrant line, padded values and a footer.
HOLDINGS = (
    "Fund Holdings as of Mar 31, 2024\r\n"
    "Inception Date,\"Jan 1, 2000\"\r\n"
    "\r\n"
    "Ticker,Name,Sector,Asset Class,Market Value,Weight (%)\r\n"
    "AAA,\"Alpha, Inc.\",Tech,Equity,\"$1,234.50\",1.0\r\n"
    "BRKB,Berkshire Class B,Fin,Equity,\"$2,000.00\",1.0\r\n"
    "XYZ,Xyz Corp Warrant,Fin,Equity,\"$10.00\",0.1\r\n"
    "XYW,Xyz Warrants Holding,Fin,Equity,n/a,0.1\r\n"
    "-,Cash Collateral,Cash,Cash,\"$5.00\",0.1\r\n"
    "CASH,USD Cash,Cash,Equity,\"$5.00\",0.1\r\n"
    "FUT,S&P Future,Index,Futures,\"$5.00\",0.1\r\n"
    ",Blank Ticker,Misc,Equity,\"$1.00\",0.1\r\n"
    "\r\n"
    "The content is for information only.\r\n"
)


def test_holdings_scan_and_clean(spark):
    files = spark.createDataFrame([
        ("h1.csv", "SP500", D(2024, 3, 31), ts(2024, 4, 1), HOLDINGS),
        ("h2.csv", "SP500", D(2024, 3, 31), ts(2024, 4, 1), "no header here\nAAA,1\n"),
    ], LANDED_SCHEMAS["holding_files"])
    assert [r["file_name"] for r in files_without_header(files).collect()] == ["h2.csv"]
    clean = {r["symbol"]: r for r in U.clean_holdings(scan_holdings(files)).collect()}
    assert clean["AAA"]["name"] == "Alpha, Inc." and clean["AAA"]["market_value"] == 1234.5
    assert clean["BRK-B"]["market_value"] == 2000.0
    assert clean["XYW"]["market_value"] is None          # "WARRANTS" is not the whole word WARRANT
    assert set(clean) == {"AAA", "BRK-B", "XYW"}
    assert all(r["index"] == "SP500" for r in clean.values())


def test_filing_as_of_edges(spark):
    tickers = spark.createDataFrame([
        (0, 111, "abc", "Abc Old"), (1, 222, "ABC", "Abc New"), (2, None, "NUL", "No id"), (3, 333, None, "No ticker"),
    ], LANDED_SCHEMAS["ticker_map"])
    recent = {"filings": {"recent": {"accessionNumber": ["a", "b", "c", "d"],
                                     "form": ["10-Q", "10-K/A", "10-K", "10-q"],
                                     "filingDate": ["2024-05-01", "2024-03-01", "2024-02-15", "2024-04-01"]}}}
    payloads = spark.createDataFrame([
        (222, ts(2024, 6, 1), json.dumps(recent)),
        (222, ts(2024, 6, 2), '{"filings": {"recent": {"form": ["10-K"'),          # truncated
        (111, ts(2024, 6, 1), json.dumps({"filings": {}})),
    ], LANDED_SCHEMAS["filing_payloads"])
    probes = spark.createDataFrame([
        ("abc", D(2024, 5, 1)), ("ABC", D(2024, 4, 30)), ("ABC", D(2024, 2, 1)), ("ZZZ", D(2024, 5, 1)),
    ], "symbol string, collected_on date")
    got = {(r["symbol"], r["collected_on"]): r["filing_date"]
           for r in S.filing_as_of(probes, S.cik_map(tickers), S.filings_flatten(payloads)).collect()}
    assert got[("abc", D(2024, 5, 1))] == D(2024, 5, 1)      # a filing on the probe date counts
    assert got[("ABC", D(2024, 4, 30))] == D(2024, 2, 15)    # amendments and lower-case forms do not
    assert got[("ABC", D(2024, 2, 1))] is None
    assert got[("ZZZ", D(2024, 5, 1))] is None


def test_table_scan_api_rules(spark):
    from pitframe.operators.tables import table_scan
    bars = spark.createDataFrame([
        ("AAA", D(2020, 1, 2), 1.0, 2020), ("BBB", D(2020, 6, 1), 2.0, 2020), ("AAA", D(2021, 1, 4), 3.0, 2021),
    ], "symbol string, date date, close double, year int")
    assert table_scan(bars, date_col="date", symbols=None).count() == 3
    assert table_scan(bars, date_col="date", symbols=[]).count() == 0
    # The table has no series column, so a series filter is ignored.
    assert table_scan(bars, date_col="date", series_ids=["X"]).count() == 3
    # Filters apply before the projection: filtering on a column that is not returned still works.
    got = table_scan(bars, date_col="date", start="2020-01-01", end="2020-12-31", symbols=["AAA"],
                     columns=["close"]).collect()
    assert [r["close"] for r in got] == [1.0]


def test_conform_names_every_missing_time_column(spark):
    from pitframe.operators.tables import FUNDAMENTALS, MissingColumnsError, conform, table_spec
    rows = spark.createDataFrame([("AAA", 1.0, D(2024, 1, 2))], "symbol string, market_cap double, report_date date")
    with pytest.raises(MissingColumnsError) as err:
        conform(rows, FUNDAMENTALS)
    named = {n.strip() for n in str(err.value).split(":", 1)[1].split(",")}
    assert named == {"period_start_date", "period_end_date", "report_time_marker", "source", "collected_at"}
    with pytest.raises(KeyError):
        table_spec("no_such_table")


def test_universe_build_reports_empty_snapshots_and_headerless_files(spark, tmp_path):
    from pitframe.plans.universe import EmptyUniverseError, build_universe
    registry = spark.createDataFrame([("FND", "broad", 1, "Made-up Fund")], LANDED_SCHEMAS["fund_registry"])
    good = ("g.csv", "SP500", D(2024, 3, 31), ts(2024, 4, 1), HOLDINGS)
    junk_only = ("j.csv", "SP500", D(2024, 6, 30), ts(2024, 7, 1),
                 "Ticker,Name,Asset Class,Market Value\n-,Cash,Cash,\"$1.00\"\nCASH,USD,Equity,1\n")
    no_header = ("n.csv", "RUT2000", D(2024, 3, 31), ts(2024, 4, 1), "preamble only\n")
    files = spark.createDataFrame([good, junk_only, no_header], LANDED_SCHEMAS["holding_files"])
    built = build_universe(files, registry, str(tmp_path / "universe"), str(tmp_path / "problems"))
    removed = {r["symbol"]: r["date_removed"] for r in built.collect()}
    assert removed == {"AAA": D(2024, 6, 30), "BRK-B": D(2024, 6, 30), "XYW": D(2024, 6, 30), "FND": None}
    problems = {tuple(r) for r in spark.read.parquet(str(tmp_path / "problems")).collect()}
    assert problems == {("no holdings", "2024-06-30"), ("no header line", "n.csv")}
    with pytest.raises(EmptyUniverseError):
        build_universe(files.where("file_name = 'n.csv'"), registry.limit(0), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_universe_csv_older_layouts(spark, tmp_path):
    from pitframe.sources.universe_csv import read_universe_csv, universe_symbols
    old = tmp_path / "old.csv"
    old.write_text("symbol,name,market_value\nAAA,Alpha,10.5\n,No Symbol,1\nBBB,\"Beta, Inc.\",n/a\n")
    rows = read_universe_csv(spark, str(old)).orderBy("file_order").collect()
    assert [r["symbol"] for r in rows] == ["AAA", None, "BBB"]
    assert all(r["date_added"] == D(2000, 1, 1) and r["index"] == "RUT2000" and r["date_removed"] is None
               for r in rows)
    assert rows[2]["name"] == "Beta, Inc." and rows[2]["market_value"] is None
    assert [r["symbol"] for r in universe_symbols(read_universe_csv(spark, str(old))).collect()] == ["AAA", "BBB"]
    bad = tmp_path / "bad.csv"
    bad.write_text("ticker,name\nAAA,Alpha\n")
    with pytest.raises(ValueError, match="no symbol column"):
        read_universe_csv(spark, str(bad))


def test_index_member_fallbacks(spark):
    onboarded = spark.createDataFrame([("CCC",), ("AAA",), ("BBB",), ("AAA",)], "symbol string")
    no_universe = U.index_members(None, onboarded).orderBy("priority").collect()
    assert [(r["symbol"], r["priority"]) for r in no_universe] == [("AAA", 1), ("BBB", 2), ("CCC", 3)]
    unlabeled = spark.createDataFrame([("AAA", 5.0), ("CCC", 9.0), ("ZZZ", 1.0)], "symbol string, market_value double")
    got = U.index_members(unlabeled, onboarded).orderBy("priority").collect()
    assert [r["symbol"] for r in got] == ["CCC", "AAA"]


def test_macro_dry_run_writes_nothing(spark, tmp_path):
    store = macro_store(spark, str(tmp_path / "macro"))
    report = load_macro_batches(store, _obs(spark, VINTAGES), _registry(spark), dry_run=True)
    assert report.agg(F.sum("rows_added")).first()[0] > 0
    assert store.read().count() == 0


def test_work_lists_keep_removed_symbols_unless_active_only(spark):
    from pitframe.operators import coverage as C
    universe = spark.createDataFrame([
        ("AAA", "Alpha", 10.0, "SP500", D(2024, 1, 2), None),
        ("OLD", "Gone", 50.0, "SP500", D(2024, 1, 2), D(2024, 6, 30)),
        ("NEW", "Fresh", 5.0, "SP500", D(2024, 1, 2), None),
    ], "symbol string, name string, market_value double, index string, date_added date, date_removed date")
    ledger = spark.createDataFrame([("AAA", "onboarded", D(2024, 2, 1)), ("OLD", "onboarded", D(2024, 2, 1))],
                                   LANDED_SCHEMAS["ledger_entries"])
    nobody = spark.createDataFrame([], "symbol string")
    registry = spark.createDataFrame([], LANDED_SCHEMAS["fund_registry"])
    today = D(2024, 12, 31)
    assert {r[0] for r in C.update_candidates(universe, ledger, nobody, today).collect()} == {"AAA", "OLD"}
    assert {r[0] for r in C.update_candidates(universe, ledger, nobody, today, active_only=True).collect()} == {"AAA"}
    onboarded = ledger.select("symbol")
    assert [r[0] for r in U.index_members(universe, onboarded).orderBy("priority").collect()] == ["OLD", "AAA"]
    assert [r[0] for r in U.index_members(universe, onboarded, active_only=True).collect()] == ["AAA"]
    unlisted = universe.union(spark.createDataFrame(
        [("GONE2", "Gone too", 99.0, "SP500", D(2024, 1, 2), D(2024, 3, 31))], universe.schema))
    assert [r[0] for r in C.onboard_candidates(unlisted, ledger, nobody, registry, 5).orderBy("position").collect()] \
        == ["GONE2", "NEW"]
    assert [r[0] for r in C.onboard_candidates(unlisted, ledger, nobody, registry, 5, active_only=True).collect()] \
        == ["NEW"]


def test_holdings_merge_across_indices(spark):
    clean = spark.createDataFrame([
        ("f1", D(2024, 3, 31), 1, "AAA", "Alpha Large", 50.0, "SP500"),
        ("f2", D(2024, 3, 31), 1, "AAA", "Alpha Small", 5.0, "RUT2000"),
        ("f2", D(2024, 3, 31), 2, "BBB", None, 7.0, "RUT2000"),
        ("f2", D(2024, 3, 31), 3, "BBB", "Beta", None, "RUT2000"),
        ("f1", D(2024, 6, 30), 1, "AAA", "Alpha", 55.0, "SP500"),
    ], "file_name string, as_of date, line_no int, symbol string, name string, market_value double, index string")
    got = {(r["as_of"], r["symbol"]): r for r in U.merge_holdings(clean).collect()}
    a = got[(D(2024, 3, 31), "AAA")]
    assert (a["name"], a["market_value"], a["index"]) == ("Alpha Large", 50.0, "SP500,RUT2000")
    b = got[(D(2024, 3, 31), "BBB")]
    assert (b["name"], b["market_value"], b["index"]) == ("Beta", 7.0, "RUT2000")
    assert got[(D(2024, 6, 30), "AAA")]["index"] == "SP500"


def test_history_window_on_leap_day(spark):
    bars = spark.createDataFrame([("AAA", D(2014, 2, 27)), ("AAA", D(2014, 2, 28)), ("AAA", D(2024, 2, 28)),
                                  ("AAA", D(2024, 2, 29))], "symbol string, date date")
    lo, hi = B.history_bounds(D(2024, 2, 29), 10)
    got = sorted(r["date"] for r in B.bars_in_window(bars, lo, hi).collect())
    # Ten years before 29 February is the 28th; today itself is outside the window.
    assert got == [D(2014, 2, 28), D(2024, 2, 28)]


def test_membership_parse_dirty_rows(spark):
    from pitframe.operators.membership import membership_summary, parse_membership
    raw = spark.createDataFrame([
        ("  AAA ", "2001-01-02", "2005-06-30"),
        ("  AAA ", "2001-01-02", "2005-06-30"),     # exact repeat: kept
        ("aaa", "2010-03-01", ""),                   # lower case stays as written; empty end: active
        ("BBB", "not-a-date", ""),                   # bad start: dropped
        ("CCC", "03/15/2004", "2006-01-01"),         # mm/dd/yyyy start: dropped
        ("DDD", "2004-01-01", "TBD"),                # unparseable end: active
        ("   ", "2004-01-01", ""),                   # blank ticker: dropped
    ], "ticker string, start_date string, end_date string").toDF(" ticker ", "start_date", "end_date ")
    spans = parse_membership(raw)
    got = sorted((r["ticker"], r["date_added"], r["date_removed"]) for r in spans.collect())
    assert got == [("AAA", D(2001, 1, 2), D(2005, 6, 30)), ("AAA", D(2001, 1, 2), D(2005, 6, 30)),
                   ("DDD", D(2004, 1, 1), None), ("aaa", D(2010, 3, 1), None)]
    assert {r["index"] for r in spans.collect()} == {"SP500"}
    s = membership_summary(spans).first()
    assert (s["tickers"], s["spans"], s["active_spans"], s["ended_spans"]) == (3, 4, 2, 2)
    with pytest.raises(ValueError, match="end_date"):
        parse_membership(raw.drop("end_date "))


def test_quote_payload_leniency(spark):
    # Made-up vendor quote payloads.
    quotes = spark.createDataFrame([
        ("AAA", ts(2024, 5, 1, 15), json.dumps({"marketCap": "1500000000", "trailingPE": "NaN", "forwardPE": 12.5,
                                                 "targetMeanPrice": 30, "recommendationMean": 1.8,
                                                 "numberOfAnalystOpinions": "12"})),
        ("BBB", ts(2024, 5, 1, 15), json.dumps({"marketCap": 0, "targetMeanPrice": 0})),        # both dropped
        ("CCC", ts(2024, 5, 1, 15), '{"marketCap": 2000000, "targetMeanPrice": 5'),            # truncated
        ("DDD", ts(2024, 5, 1, 15), json.dumps({"targetMeanPrice": "41.5", "recommendationMean": "2"})),
    ], LANDED_SCHEMAS["quote_payloads"])
    fund = {r["symbol"]: r for r in S.fundamentals_extract(quotes).collect()}
    assert set(fund) == {"AAA"}
    assert fund["AAA"]["market_cap"] == 1.5e9 and fund["AAA"]["trailing_pe"] is None
    assert fund["AAA"]["forward_pe"] == 12.5 and fund["AAA"]["collected_on"] == D(2024, 5, 1)
    est = {r["symbol"]: r for r in S.analyst_extract(quotes).collect()}
    assert set(est) == {"AAA", "DDD"}
    assert est["AAA"]["analyst_recommendation"] == "1.8" and est["AAA"]["analyst_count"] == 12
    assert est["DDD"]["analyst_target_mean"] == 41.5 and est["DDD"]["analyst_count"] is None
    assert est["DDD"]["report_date_known"] is False


def test_nearest_expiries_sorts_by_date(spark):
    chains = spark.createDataFrame([
        _chain("ABC", D(2024, 5, 1), e, [_contract(100.0)], None, ts(2024, 5, 1, 20))
        for e in ["2024-09-20", "2024-05-17", "not-listed", "2024-06-21", "2024-05-17", "2024-12-20", "2024-07-19"]
    ], LANDED_SCHEMAS["option_chains"])
    got = [(r["expiry"], r["rank"]) for r in S.nearest_expiries(chains, 4).orderBy("rank").collect()]
    assert got == [(D(2024, 5, 17), 1), (D(2024, 6, 21), 2), (D(2024, 7, 19), 3), (D(2024, 9, 20), 4)]


def test_cik_map_last_entry_wins(spark):
    tickers = spark.createDataFrame([
        (0, 111, "abc", "Abc Old"), (1, 222, "ABC", "Abc New"), (2, None, "NUL", "No id"), (3, 333, None, "No ticker"),
        (4, 4444, "xyz", "Xyz"),
    ], LANDED_SCHEMAS["ticker_map"])
    got = {r["ticker_key"]: (r["cik"], r["cik10"]) for r in S.cik_map(tickers).collect()}
    assert got == {"ABC": (222, "0000000222"), "XYZ": (4444, "0000004444")}


def test_conform_fills_and_orders_columns(spark):
    from pitframe.operators.tables import ANALYST_ESTIMATES, conform
    rows = spark.createDataFrame([("post-market", "AAA", D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 2), "yfinance",
                                   ts(2024, 1, 2, 21), "extra")],
                                 "report_time_marker string, symbol string, period_start_date date, "
                                 "period_end_date date, report_date date, source string, collected_at timestamp, "
                                 "unused string")
    out = conform(rows, ANALYST_ESTIMATES)
    assert out.columns == ANALYST_ESTIMATES.columns
    assert [f.dataType for f in out.schema] == [f.dataType for f in ANALYST_ESTIMATES.schema]
    r = out.first()
    assert r["symbol"] == "AAA" and r["analyst_target_mean"] is None and r["analyst_count"] is None
