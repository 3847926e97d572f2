"""Legacy fundamentals migration on hand-built legacy files (made up for the tests)."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from pitframe.operators import snapshots as S
from pitframe.plans.migrate import (LEGACY_FUNDAMENTALS_SCHEMA, fundamentals_migrate, migrate_fundamentals,
                                    read_legacy_fundamentals)
from pitframe.plans.snapshots import fundamentals_store
from pitframe.sources.landed import LANDED_SCHEMAS

D = dt.date


def _legacy_frame(dates):
    rows = []
    for i, d in enumerate(dates):
        row = {f.name: None for f in LEGACY_FUNDAMENTALS_SCHEMA.fields}
        row.update(as_of=d, market_cap=1e9 + i, trailing_pe=10.0 + i, analyst_recommendation="2.1", analyst_count=7)
        rows.append(row)
    return pd.DataFrame(rows, columns=LEGACY_FUNDAMENTALS_SCHEMA.fieldNames())


def test_migration_dates_by_filing_and_is_idempotent(spark, tmp_path):
    legacy_dir = tmp_path / "legacy"
    legacy_dir.mkdir()
    # One file named after its symbol, one symbol= folder as a partitioned writer leaves it.
    _legacy_frame([D(2024, 3, 1), D(2024, 5, 2), D(2024, 5, 20)]).to_parquet(legacy_dir / "abc.parquet")
    (legacy_dir / "symbol=XYZ").mkdir()
    _legacy_frame([D(2024, 1, 10)]).to_parquet(legacy_dir / "symbol=XYZ" / "part-0.parquet")
    (legacy_dir / "broken.parquet").write_bytes(b"not parquet")
    legacy = read_legacy_fundamentals(spark, str(legacy_dir))
    assert sorted({r["symbol"] for r in legacy.collect()}) == ["ABC", "XYZ"]

    tickers = spark.createDataFrame([(0, 42, "ABC", "Abc Corp")], LANDED_SCHEMAS["ticker_map"])
    recent = {"filings": {"recent": {"form": ["10-Q", "10-K"], "filingDate": ["2024-05-01", "2024-02-15"]}}}
    payloads = spark.createDataFrame([(42, dt.datetime(2024, 6, 1), json.dumps(recent))],
                                     LANDED_SCHEMAS["filing_payloads"])
    ciks, filings = S.cik_map(tickers), S.filings_flatten(payloads)
    store = fundamentals_store(spark, str(tmp_path / "fundamentals"))

    dry = {r["symbol"]: r for r in migrate_fundamentals(legacy, ciks, filings, store, dry_run=True).collect()}
    assert store.read().count() == 0
    # ABC: 2024-03-01 -> filing 2024-02-15; 2024-05-02 and 2024-05-20 -> 2024-05-01 (one key, first wins).
    assert (dry["ABC"]["rows"], dry["ABC"]["filing_hits"], dry["ABC"]["rows_written"]) == (3, 3, 2)
    assert (dry["XYZ"]["filing_misses"], dry["XYZ"]["rows_written"]) == (1, 1)

    only = migrate_fundamentals(legacy, ciks, filings, store, symbols=["xyz"]).collect()
    assert [(r["symbol"], r["rows_written"]) for r in only] == [("XYZ", 1)]
    done = {r["symbol"]: r["rows_written"] for r in migrate_fundamentals(legacy, ciks, filings, store).collect()}
    assert done == {"ABC": 2, "XYZ": 0}
    stored = {(r["symbol"], r["period_start_date"]): r for r in store.read().collect()}
    assert stored[("ABC", D(2024, 5, 1))]["market_cap"] == 1e9 + 1 and stored[("ABC", D(2024, 5, 1))]["report_date_known"]
    assert stored[("XYZ", D(2024, 1, 10))]["report_date_known"] is False
    assert {r["rows_written"] for r in migrate_fundamentals(legacy, ciks, filings, store).collect()} == {0}


def test_symbols_with_special_characters_survive(spark, tmp_path):
    folder = tmp_path / "legacy"
    frame = spark.createDataFrame(_legacy_frame([D(2024, 1, 10)]), LEGACY_FUNDAMENTALS_SCHEMA)
    symbols = ["^IDX", "A B", "BRK/B", "A+B", "50%"]
    for symbol in symbols:
        frame.withColumn("symbol", F.lit(symbol)).write.mode("append").partitionBy("symbol").parquet(str(folder))
    _legacy_frame([D(2024, 1, 10)]).to_parquet(folder / "^C D.parquet")
    found = {r["symbol"] for r in read_legacy_fundamentals(spark, str(folder)).collect()}
    assert found == {*symbols, "^C D"}


def test_landed_legacy_rows_take_their_symbol_from_the_file(spark, data_root):
    root = f"{data_root}/sf0.001"
    legacy = pd.read_parquet(f"{root}/legacy_fundamentals.parquet")
    per_file = legacy.groupby(legacy.file_name.str.extract(r"([^/]+)\.parquet$")[0].str.upper()).size()
    report = {r["symbol"]: r for r in fundamentals_migrate(spark, root).collect()}
    assert {s: r["rows"] for s, r in report.items()} == per_file.to_dict()
    assert all(0 < r["rows_written"] <= r["rows"] == r["filing_hits"] + r["filing_misses"] for r in report.values())
