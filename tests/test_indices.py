"""Index levels: history for new symbols, then whatever came since the last stored day (made-up bars)."""

import datetime as dt

from pitframe.plans.bars import index_store, ingest_indices
from pitframe.sources.landed import LANDED_SCHEMAS


def _bar(symbol, day, close, landed):
    return (symbol, dt.datetime(*day, 5), close, close, close, close, None, 0.0, 0.0, f"{symbol}.parquet", dt.datetime(*landed))


def test_index_ingest_bootstraps_then_continues(spark, tmp_path):
    rows = [_bar("^AA", (2010, 1, 5), 1.0, (2026, 1, 1)), _bar("^AA", (2026, 1, 5), 2.0, (2026, 1, 5)),
            _bar("^AA", (2026, 1, 7), 9.0, (2026, 1, 7)), _bar("^NAN", (2026, 1, 5), float("nan"), (2026, 1, 5))]
    store = index_store(spark, str(tmp_path / "indices"))

    def run(bars, today):
        raw = spark.createDataFrame(bars, LANDED_SCHEMAS["index_bars"])
        found = ingest_indices(raw, spark.createDataFrame([("^AA",), ("^NAN",)], "symbol string"), store, today)
        return {r.symbol: tuple(r)[1:] for r in found.collect()}

    first = run(rows, dt.date(2026, 1, 7))  # neither older than ten years nor today's bar
    assert first == {"^AA": ("bootstrap", 1, True, dt.date(2026, 1, 5), 2.0), "^NAN": ("bootstrap", 0, False, None, None)}
    later = [*rows, _bar("^AA", (2026, 1, 5), 5.0, (2026, 1, 8)), _bar("^AA", (2026, 1, 8), 3.0, (2026, 1, 8))]
    second = run(later, dt.date(2026, 1, 8))
    assert second["^AA"] == ("incremental", 2, True, dt.date(2026, 1, 8), 3.0)
    assert run(later, dt.date(2026, 1, 8))["^AA"] == ("incremental", 0, True, dt.date(2026, 1, 8), 3.0)
