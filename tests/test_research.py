"""Judging stored histories, and merging snapshots into a stored universe, on small made-up landings."""

import pytest

from pitframe.plans import research, universe
from pitframe.plans.bars import bars_restated
from pitframe.sources.landed import LANDED_SCHEMAS, landed_path
from tests.frames import assert_same_rows, rows_of_spark
from tests.test_reruns import D, LANDED, TS, bar, holdings, land, rows


def test_holes_between_stored_bars(spark, land):
    day = lambda n: D(2026, 1, n)
    root = land(price_bars=[*(bar("AA", day(n), 1.0, LANDED) for n in (5, 6, 7, 8, 9, 12)), *(bar("BB", day(n), 1.0, LANDED) for n in (6, 9, 12)),
                            bar("CC", day(5), 1.0, LANDED), bar("CC", day(9), 1.0, LANDED), bar("CC", day(9), 2.0, LANDED, "b")])
    assert rows(research.bars_holes(spark, root)) == [("BB", day(7), day(8), 2), ("CC", day(6), day(8), 3)]


def test_restated_symbols_are_loaded_anew(spark, land, tmp_path):
    later, path = TS(2026, 7, 1), str(tmp_path / "ohlcv")
    root = land(price_bars=[bar("AA", D(2026, 1, 5), 1.0, LANDED), bar("AA", D(2026, 1, 5), 2.0, later), bar("AA", D(2026, 1, 6), 3.0, LANDED),
                            bar("BB", D(2026, 1, 5), 7.0, LANDED), bar("BB", D(2026, 1, 5), 7.0, later)])
    found = research.bars_reload(spark, root, path).select("symbol", "date", "close", "old_close")
    assert rows(found) == [("AA", D(2026, 1, 5), 2.0, 1.0), ("AA", D(2026, 1, 6), 3.0, 3.0)]
    assert [r.symbol for r in bars_restated(spark, root).collect()] == ["AA"]
    corrected = research.bar_store(spark, path).read().select("symbol", "date", "close")
    assert rows(corrected) == [("AA", D(2026, 1, 5), 2.0), ("AA", D(2026, 1, 6), 3.0), ("BB", D(2026, 1, 5), 7.0)]


def test_members_of_the_time_against_survivors(spark, land):
    root = land(membership_rows=[("AA", "2026-01-31", ""), ("BB", "2025-12-01", "2026-02-28"), ("BB", "2026-01-01", "2026-02-10")],
                price_bars=[bar(s, D(2026, m, 5), c, LANDED) for s, m, c in [("AA", 1, 1.0), ("AA", 2, 2.0), ("BB", 1, 4.0), ("BB", 2, 1.0)]])
    assert rows(research.survivorship_bias(spark, root, today=D(2026, 3, 15))) == [
        (D(2026, 1, 1), 1, 0, 0, None, None), (D(2026, 2, 1), 2, 2, 1, 0.125, 1.0), (D(2026, 3, 1), 1, 0, 0, None, None)]


def test_revisions_and_volatility_by_hand(spark, land):
    obs = lambda reported, value: ("GDP", D(2026, 1, 1), reported, value, "e", LANDED)
    contract = lambda strike, price, vol: (strike, price, 1.0, 1.0, 1.0, 1.0, vol, True)
    root = land(vintage_obs=[obs(D(2026, 2, 1), 1.0), obs(D(2026, 3, 1), 4.0), obs(D(2026, 4, 1), 3.0), obs(D(2026, 5, 1), None)],
                option_chains=[("AA", D(2026, 1, 5), "2026-01-15", [contract(10.0, 3.0, 0.2), contract(12.0, 2.0, 0.3), contract(14.0, 1.0, None)],
                                [contract(10.0, 1.0, 0.2), contract(12.0, 2.5, 0.5), contract(14.0, 1.0, 0.1)], LANDED)])
    assert rows(research.revision_bias(spark, root)) == [("GDP", 1, 1, 2.0, 2.0, 31.0)]
    assert rows(research.iv_history(spark, root)) == [("AA", D(2026, 1, 5), D(2026, 1, 15), 12.0, 0.4, 10)]


def test_changes_of_the_universe(spark, land, tmp_path):
    files = [holdings(D(2026, 1, 1), ("AA", 75), ("BB", 25)), holdings(D(2026, 4, 1), ("AA", 50)), holdings(D(2026, 7, 1), ("AA", 50), ("BB", 9), ("CC", 1)),
             holdings(D(2026, 10, 1), ("AA", 60))]
    root, path = land(holding_files=files), str(tmp_path / "universe")
    update = lambda month: rows(universe.universe_update(spark, root, D(2026, month, 1), path, str(tmp_path / "problems")).select("symbol", "change", "date_removed"))
    assert update(4) == [("AA", "updated", None), ("BB", "removed", D(2026, 4, 1))]
    assert update(4) == update(5) == []
    assert update(7) == [("BB", "rejoined", None), ("CC", "added", None)]
    assert update(10) == [("AA", "updated", None), ("BB", "removed", D(2026, 10, 1)), ("CC", "removed", D(2026, 10, 1))]
    with pytest.raises(ValueError):
        update(7)


def test_merging_snapshot_by_snapshot_gives_the_replayed_universe(spark, data_root, tmp_path):
    root, path = f"{data_root}/odd", str(tmp_path / "universe")
    dates = sorted(r.as_of for r in spark.read.schema(LANDED_SCHEMAS["holding_files"]).parquet(landed_path(root, "holding_files")).select("as_of").distinct().collect())
    for day in (dates[0], dates[1], dates[-1]):
        universe.universe_update(spark, root, day, path)
    stored = spark.read.parquet(path)
    newest = stored.where(stored.version == len(dates)).select(*universe.U.UNIVERSE_COLUMNS)
    assert_same_rows(rows_of_spark(newest), rows_of_spark(universe.universe_refresh(spark, root)))
