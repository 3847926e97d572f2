"""Set-based jobs against sequential Python folds on seeded random rows (made up for the tests)."""

import datetime as dt
import math
import random

import pytest

from pitframe.functions import SENTINEL_END
from pitframe.operators import universe as U
from pitframe.operators import vintages as V
from pitframe.sources.landed import LANDED_SCHEMAS
from tests.frames import assert_same_rows, rows_of_records, rows_of_spark

D0 = dt.date(2020, 1, 1)


def _random_vintages(rng):
    rows = []
    for n in range(400):
        series = rng.choice(["S1", "S2", "S3"])
        period = D0 + dt.timedelta(days=30 * rng.randrange(6))
        report = period + dt.timedelta(days=rng.randrange(1, 200))
        value = rng.choice([None, float("nan")] + [round(rng.uniform(-5, 5), 2) for _ in range(8)])
        extract = f"e{rng.randrange(5)}"
        landed = dt.datetime(2021, 1, 1) + dt.timedelta(days=int(extract[1:]), hours=rng.randrange(3))
        rows.append((series, period, report, value, extract, landed))
    return rows + rows[:40]  # repeated rows


def _expected_as_of(rows, d):
    def order(r):
        v = r[3]
        return (r[5], r[4], v is None, math.isnan(v) if v is not None else False, v if v is not None else 0.0)
    first = {}
    for r in sorted(rows, key=order):
        first.setdefault((r[0], r[1], r[2]), r)
    present = [r for r in first.values() if r[3] is not None and not math.isnan(r[3])]
    by_period = {}
    for r in present:
        by_period.setdefault((r[0], r[1]), []).append(r)
    out = []
    for (series, period), vs in by_period.items():
        vs.sort(key=lambda r: r[2])
        for i, r in enumerate(vs):
            valid_to = vs[i + 1][2] - dt.timedelta(days=1) if i + 1 < len(vs) else SENTINEL_END
            if r[2] <= d <= valid_to:
                out.append((series, period, r[3], r[2], valid_to, i + 1))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_matches_sequential_definition(spark, seed):
    rng = random.Random(seed)
    rows = _random_vintages(rng)
    obs = spark.createDataFrame(rows, LANDED_SCHEMAS["vintage_obs"])
    registry = spark.createDataFrame([], LANDED_SCHEMAS["series_registry"])
    macro = V.vintages_normalize(obs, registry).cache()
    for d in (dt.date(2020, 3, 1), dt.date(2020, 6, 15), dt.date(2021, 1, 1)):
        got = V.vintage_as_of(macro, d).select("series_id", "period_start_date", "value", "report_date",
                                                "valid_to_date", "revision_rank")
        assert_same_rows(rows_of_spark(got), rows_of_records(_expected_as_of(rows, d)))


def _streaks_by_fold(rows, threshold=5):
    state = {}
    for seq, _run, _dt, symbol, success, _rows, reason, ts, *_ in sorted({r[0]: r for r in rows}.values()):
        if symbol is None:
            continue
        if success:
            state.pop(symbol, None)
        else:
            n = state.get(symbol, (0,))[0] + 1
            state[symbol] = (n, ts, None if reason is None else reason[:200])
    return [(s, n, ts, why, n >= threshold) for s, (n, ts, why) in state.items()]


def _universe_by_fold(snapshots):
    universe = {}
    for as_of in sorted({s[0] for s in snapshots}):
        present = {s[1]: s for s in snapshots if s[0] == as_of}
        for symbol, s in present.items():
            old = universe.get(symbol)
            universe[symbol] = (s[2], s[3], s[4], old[3] if old else as_of, None)
        for symbol, u in universe.items():
            if symbol not in present and u[4] is None:
                universe[symbol] = (*u[:4], as_of)
    return [(sym, *u) for sym, u in universe.items()]


@pytest.mark.parametrize("seed", [5, 6])
def test_universe_matches_snapshot_by_snapshot_fold(spark, seed):
    rng = random.Random(seed)
    dates = [dt.date(2024, 3, 31) + dt.timedelta(days=91 * i) for i in range(6)]
    snaps = []
    for d in dates:
        for symbol in rng.sample([f"T{i:02d}" for i in range(25)], rng.randrange(5, 20)):
            snaps.append((d, symbol, rng.choice([None, f"Name {symbol}"]),
                          rng.choice([None, round(rng.uniform(1, 100), 2)]), rng.choice(["SP500", "RUT2000"])))
    df = spark.createDataFrame(snaps, "as_of date, symbol string, name string, market_value double, index string")
    got = U.apply_snapshots(df).select(*U.UNIVERSE_COLUMNS)
    assert_same_rows(rows_of_spark(got), rows_of_records(_universe_by_fold(snaps)))
