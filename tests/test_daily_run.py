"""The daily run: steps compose, stores stay keyed, and a second run on the same day adds nothing."""

import datetime as dt

from pyspark.sql import functions as F

from pitframe.plans.bars import bar_store
from pitframe.plans.daily import SUMMARY_SCHEMA, run_daily

TODAY = dt.date(2026, 12, 31)


def test_daily_run_twice(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    state = str(tmp_path / "state")
    first = {r["step"]: r for r in run_daily(spark, root, state, TODAY).collect()}
    assert [f.name for f in SUMMARY_SCHEMA.fields] == list(next(iter(first.values())).asDict())
    assert first["universe"]["detail"] == "refreshed"
    assert first["update"]["succeeded"] == first["update"]["symbols"]
    stored = bar_store(spark, f"{state}/ohlcv").read()
    rows = stored.count()
    assert rows == first["onboard"]["rows_written"] + first["update"]["rows_written"]
    assert stored.select("symbol", "date").distinct().count() == rows
    assert stored.where(F.col("date") > F.lit(TODAY)).count() == 0

    second = {r["step"]: r for r in run_daily(spark, root, state, TODAY).collect()}
    assert second["universe"]["detail"] == "kept"
    assert second["update"]["rows_written"] == 0 and second["onboard"]["rows_written"] == 0
    assert second["macro"]["rows_written"] == 0 and second["analyst_estimates"]["rows_written"] == 0
    assert bar_store(spark, f"{state}/ohlcv").read().count() == rows
    # Symbols onboarded today are not updated again today.
    assert second["update"]["symbols"] == first["update"]["symbols"]
