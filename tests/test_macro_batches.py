"""The one-pass batch load equals loading extract by extract."""

import pytest
from pyspark.sql import functions as F

from pitframe.plans.vintages import batch_numbers, load_macro_batch, load_macro_batches, macro_store, read_macro
from pitframe.sources.landed import read_landed
from tests.frames import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_equals_batch_loop(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    obs = read_landed(spark, root, "vintage_obs")
    registry = read_landed(spark, root, "series_registry")
    # Start both stores from the same first extract, so stored rows take part.
    order = [r["extract_id"] for r in batch_numbers(obs).orderBy("batch").collect()]
    first, rest = order[0], order[1:]
    loop_store = macro_store(spark, str(tmp_path / "loop"))
    pass_store = macro_store(spark, str(tmp_path / "pass"))
    for store in (loop_store, pass_store):
        load_macro_batch(store, obs.where(F.col("extract_id") == first))
    expected = []
    for ext in rest:
        rows = load_macro_batch(loop_store, obs.where(F.col("extract_id") == ext)).collect()
        expected += [(ext, r["series_id"], r["revisions"], r["rows_added"]) for r in rows]
    report = load_macro_batches(pass_store, obs.where(F.col("extract_id").isin(rest)), registry)
    got = report.select("extract_id", "series_id", "revisions", "rows_added")
    assert_same_rows(rows_of_spark(got), sorted(expected, key=repr))
    in_one_pass, in_a_loop = (rows_of_spark(read_macro(s, registry).drop("collected_at")) for s in (pass_store, loop_store))
    assert_same_rows(in_one_pass, in_a_loop)
    # A rerun adds nothing.
    again = load_macro_batches(pass_store, obs, registry)
    assert again.agg(F.sum("rows_added")).first()[0] in (0, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_later_load_reports_what_one_load_of_everything_does(spark, data_root, tmp_path, folder):
    obs, registry = (read_landed(spark, f"{data_root}/{folder}", t) for t in ("vintage_obs", "series_registry"))
    whole, split = (macro_store(spark, str(tmp_path / name)) for name in ("whole", "split"))
    expected = load_macro_batches(whole, obs, registry)
    batches = batch_numbers(obs).checkpoint()
    cut = batches.count() - 1
    part = lambda of_part: obs.join(batches.where(of_part), "extract_id", "left_semi")
    load_macro_batches(split, part(f"batch <= {cut}"), registry)
    later = load_macro_batches(split, part(f"batch > {cut}"), registry)
    assert_same_rows(rows_of_spark(later.drop("batch")), rows_of_spark(expected.where(f"batch > {cut}").drop("batch")))
    assert_same_rows(rows_of_spark(split.read()), rows_of_spark(whole.read()))
