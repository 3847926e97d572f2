"""Macro vintage jobs: normalisation, intervals, ranks, as-of reads and incremental loads."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.functions import nan_to_null
from pitframe.operators import vintages as V
from pitframe.operators.tables import MACRO, asc_nulls_last
from pitframe.session import prepare, scratch_path
from pitframe.sources.arrivals import Arrivals
from pitframe.sources.intervals import read_intervals, refresh_intervals
from pitframe.sources.landed import LANDED_SCHEMAS, Landing, landed_path
from pitframe.sources.stores import KeyedStore

DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_REVISION_CUTOFF = _dt.datetime(2026, 12, 23, tzinfo=_dt.timezone.utc)


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(prepare(spark), root)


def macro_rows(spark: SparkSession, root: str) -> DataFrame:
    """The macro table derived from every landed extract."""
    land = _landing(spark, root)
    return V.vintages_normalize(land.vintage_obs, land.series_registry)


def vintages_normalize(spark: SparkSession, root: str) -> DataFrame:
    return macro_rows(spark, root)


def vintages_union(spark: SparkSession, root: str) -> DataFrame:
    return V.vintages_union(_landing(spark, root).vintage_obs)


def validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return V.validity_intervals(_landing(spark, root).vintage_obs)


def revision_ranks(spark: SparkSession, root: str) -> DataFrame:
    return V.revision_ranks(_landing(spark, root).vintage_obs)


_AS_OF_COLUMNS = ["series_id", "period_start_date", "value", "report_date", "valid_to_date", "revision_rank"]


def vintage_as_of(spark: SparkSession, root: str, d: _dt.date = DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Every series and period as known on ``d``, by the macro store at ``store_path`` or else by all that landed."""
    macro = (read_macro(macro_store(spark, store_path), _landing(spark, root).series_registry) if store_path
             else macro_rows(spark, root))
    return V.vintage_as_of(macro, d).select(*_AS_OF_COLUMNS)


def vintage_as_of_strict(spark: SparkSession, root: str, d: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The as-of read with the strict end test (drops a period on its vintage's last day)."""
    return V.vintage_as_of(macro_rows(spark, root), d, strict_end=True).select(*_AS_OF_COLUMNS)


def revision_chain(spark: SparkSession, root: str, series_ids: Sequence[str] | None = None,
                   period_start_date: _dt.date | None = None) -> DataFrame:
    clean = V.clean_vintages(_landing(spark, root).vintage_obs)
    return V.revision_chain(clean, series_ids, period_start_date)


def revisions_detect(spark: SparkSession, root: str,
                     cutoff: _dt.datetime = DEFAULT_REVISION_CUTOFF) -> DataFrame:
    """Per series, vintages landed at or after ``cutoff`` that revise a period stored before it."""
    obs = _landing(spark, root).vintage_obs
    before = F.col("landed_at") < F.lit(cutoff)
    stored = V.clean_vintages(obs.where(before))
    incoming = V.clean_vintages(obs.where(~before))
    return V.revisions_detect(stored, incoming)


def vintage_watermarks(spark: SparkSession, root: str, bootstrap: _dt.date = V.BOOTSTRAP_DATE) -> DataFrame:
    land = _landing(spark, root)
    # A series whose values were all withdrawn keeps a row, without a report date.
    stored = land.vintage_obs.select(
        "series_id", F.when(nan_to_null("value").isNotNull(), F.col("realtime_start")).alias("report_date"))
    return V.vintage_watermarks(stored, land.series_registry, bootstrap)


# Stored form of the macro table: the first landed copy of every vintage key,
# withdrawn (null) values included so that a later copy of a withdrawn key cannot
# slip in. Validity and rank are derived from the merged history of each series that a
# batch touches, so an interval can never stay open after a later vintage arrives in another batch.
MACRO_STORE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("period_start_date", T.DateType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("release_name", T.StringType()),
])


def macro_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, MACRO_STORE_SCHEMA, tuple(V.VINTAGE_KEY),
                      sort=("series_id", "period_start_date", "report_date"), partition_col=None, table=MACRO)


def _as_stored(obs: DataFrame) -> DataFrame:
    return V.dedup_extracts(obs).select(
        "series_id", F.col("date").alias("period_start_date"), F.col("realtime_start").alias("report_date"),
        nan_to_null("value").alias("value"), F.col("landed_at").alias("collected_at"))


def _with_release(vintages: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Add the release name of each series as the registry has it; unlisted series have none."""
    if registry is None:
        return vintages.withColumn("release_name", F.lit(None).cast("string"))
    return vintages.join(registry.select("series_id", "release_name"), "series_id", "left")


def _present(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("value").isNotNull())


def load_macro_batch(store: KeyedStore, batch_obs: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Load one landed batch of vintage observations into the macro store.

    Returns one row per series in the batch with the revisions it brings and the
    rows it added. Stored rows win; rerunning a batch adds nothing.
    """
    incoming = _as_stored(batch_obs)
    stored = store.read()
    revisions = V.revisions_detect(_present(stored), _present(incoming)).checkpoint(eager=True)
    added = _present(store.insert(_with_release(incoming, registry), [F.col("collected_at").asc(), *asc_nulls_last("value")]))
    added_per_series = added.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows_added"))
    return (revisions.join(added_per_series, "series_id", "left")
            .select("series_id", "revisions",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))


def batch_numbers(obs: DataFrame) -> DataFrame:
    """extract_id -> 1-based batch number, by first landing time and then id.

    One row per landed extract; the single ordered partition holds extract ids
    only, never observations.
    """
    first = obs.groupBy("extract_id").agg(F.min("landed_at").alias("_first"))
    return first.select("extract_id", F.row_number().over(Window.orderBy("_first", "extract_id")).alias("batch"))


def load_macro_batches(store: KeyedStore, obs: DataFrame, registry: DataFrame, dry_run: bool = False) -> DataFrame:
    """Load landed extracts batch by batch, in landing order, in a single pass.

    Loading batch ``b`` sees exactly what batches before it stored, so each
    landed row carries its batch number (stored rows are batch 0) and every
    "stored before b" fact is a minimum over batch numbers inside the row's
    (series, period) partition: the batch where its key was first stored, and
    the first batch that stored any present vintage of its period. One
    shuffle by (series, period) serves deduplication, the winners, the revision
    test and the rows added; the winners of batches 1.. are appended once.

    Returns one row per (batch, series) with present incoming vintages:
    ``extract_id``, the series' watermark before the batch (``resume_from``),
    ``revisions`` (vintages revising a period stored before the batch) and
    ``rows_added``. Rerunning adds no row and reports no additions. A dry run
    reports the same figures and writes nothing (the bootstrap count of a first
    migration).
    """
    batches = batch_numbers(obs).checkpoint(eager=True)
    period = ["series_id", "period_start_date"]
    landed = obs.join(batches, "extract_id").select(
        "series_id", F.col("date").alias("period_start_date"), F.col("realtime_start").alias("report_date"),
        "value", "landed_at", "extract_id", "batch")
    history = store.read()
    # Only periods in the landed extracts can change; of all others just the last report date counts.
    stored = (history.join(landed.select(*period).distinct(), period, "left_semi")
              .select(*V.VINTAGE_KEY, "value", F.col("collected_at").alias("landed_at"),
                      F.lit("").alias("extract_id"), F.lit(0).alias("batch")))
    order = ["landed_at", "extract_id", *asc_nulls_last("value")]
    key_w = Window.partitionBy(*V.VINTAGE_KEY)
    period_w = Window.partitionBy(*period)
    ranked = (landed.unionByName(stored).repartition(*period)
              .withColumn("_k", F.row_number().over(key_w.orderBy("batch", *order)))
              .withColumn("_kb", F.row_number().over(Window.partitionBy(*V.VINTAGE_KEY, "batch").orderBy(*order)))
              .where(F.col("_kb") == 1)
              .withColumn("value", nan_to_null("value"))
              .withColumn("_present", F.col("value").isNotNull())
              .withColumn("_key_present_from",
                          F.min(F.when((F.col("_k") == 1) & F.col("_present"), F.col("batch"))).over(key_w))
              .withColumn("_period_from",
                          F.min(F.when((F.col("_k") == 1) & F.col("_present"), F.col("batch"))).over(period_w))
              .select(*V.VINTAGE_KEY, "value", "landed_at", "batch", "_k", "_present",
                      "_key_present_from", "_period_from")
              .checkpoint(eager=True))
    incoming = ranked.where((F.col("batch") > 0) & F.col("_present"))
    revises = ((F.col("_period_from") < F.col("batch"))
               & (F.col("_key_present_from").isNull() | (F.col("_key_present_from") >= F.col("batch"))))
    per_batch = incoming.groupBy("batch", "series_id").agg(
        F.count_if(revises).cast("bigint").alias("revisions"),
        F.count_if(F.col("_k") == 1).cast("bigint").alias("rows_added"))
    newest = (ranked.where((F.col("_k") == 1) & F.col("_present") & (F.col("batch") > 0))
              .select("series_id", "batch", "report_date")
              .unionByName(_present(history).select("series_id", F.lit(0).alias("batch"), "report_date"))
              .groupBy("series_id", "batch").agg(F.max("report_date").alias("_newest")))
    marks = (per_batch.select("series_id", "batch").unionByName(newest.select("series_id", "batch")).distinct()
             .join(newest, ["series_id", "batch"], "left")
             .withColumn("_last", F.max("_newest").over(
                 Window.partitionBy("series_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1))))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(V.DEFAULT_LOOKBACK_DAYS)).cast("int")
    report = (per_batch.join(marks.select("series_id", "batch", "_last"), ["series_id", "batch"], "left")
              .join(registry.select("series_id", "lookback_days"), "series_id", "left")
              .join(batches, "batch")
              .select("batch", "extract_id", "series_id",
                      F.when(F.col("_last").isNull(), F.lit(V.BOOTSTRAP_DATE))
                       .otherwise(F.date_sub("_last", lookback)).alias("resume_from"),
                      "revisions", "rows_added")
              .checkpoint(eager=True))
    if dry_run:
        return report
    # Winners of batches 1.. are exactly the keys not stored yet, one row each.
    store.append(_with_release(ranked.where((F.col("_k") == 1) & (F.col("batch") > 0))
                               .select(*V.VINTAGE_KEY, "value", F.col("landed_at").alias("collected_at")), registry))
    return report


def read_macro(store: KeyedStore, registry: DataFrame) -> DataFrame:
    """The macro table: stored vintages with validity, rank and release names.

    Validity and rank are read as they were last derived; only series that have changed since are derived anew.
    """
    refresh_intervals(store)
    return V.as_macro(read_intervals(store).drop("release_name"), registry)


def macro_update(spark: SparkSession, root: str, store_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Load landed extracts batch by batch (in landing order) and return the macro table.

    Each batch counts its revisions against what earlier batches stored and adds
    its net-new rows; validity and ranks are derived over the merged history.
    ``report_path`` gets one row per batch and series: its watermark before the batch, revisions and rows added. Files
    that the store has taken in are logged beside it and not opened again.
    """
    land = _landing(spark, root)
    store = macro_store(spark, store_path or scratch_path(spark, "macro"))
    extracts = Arrivals(spark, landed_path(root, "vintage_obs"), f"{store.path.rstrip('/')}-files")
    report = load_macro_batches(store, extracts.read(LANDED_SCHEMAS["vintage_obs"]), land.series_registry)
    report.write.mode("append").parquet(report_path or scratch_path(spark, "macro-report"))
    extracts.mark_read()
    return read_macro(store, land.series_registry)
