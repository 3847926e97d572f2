"""Macro vintages: validity intervals, revision ranks, as-of reads and revision chains.

A vintage is one published value of a (series, period). Its validity runs from
its report date to the day before the next vintage of the same period, or is
open-ended (9999-12-31). Intervals and ranks are always derived over the whole
merged history of a period, never over a date-filtered subset, so loading
extracts one at a time or all at once gives the same table.

All windows are partitioned by (series_id, period_start_date): a handful of
vintages per partition, so no partition can grow with the number of series or
periods, and validity, rank and change share one shuffle and sort.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitframe.functions import SENTINEL_END, nan_to_null
from pitframe.operators.tables import MARKER_POST, SOURCE_MACRO, asc_nulls_last, conform, first_by_order, MACRO

OBS_KEY = ["series_id", "date", "realtime_start"]
VINTAGE_KEY = ["series_id", "period_start_date", "report_date"]
DEFAULT_LOOKBACK_DAYS = 7
BOOTSTRAP_DATE = _dt.date(1990, 1, 1)


def _period_window() -> Window:
    return Window.partitionBy("series_id", "period_start_date").orderBy("report_date")


def dedup_extracts(obs: DataFrame) -> DataFrame:
    """One row per (series_id, date, realtime_start) across overlapping extracts.

    The first landed row wins (then extract id, then the smaller value with nulls
    last); its value is kept even when it is null. Rows are hash-partitioned by
    (series, period) first: that partitioning also serves the validity and rank
    windows downstream, so deduplication and intervals share one shuffle.
    """
    order = [F.col("landed_at").asc(), F.col("extract_id").asc(), *asc_nulls_last("value")]
    return first_by_order(obs.repartition("series_id", "date"), OBS_KEY, order)


def vintages_union(obs: DataFrame) -> DataFrame:
    """Union of all extracts as one archive per series, first landed copy per key."""
    return dedup_extracts(obs).select("series_id", "date", "realtime_start", "value")


def clean_vintages(obs: DataFrame) -> DataFrame:
    """Deduplicated vintages with withdrawn (null or NaN) values removed, as
    (series_id, period_start_date, report_date, value, collected_at).

    Deduplication comes first, so a key whose first landed copy is withdrawn stays
    withdrawn. ``collected_at`` is when the winning copy landed.
    """
    return (dedup_extracts(obs)
            .withColumn("value", nan_to_null("value"))
            .where(F.col("value").isNotNull())
            .select("series_id",
                    F.col("date").alias("period_start_date"),
                    F.col("realtime_start").alias("report_date"),
                    "value",
                    F.col("landed_at").alias("collected_at")))


def with_validity(vintages: DataFrame) -> DataFrame:
    """Add valid_to_date: the day before the next report date of the period, else open."""
    nxt = F.lead("report_date").over(_period_window())
    return vintages.withColumn("valid_to_date",
                               F.coalesce(F.date_sub(nxt, 1), F.lit(SENTINEL_END)))


def with_revision_rank(vintages: DataFrame) -> DataFrame:
    """Add revision_rank: 1-based position of the vintage by report date in its period."""
    return vintages.withColumn("revision_rank", F.row_number().over(_period_window()).cast("int"))


def validity_intervals(obs: DataFrame) -> DataFrame:
    return with_validity(clean_vintages(obs)).select(
        "series_id", "period_start_date", "report_date", "value", "valid_to_date")


def revision_ranks(obs: DataFrame) -> DataFrame:
    return with_revision_rank(clean_vintages(obs)).select(
        "series_id", "period_start_date", "report_date", "revision_rank")


def derive_macro(vintages: DataFrame, registry: DataFrame) -> DataFrame:
    """Macro table rows from clean vintages: validity, rank, release name and BT columns."""
    return as_macro(with_revision_rank(with_validity(vintages)), registry)


def as_macro(vintages: DataFrame, registry: DataFrame) -> DataFrame:
    """Macro table rows from vintages that have validity and rank: release name and BT columns are added.

    ``collected_at`` is the time of this run; landing times only order the rows.

    ``registry`` is the fixed series lookup (a few dozen rows); Spark broadcasts it by its measured size.
    Series ids compare exactly.
    """
    names = registry.select("series_id", "release_name")
    rows = vintages.join(names, "series_id", "left")
    rows = rows.withColumns({
        "period_end_date": F.col("period_start_date"),
        "report_time_marker": F.lit(MARKER_POST),
        "source": F.lit(SOURCE_MACRO),
        "collected_at": F.current_timestamp(),
    })
    return conform(rows, MACRO)


def vintages_normalize(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed observations -> typed macro rows (null values dropped before validity)."""
    return derive_macro(clean_vintages(obs), registry)


def vintage_as_of(macro: DataFrame, d: _dt.date | str, strict_end: bool = False) -> DataFrame:
    """The vintage of every (series, period) that was current on ``d``.

    ``valid_to_date`` is the last day a vintage is current, so the default test is
    ``valid_to_date >= d``. ``strict_end=True`` keeps the stricter historical
    test ``valid_to_date > d`` (or open-ended), which drops a period on the last
    day of its vintage. A single pushed-down filter: no shuffle once validity is stored.
    """
    d = F.lit(d).cast("date")
    ends = (F.col("valid_to_date") > d) | (F.col("valid_to_date") == F.lit(SENTINEL_END)) if strict_end \
        else F.col("valid_to_date") >= d
    return macro.where((F.col("report_date") <= d) & ends)


def revision_chain(vintages: DataFrame, series_ids: Sequence[str] | None = None,
                   period_start_date: _dt.date | str | None = None) -> DataFrame:
    """Every vintage with its rank and its change from the previous vintage.

    ``value_change_pct`` divides by the signed previous value and is null when
    that value is zero. Series and period filters are window partition keys, so
    applying them first is safe.
    """
    v = vintages
    if series_ids is not None:
        v = v.where(F.col("series_id").isin(list(series_ids)) if series_ids else F.lit(False))
    if period_start_date is not None:
        v = v.where(F.col("period_start_date") == F.lit(period_start_date).cast("date"))
    w = _period_window()
    prev = F.lag("value").over(w)
    return v.select(
        "series_id", "period_start_date", "report_date", "value",
        F.row_number().over(w).cast("int").alias("revision_rank"),
        (F.col("value") - prev).alias("value_change"),
        ((F.try_divide(F.col("value"), prev) - F.lit(1.0)) * F.lit(100.0)).alias("value_change_pct"),
    )


def revisions_detect(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per series with incoming rows: incoming vintages that revise a stored period.

    A vintage counts when its (series, period) is stored but its report date is
    not. New periods and already-stored keys count as zero. Inputs are clean
    vintages (series_id, period_start_date, report_date). Both sides are read
    once: their keys are unioned with a source flag and partitioned by
    (series, period), where "period stored" is a window maximum.
    """
    flagged = (stored.select(*VINTAGE_KEY, F.lit(True).alias("_s"), F.lit(False).alias("_i"))
               .unionByName(incoming.select(*VINTAGE_KEY, F.lit(False).alias("_s"), F.lit(True).alias("_i")))
               .repartition("series_id", "period_start_date"))
    keys = flagged.groupBy(*VINTAGE_KEY).agg(F.max("_s").alias("_key_stored"), F.max("_i").alias("_incoming"))
    period_stored = F.max("_key_stored").over(Window.partitionBy("series_id", "period_start_date"))
    marked = keys.withColumn("_period_stored", period_stored).where(F.col("_incoming"))
    revises = F.col("_period_stored") & ~F.col("_key_stored")
    return (marked.groupBy("series_id")
            .agg(F.count_if(revises).cast("bigint").alias("revisions")))


def vintage_watermarks(stored: DataFrame, registry: DataFrame, bootstrap: _dt.date = BOOTSTRAP_DATE,
                       default_lookback: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per series, where the next extract must start.

    Series with stored rows resume at the last report date minus their lookback
    (revised series look back further); registry series with nothing stored
    start at the bootstrap date.
    """
    last = stored.groupBy("series_id").agg(F.max("report_date").alias("last_report_date"))
    reg = registry.select("series_id", "lookback_days")
    both = last.join(reg, "series_id", "full_outer")
    lookback = F.coalesce(F.col("lookback_days"), F.lit(default_lookback)).cast("int")
    return both.select(
        "series_id",
        "last_report_date",
        lookback.alias("lookback_days"),
        F.when(F.col("last_report_date").isNull(), F.lit(bootstrap))
         .otherwise(F.date_sub("last_report_date", lookback)).alias("resume_from"),
        F.when(F.col("last_report_date").isNull(), F.lit("bootstrap")).otherwise(F.lit("incremental")).alias("mode"),
    )
