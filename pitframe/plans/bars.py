"""Daily bar jobs: normalise, deduplicate, store, consolidate, window, scan and ingest."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.operators import bars as B
from pitframe.operators.tables import INDICES, OHLCV, first_by_order, net_new, table_scan as scan_table
from pitframe.plans._common import landing, ledger_symbols
from pitframe.session import scratch_path
from pitframe.sources.arrivals import Arrivals
from pitframe.sources.landed import LANDED_SCHEMAS, landed_path
from pitframe.sources.spans import stored_spans
from pitframe.sources.stores import KeyedStore, read_or_empty

TODAY = _dt.date(2026, 12, 31)
INDEX_TODAY = _dt.date(2026, 12, 30)
WITHDRAWN_DAY = _dt.date(2026, 6, 30)
HISTORY_YEARS = 10
INSERT_CUTOFF = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def bar_store(spark: SparkSession, path: str) -> KeyedStore:
    """The year-partitioned keyed bar table at ``path``."""
    return KeyedStore(spark, path, B.STORED_BAR_SCHEMA, tuple(B.BAR_KEY), sort=("date", "symbol"), table=OHLCV,
                      names={"date": "period_start_date"})


def append_bars(store: KeyedStore, raw: DataFrame) -> DataFrame:
    """Insert landed bars into the store in landing order; returns the net-new rows.

    A key already stored is never replaced, so a later re-adjusted price does not
    overwrite the first one. Loading files one by one, all at once or twice gives
    the same table.
    """
    incoming = (B.normalize_bars(raw, keep=["landed_at", "source_file"])
                .withColumn("year", F.year("date")))
    return store.insert(incoming, B.landing_order())


def bars_normalize(spark: SparkSession, root: str) -> DataFrame:
    return B.normalize_bars(landing(spark, root).price_bars)


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    return B.dedup_landed(landing(spark, root).price_bars)


def bars_append(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Store every landed bar (first write wins) and return the stored table."""
    store = bar_store(spark, store_path or scratch_path(spark, "ohlcv"))
    append_bars(store, landing(spark, root).price_bars)
    return store.read().select(*B.STORED_BAR_SCHEMA.fieldNames())


def consolidate_files(spark: SparkSession, raw: DataFrame, out_path: str) -> int:
    """Write the consolidated, date-then-symbol sorted bar table; returns its row count.

    The output is globally sorted across its part files (range-partitioned sort),
    which is the scalable form of "one sorted file". Nothing is written when there
    is no input.
    """
    # Deduplication keeps a row for every key, so the output is empty exactly when
    # no landed row has a close; that check stops at the first such row.
    if B.normalize_bars(raw).isEmpty():
        return 0
    B.consolidate(raw).orderBy("date", "symbol").write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).count()


def read_bar_files(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read landed per-symbol bar files, skipping unreadable ones."""
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)


def bars_consolidate(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    land = landing(spark, root)
    out_path = out_path or scratch_path(spark, "bars-consolidated")
    raw = read_bar_files(spark, f"{root.rstrip('/')}/price_bars.parquet", land.price_bars.schema)
    consolidate_files(spark, raw, out_path)
    return read_or_empty(spark, out_path, B.consolidate(raw).schema).orderBy("date", "symbol")


def bars_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.bars_summary(B.consolidate(landing(spark, root).price_bars))


def bar_watermarks(spark: SparkSession, root: str, today: _dt.date = TODAY, history_years: int = HISTORY_YEARS,
                   store_path: str | None = None) -> DataFrame:
    """Where the next fetch of every onboarded symbol starts.

    With ``store_path`` the spans kept beside that store tell, without reading its bars;
    without one, all landed bars count as stored.
    """
    land = landing(spark, root)
    onboarded = ledger_symbols(land.ledger_entries, "onboarded")
    bars = last_days(bar_store(spark, store_path)) if store_path else B.normalize_bars(land.price_bars)
    return B.bar_watermarks(onboarded, bars, today, history_years)


def last_days(store: KeyedStore) -> DataFrame:
    """The last stored bar's day of every symbol, as symbol and date."""
    return stored_spans(store).select("symbol", F.col("last_date").alias("date"))


def bars_window(spark: SparkSession, root: str, today: _dt.date = TODAY, years: int = HISTORY_YEARS) -> DataFrame:
    lo, hi = B.history_bounds(today, years)
    return B.bars_in_window(B.stored_bars(_landed_near(landing(spark, root).price_bars, lo, hi)), lo, hi)


def _landed_near(raw: DataFrame, start: Column | _dt.date | None, end: Column | _dt.date | None) -> DataFrame:
    """Landed bars from about ``start`` to ``end``: a bound on ``ts`` that the scan can use to skip the rest.

    Two days' margin covers the difference between UTC and New York dates.
    """
    day = lambda bound: bound if isinstance(bound, Column) else F.lit(bound)
    if start is not None:
        raw = raw.where(F.col("ts") >= F.date_sub(day(start), 2).cast("timestamp"))
    return raw if end is None else raw.where(F.col("ts") < F.date_add(day(end), 2).cast("timestamp"))


def table_scan(spark: SparkSession, root: str, start: _dt.date | None = _dt.date(2020, 1, 1),
               end: _dt.date | None = _dt.date(2020, 12, 31), columns=("symbol", "date", "close"),
               store_path: str | None = None) -> DataFrame:
    """Scan the bar table for registry funds within inclusive date bounds.

    With ``store_path`` that store is read as it is; the bounds also prune its years.
    Without one, the rows that it would hold are derived from the landed bars in the bounds.
    """
    land = landing(spark, root)
    bars = bar_store(spark, store_path).read() if store_path else B.stored_bars(_landed_near(land.price_bars, start, end))
    return scan_table(bars, date_col="date", start=start, end=end,
                      symbols=land.fund_registry.select("symbol"), columns=list(columns))


def insert_new(spark: SparkSession, root: str, cutoff: _dt.datetime = INSERT_CUTOFF) -> DataFrame:
    """Net-new keys per symbol when bars landed from ``cutoff`` are applied on top of earlier ones.

    A symbol whose incoming keys are all stored has a row with 0.
    """
    raw = landing(spark, root).price_bars
    before = F.col("landed_at") < F.lit(cutoff)
    stored = B.stored_bars(raw.where(before))
    incoming = B.stored_bars(raw.where(~before)).select(*B.BAR_KEY)
    known = stored.select(*B.BAR_KEY, F.lit(True).alias("known"))
    return (incoming.join(known, B.BAR_KEY, "left").groupBy("symbol")
            .agg(F.count_if(F.col("known").isNull()).alias("net_new")))


def ingest_requests(raw: DataFrame, requests: DataFrame, store: KeyedStore) -> DataFrame:
    """Store landed bars and give one outcome per requested (symbol, mode).

    ``mode`` is ``onboard`` (full history wanted) or ``update`` (from the
    symbol's own watermark). Every landed row is stored first-write-wins; an
    update succeeds even with nothing new, an onboard only when rows were
    written. Outcomes are checkpointed, so they stay fixed once the store grows.
    """
    added = append_bars(store, raw)
    written = added.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_written"))
    return (requests.join(written, "symbol", "left")
            .select("symbol", "mode",
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))
            .withColumn("success", (F.col("mode") == "update") | (F.col("rows_written") > 0))
            .checkpoint(eager=True))


def ingest_bars(spark: SparkSession, raw: DataFrame, ledger: DataFrame, registry: DataFrame,
                store: KeyedStore, ledger_path: str | None, today: _dt.date = TODAY,
                requests_path: str | None = None, history_years: int = HISTORY_YEARS) -> DataFrame:
    """The daily bar job over landed vendor answers.

    Requests: onboarded symbols are updated from their own watermark (not one
    global last-run date); registry funds not yet onboarded are onboarded with
    full history. What was asked for, and from which day on, is appended to
    ``requests_path``. Successful onboards are appended to the ledger at
    ``ledger_path``, which the next run reads beside the landed one.
    """
    if ledger_path:
        ledger = ledger.unionByName(read_or_empty(spark, ledger_path, ledger.schema))
    onboarded = ledger_symbols(ledger, "onboarded")
    funds = registry.select("symbol").distinct()
    requests = (onboarded.withColumn("mode", F.lit("update"))
                .unionByName(funds.join(onboarded, "symbol", "left_anti").withColumn("mode", F.lit("onboard"))))
    if requests_path:
        marks = B.bar_watermarks(requests, last_days(store), today, history_years).select("symbol", "last_date", "resume_from")
        (requests.join(marks, "symbol").withColumn("requested_on", F.lit(today))
         .write.mode("append").parquet(requests_path))
    outcomes = ingest_requests(raw, requests, store)
    if ledger_path:
        (outcomes.where((F.col("mode") == "onboard") & F.col("success"))
         .select("symbol", F.lit("onboarded").alias("ledger"), F.lit(today).alias("entered_on"))
         .write.mode("append").parquet(ledger_path))
    return outcomes


def index_store(spark: SparkSession, path: str) -> KeyedStore:
    """The keyed table of index levels: bars of index symbols, not partitioned (a few series)."""
    schema = T.StructType([f for f in B.STORED_BAR_SCHEMA.fields if f.name != "year"])
    return KeyedStore(spark, path, schema, tuple(B.BAR_KEY), sort=("date", "symbol"), partition_col=None,
                      table=INDICES, names={"date": "period_start_date"})


def ingest_indices(raw: DataFrame, symbols: DataFrame, store: KeyedStore, today: _dt.date = INDEX_TODAY,
                   history_years: int = HISTORY_YEARS) -> DataFrame:
    """Store index levels and give one outcome per symbol.

    A symbol with stored bars asks for its last stored date up to today
    (``incremental``), any other for ``history_years`` years up to yesterday
    (``bootstrap``), which fails when nothing is stored.
    """
    marks = B.bar_watermarks(symbols, store.read(), today, history_years).checkpoint(eager=True)
    wanted = marks.select("symbol", F.col("resume_from").alias("lo"),
                          F.when(F.col("mode") == "bootstrap", F.date_sub(F.lit(today), 1)).otherwise(F.lit(today)).alias("hi"))
    answers = B.bars_for_requests(B.normalize_bars(raw, keep=["landed_at", "source_file"]), wanted)
    added = store.insert(answers, B.landing_order()).groupBy("symbol").agg(F.count(F.lit(1)).alias("added"))
    last = store.read().groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("last"))
    return (marks.select("symbol", "mode").join(added, "symbol", "left").join(last, "symbol", "left")
            .select("symbol", "mode", F.coalesce("added", F.lit(0)).alias("rows_written"),
                    ((F.col("mode") == "incremental") | F.col("added").isNotNull()).alias("success"),
                    F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"))
            .checkpoint(eager=True))


def indices_ingest(spark: SparkSession, root: str, today: _dt.date = INDEX_TODAY, history_years: int = HISTORY_YEARS,
                   store_path: str | None = None) -> DataFrame:
    """Today's index run: what landed before today is stored first, then every symbol is brought up to date."""
    raw = landing(spark, root).index_bars
    store = index_store(spark, store_path or scratch_path(spark, "indices"))
    append_index_levels(store, raw.where(F.col("landed_at") < F.lit(_midnight(today))))
    return ingest_indices(raw, raw.select("symbol").distinct(), store, today, history_years)


def append_index_levels(store: KeyedStore, raw: DataFrame) -> DataFrame:
    return store.insert(B.normalize_bars(raw, keep=["landed_at", "source_file"]), B.landing_order())


def _midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)


def bars_restated(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose stored closes differ from the vendor's current ones, so their history must be loaded anew."""
    rows = B.normalize_bars(landing(spark, root).price_bars, keep=["landed_at", "source_file"])
    arrival = F.struct("landed_at", "source_file", "close")
    keys = rows.groupBy(*B.BAR_KEY).agg(F.min(arrival).alias("stored"), F.max(arrival).alias("current"))
    restated = F.col("stored.close") != F.col("current.close")
    return (keys.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("stored_bars"), F.count_if(restated).alias("restated_bars"),
                 F.min(F.when(restated, F.col("date"))).alias("first_date"),
                 F.max(F.when(restated, F.col("date"))).alias("last_date"),
                 F.max(F.when(restated, F.col("current.landed_at"))).alias("last_restated_at"))
            .where("restated_bars > 0"))


def bars_withdraw(spark: SparkSession, root: str, landed_on: _dt.date = WITHDRAWN_DAY, quarantine_path: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Withdraw the stored bars that came from one landing day and refill them from other landings.

    The withdrawn rows go to ``quarantine_path`` and the corrected bar table to
    ``out_path``, both new locations.
    """
    raw = landing(spark, root).price_bars
    start = _midnight(landed_on)
    bad = (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + _dt.timedelta(days=1)))
    rows = B.normalize_bars(raw, keep=["landed_at", "source_file"]).withColumn("year", F.year("date"))
    stored = first_by_order(rows, B.BAR_KEY, B.landing_order())
    quarantine_path = quarantine_path or scratch_path(spark, "bars-withdrawn")
    stored.where(bad).write.parquet(quarantine_path)
    corrected = bar_store(spark, out_path or scratch_path(spark, "ohlcv-corrected"))
    append_bars(corrected, raw.where(~bad))
    withdrawn = spark.read.schema(stored.schema).parquet(quarantine_path)
    refill = corrected.read().select(*B.BAR_KEY, F.col("close").alias("new_close"))
    return (withdrawn.join(refill, B.BAR_KEY, "left")
            .select(*B.BAR_KEY, F.col("close").alias("old_close"), "new_close",
                    F.when(F.col("new_close").isNull(), "removed").otherwise("refilled").alias("status")))


def bars_ingest(spark: SparkSession, root: str, today: _dt.date = TODAY, store_path: str | None = None,
                ledger_path: str | None = None, requests_path: str | None = None) -> DataFrame:
    """Store what has landed since the last run and give one outcome per requested symbol.

    The files that the store has taken in are logged beside it, and only new ones are
    opened. ``requests_path`` gets each request with the day from which it asks for bars.
    """
    land = landing(spark, root)
    store = bar_store(spark, store_path or scratch_path(spark, "ohlcv"))
    arrivals = Arrivals(spark, landed_path(root, "price_bars"), f"{store.path.rstrip('/')}-files")
    outcomes = ingest_bars(spark, arrivals.read(LANDED_SCHEMAS["price_bars"]), land.ledger_entries, land.fund_registry, store,
                           ledger_path or scratch_path(spark, "ledger-onboarded"), today,
                           requests_path or scratch_path(spark, "bar-requests"))
    arrivals.mark_read()
    return outcomes
