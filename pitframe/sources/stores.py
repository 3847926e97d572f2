"""Keyed Parquet stores with first-write-wins inserts.

A store is a directory of Parquet files, optionally partitioned by ``year``.
Inserting never rewrites stored files: new keys are found with an anti-join
(null keys compare equal) against the stored partitions the batch touches, and
appended. The net-new rows are checkpointed to the shared checkpoint folder
before the append, so counts taken afterwards do not re-run the anti-join
against the grown store, and a lost executor is recovered from the checkpoint
rather than from a changed input.

``read_table`` and ``write_table`` do the same for the declared tables by name.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitframe.operators.tables import (MARKER_POST, SOURCE_MACRO, SOURCE_PRICES, TableSpec, conform, first_by_order,
                                       net_new, table_spec)
from pitframe.operators.tables import table_scan as scan_rows
from pitframe.operators.vintages import with_revision_rank, with_validity
from pitframe.session import checkpoint_root


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame | None:
    """Read a stored table, or ``None`` when its path does not exist yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table; a path that does not exist yet reads as empty."""
    df = read_if_present(spark, path, schema, fmt)
    return df if df is not None else spark.createDataFrame([], schema)


@dataclass
class KeyedStore:
    """A first-write-wins table at ``path``.

    ``schema`` lists the stored columns (``year`` included when partitioned);
    ``key`` identifies a row; ``sort`` clusters rows inside each written file.

    With a declared ``table`` the files have that table's layout, so
    ``read_table`` reads them by name. ``names`` maps the columns a job calls
    otherwise; time columns the job does not give are filled on writing.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...]
    sort: tuple[str, ...] = ()
    partition_col: str | None = "year"
    table: TableSpec | None = None
    names: dict[str, str] = field(default_factory=dict)

    def read_if_present(self) -> DataFrame | None:
        if self.table is None:
            return read_if_present(self.spark, self.path, self.schema)
        year = [T.StructField("year", T.IntegerType())] if self.partition_col else []
        stored = read_if_present(self.spark, self.path, T.StructType(self.table.schema.fields + year))
        return None if stored is None else stored.select(
            *(F.col(self.names.get(c, c)).alias(c) for c in self.schema.fieldNames()))

    def read(self) -> DataFrame:
        stored = self.read_if_present()
        return stored if stored is not None else self.spark.createDataFrame([], self.schema)

    def insert(self, incoming: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Append rows whose key is not stored; return those net-new rows.

        Among incoming rows the first in ``order`` wins; stored rows always win.
        Empty input (or nothing new) writes nothing. The returned DataFrame is
        checkpointed, so counting or grouping it later is cheap and stable.
        """
        checkpoint_root(self.spark)
        cols = self.schema.fieldNames()
        batch = first_by_order(incoming, list(self.key), order).select(*cols)
        stored = self.read_if_present()
        join_key = list(self.key)
        if stored is None:
            fresh = batch.checkpoint(eager=True)
            self.append(fresh)
            return fresh
        if self.partition_col:
            # The partition column is a function of the key, so only stored
            # partitions the batch touches can hold its keys. Their values (a few
            # dozen years at most) become a partition filter on the stored side.
            touched = [r[0] for r in incoming.select(self.partition_col).distinct().collect()]
            # A row without a date lies in the null partition, which no list matches.
            in_touched = F.col(self.partition_col).isin([t for t in touched if t is not None])
            stored = stored.where(in_touched | F.col(self.partition_col).isNull() if None in touched else in_touched)
            if self.partition_col not in join_key:
                join_key.append(self.partition_col)
        fresh = net_new(batch, stored, join_key).checkpoint(eager=True)
        self.append(fresh)
        return fresh

    def append(self, rows: DataFrame) -> None:
        """Append rows already known to be net new (one per key, none stored), clustered by the sort order.

        Rows are range-partitioned on (partition column, sort order), so each
        task writes one contiguous slice of one or two partitions instead of a
        file into every partition, and file statistics stay tight for pruning.
        """
        if rows.isEmpty():
            return
        part = [self.partition_col] if self.partition_col else []
        order = [*part, *self.sort] or list(self.key)
        ordered = rows.select(*self.schema.fieldNames()).repartitionByRange(*order).sortWithinPartitions(*order)
        writer = self.in_table_layout(ordered).write.mode("append")
        if self.partition_col:
            writer = writer.partitionBy(self.partition_col)
        writer.parquet(self.path)

    def in_table_layout(self, rows: DataFrame) -> DataFrame:
        if self.table is None:
            return rows
        day, macro = F.col("period_start_date"), self.table.name == "macro"
        rows = rows.withColumnsRenamed(self.names)
        filled = {"period_end_date": day, "report_date": day, "report_time_marker": F.lit(MARKER_POST),
                  "source": F.lit(SOURCE_MACRO if macro else SOURCE_PRICES), "collected_at": F.current_timestamp()}
        rows = rows.withColumns({c: v for c, v in filled.items() if c not in rows.columns})
        laid_out = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in self.table.schema.fields]
        return rows.select(*laid_out, *([self.partition_col] if self.partition_col else []))


def table_store(spark: SparkSession, data_dir: str, name: str) -> KeyedStore:
    """The keyed store of a declared table (``ohlcv``, ``macro``, ...) below ``data_dir``.

    An unknown name raises ``KeyError``. Year-partitioned tables carry a
    ``year`` partition column derived from ``period_start_date``.
    """
    spec = table_spec(name)
    fields = list(spec.schema.fields)
    if spec.year_partitioned:
        fields.append(T.StructField("year", T.IntegerType()))
    return KeyedStore(spark, f"{data_dir.rstrip('/')}/{name}", T.StructType(fields), spec.key, spec.sort,
                      "year" if spec.year_partitioned else None)


def read_table(spark: SparkSession, data_dir: str, name: str, *, start=None, end=None, symbols=None,
               series_ids=None, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a declared table with inclusive ``period_start_date`` bounds, id lists and a projection.

    ``None`` means no filter and an empty list no rows; an id filter the table
    has no column for is ignored; a table not written yet reads as empty with
    its columns. Filters apply before the projection, and date bounds also bound
    the ``year`` partitions. ``year`` itself is not returned unless asked for.

    Validity and rank of ``macro`` rows are derived from all stored vintages of
    their period, so a vintage stops being current as soon as a later one is
    stored, in whichever batch; withdrawn (null) values are left out.
    """
    spec = table_spec(name)
    rows = table_store(spark, data_dir, name).read()
    if name == "macro":
        rows = with_revision_rank(with_validity(rows.where(F.col("value").isNotNull())))
    return scan_rows(rows, date_col="period_start_date", start=start, end=end, symbols=symbols,
                     series_ids=series_ids, columns=list(columns) if columns is not None else spec.columns)


def write_table(df: DataFrame, name: str, data_dir: str, order: Sequence[Column] | None = None) -> int:
    """Conform rows to a declared table and insert the net-new keys; returns how many were added.

    Stored rows always win; among incoming rows of one key the first in
    ``order`` wins (by default the earliest ``collected_at``). Rows lacking any of
    the six time columns are rejected with all missing names in one error.
    """
    spec = table_spec(name)
    store = table_store(df.sparkSession, data_dir, name)
    rows = conform(df, spec)
    if spec.year_partitioned:
        rows = rows.withColumn("year", F.year("period_start_date"))
    return store.insert(rows, list(order) if order is not None else [F.col("collected_at").asc()]).count()
