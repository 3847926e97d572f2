"""Landed index-fund holdings CSV text -> one row per holding line.

Each landed file is one row whose ``content`` is the whole CSV text: a preamble
of any length, a header line starting ``Ticker,`` (column order differs by
fund), the holdings and a footer. Parsing happens row-wise with built-in array
and regex expressions, so files are split across tasks like any other rows and
no file is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_PREFIX = "Ticker,"
# Commas outside double-quoted fields separate CSV fields.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _csv_fields(line: Column) -> Column:
    """Split one CSV line into fields: double-quote quoting, ``""`` as a quote, empty as null."""
    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
        v = F.when(f.rlike(r'^".*"$'), inner).otherwise(f)
        return F.when(f == F.lit(""), F.lit(None).cast("string")).otherwise(v)
    return F.transform(F.split(line, _FIELD_SPLIT), unquote)


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def scan_holdings(files: DataFrame) -> DataFrame:
    """One row per non-empty line after the header of every file.

    ``line_no`` counts physical lines from 1 after the header. Ticker, Name, Asset
    Class and Market Value are picked by (trimmed) header name; a missing field is
    null and values are not trimmed. A file without a header line yields no rows
    (see :func:`files_without_header`). ``has_asset_class`` tells whether the
    file's header lists an asset class at all.
    """
    lines = F.split(F.col("content"), r"\r?\n")
    header_line = F.try_element_at(F.filter(lines, lambda x: x.startswith(HEADER_PREFIX)), F.lit(1))
    with_header = (files
                   .withColumn("_lines", lines)
                   .withColumn("_hdr", header_line)
                   .where(F.col("_hdr").isNotNull())
                   .withColumn("_hpos", F.array_position(F.col("_lines"), F.col("_hdr")).cast("int"))
                   .withColumn("_header", F.transform(_csv_fields(F.col("_hdr")), lambda h: F.trim(h))))
    body = with_header.select(
        "file_name", "index_label", "as_of", "_header",
        F.posexplode(F.slice("_lines", F.col("_hpos") + 1, F.greatest(F.size("_lines") - F.col("_hpos"), F.lit(1))))
         .alias("_pos", "_line"))
    body = body.where(F.col("_line").isNotNull() & (F.col("_line") != ""))
    fields = _csv_fields(F.col("_line"))
    hdr = F.col("_header")
    return body.select(
        "file_name", "index_label", "as_of",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        _field(fields, hdr, "Ticker").alias("ticker"),
        _field(fields, hdr, "Name").alias("name"),
        _field(fields, hdr, "Asset Class").alias("asset_class"),
        _field(fields, hdr, "Market Value").alias("market_value_text"),
        F.array_contains(hdr, "Asset Class").alias("has_asset_class"),
    )


def files_without_header(files: DataFrame) -> DataFrame:
    """Landed files that have no ``Ticker,`` header line (an error for that file)."""
    lines = F.split(F.col("content"), r"\r?\n")
    return files.where(~F.exists(lines, lambda x: x.startswith(HEADER_PREFIX))).select("file_name")
