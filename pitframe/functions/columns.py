"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates derived from instants use epoch arithmetic rather than
the session time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity interval: the value is still current.
SENTINEL_END = _dt.date(9999, 12, 31)

_MICROS_PER_DAY = 86_400_000_000

# Exchange time zone of the daily bars.
EXCHANGE_TZ = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that "missing" has a single representation."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def _epoch_day_date(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return _epoch_day_date(F.unix_micros(_col(ts)))


def ny_date(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date of an instant on the exchange clock (New York by default)."""
    return _epoch_day_date(F.unix_micros(F.from_utc_timestamp(_col(ts), tz)))


def iso_date(s: Column | str) -> Column:
    """Strict ``yyyy-mm-dd`` parse of text; anything else (or an impossible day) is null."""
    s = _col(s)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def lenient_double(c: Column | str) -> Column:
    """A number from a JSON number or numeric text; NaN, junk and absence give null."""
    return nan_to_null(_col(c).cast("string").try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Integer count from a number or numeric text (``"42"``, ``42.0``); else null."""
    d = lenient_double(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def usable_number(c: Column) -> Column:
    """Present, not NaN and not zero (the vendor's way of saying "no value")."""
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(0.0))


def shortest_decimal_text(c: Column | str) -> Column:
    """Shortest decimal text of a number, e.g. ``1.8`` -> ``'1.8'``."""
    return lenient_double(c).cast("string")


def add_years(d: Column | str, years: int) -> Column:
    """Shift a date by whole years; 29 February clamps to 28 February."""
    return F.add_months(_col(d), 12 * years)
