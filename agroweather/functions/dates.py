"""Parsing the day formats found in the exports and the feed.

Both parsers are plain column expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Calendar years a parsed date may fall in; other years become null, matching
# the range of nanosecond timestamps that the original tools could represent.
MIN_YEAR, MAX_YEAR = 1677, 2262

_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_COMPACT = r"^[0-9]{8}$"
# White space removed from both ends of day text: space, tab, line feed,
# carriage return, vertical tab and form feed.
_EDGE_SPACE = " \t\n\r\u000b\u000c"


def _year_text_in_range(text: Column) -> Column:
    """The leading four digits name a year in 1677-2262 (text comparison of
    four-digit strings is numeric comparison)."""
    return F.substring(text, 1, 4).between(f"{MIN_YEAR:04d}", f"{MAX_YEAR:04d}")


def normalize_dates(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Mixed-format day text to DATE.

    Leading and trailing white space is removed; then ``YYYY-M-D`` (one or two
    digit month and day) is tried, then exactly eight digits as ``YYYYMMDD``.
    Anything else, impossible dates and years outside 1677-2262 give null.
    A column that already holds dates or timestamps passes through as dates.

    The expression is kept small on purpose: the optimizer copies it into any
    filter on the result, where it is evaluated again.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    text = F.btrim(col.cast("string"), F.lit(_EDGE_SPACE))
    iso = F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-M-d"))
    compact = F.when(text.rlike(_COMPACT), F.try_to_date(text, "yyyyMMdd"))
    return F.when(_year_text_in_range(text), F.coalesce(iso, compact))


def parse_compact_dates(c: Column | str) -> Column:
    """Compact ``YYYYMMDD`` day strings to DATE.

    Shorter strings are left-padded with zeros to eight characters (longer ones
    are kept whole, never cut); the result must be exactly eight digits naming a
    real date in 1677-2262, else null.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    padded = F.when(F.length(col) < 8, F.lpad(col, 8, "0")).otherwise(col)
    ok = padded.rlike(_COMPACT) & _year_text_in_range(padded)
    return F.when(ok, F.try_to_date(padded, "yyyyMMdd"))


def day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch at midnight UTC that starts date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)
