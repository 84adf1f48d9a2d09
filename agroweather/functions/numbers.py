"""Numeric hygiene: missing, non-finite and fill-code values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """Null or NaN (infinities are values)."""
    col = _c(c)
    return col.isNull() | F.isnan(col)


def is_finite(c: Column | str) -> Column:
    """Not null, not NaN and not infinite."""
    col = _c(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def finite_or_null(c: Column | str, missing_values: Iterable[float] = ()) -> Column:
    """The value when finite and not a declared fill code, else null."""
    col = _c(c)
    keep = is_finite(col)
    codes = [float(v) for v in missing_values]
    if codes:
        keep = keep & ~col.isin(codes)
    return F.when(keep, col)


def not_nan(c: Column | str) -> Column:
    """Null for NaN, the value otherwise (Spark orders NaN above every number)."""
    col = _c(c)
    return F.when(~F.isnan(col), col)


def decimal_text(c: Column | str) -> Column:
    """Shortest decimal that reads back as the same double, with at least one
    digit after the point, such as ``40.33`` or ``-87.0``.

    Spark casts a double to its shortest round-trip text, which has this form
    for every magnitude from 0.001 up to 10 million, the range coordinates
    live in.
    """
    return _c(c).cast("string")
