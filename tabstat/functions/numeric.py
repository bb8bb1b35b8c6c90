"""Numeric expressions with explicit null, NaN and zero-denominator rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it the way summaries skip missing values."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_double(c: str | Column) -> Column:
    """Cast to double with NaN treated as missing."""
    return nan_to_null(_col(c).cast("double"))


def coerce_number(c: str | Column) -> Column:
    """Read text as a decimal number; text that is not a number, and NaN, give null."""
    return _try_double(_col(c))


# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  NaN, infinities, hex and type
# suffixes are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _try_double(c: Column) -> Column:
    t = F.btrim(c.cast("string"), F.lit(" \t\n\r\f\v"))
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def coerce_int(c: str | Column, fill: int | None = None) -> Column:
    """Read text as a number truncated toward zero; unreadable text gives ``fill`` (or null)."""
    d = _try_double(_col(c))
    out = F.when(d.isNull(), F.lit(fill)).otherwise(
        F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    )
    return out.cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pow2(c: str | Column) -> Column:
    c = _col(c)
    return c * c
