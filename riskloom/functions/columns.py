"""Small null-, NaN- and ANSI-safe column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite number. Never null."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF)), F.lit(False))


def is_missing(c) -> Column:
    """True for null or NaN. Never null."""
    x = col(c)
    return F.coalesce(x.isNull() | F.isnan(x), F.lit(False))


def safe_ratio(num, den) -> Column:
    """num / den as double, null when den is 0 or null (no ANSI error)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def zero_if_undefined(num, den) -> Column:
    """num / den, 0.0 when the denominator is 0 (classification rates)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true, as a long; 0 for no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))
