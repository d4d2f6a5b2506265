"""Numeric column expressions: finiteness checks and strict text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import is_decimal

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    col = _col(c)
    return F.coalesce(~F.isnan(col) & (F.abs(col) != F.lit(_INF)), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """The double unchanged, or NULL when it is NaN, +infinity or -infinity."""
    col = _col(c)
    return F.when(is_finite(col), col).otherwise(F.lit(None).cast("double"))


def parse_finite_double(c: Column | str) -> Column:
    """Parse text that is a finite decimal number; anything else (nan, inf, words, overflow) is NULL.

    The pattern already excludes NaN and infinity words, so only an overflowing
    exponent can yield an infinite value; ``nullif`` evaluates its input once.
    """
    col = _col(c)
    value = F.when(is_decimal(col), col.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(_INF)), F.lit(-_INF))


def parse_whole_int(c: Column | str) -> Column:
    """Parse text that is a finite whole number such as ``4`` or ``4.0`` into an int, else NULL."""
    value = parse_finite_double(c)
    return F.when(value == F.floor(value), value.try_cast("int"))
