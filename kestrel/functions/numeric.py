"""Numeric column helpers shared by the trip and fleet jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, other values pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: Column | str, scale: int = 2) -> Column:
    """Scale, round half to even, and scale back (``rint(x * 10^s) / 10^s``).

    This is how columnar frame libraries round a float column; Spark's
    ``round`` (half up) and ``bround`` (on the decimal text) disagree with it
    on values such as 2.675.
    """
    c = F.col(col) if isinstance(col, str) else col
    factor = F.lit(float(10 ** scale))
    return F.rint(c * factor) / factor


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` with NULL instead of an error on zero."""
    return F.try_divide(numerator, denominator)
