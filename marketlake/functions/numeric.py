"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_half_even(c) -> Column:
    """Round to 2 places, halves to even on ``x * 100`` (``rint`` is half-even)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def clamp(c, low: int, high: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))
