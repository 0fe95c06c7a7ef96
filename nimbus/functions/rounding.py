"""Rounding used by the daily rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x) -> Column:
    """Round half-up to 2 decimal places (Spark's ``round``; NaN stays NaN)."""
    return F.round(F.col(x) if isinstance(x, str) else x, 2)
