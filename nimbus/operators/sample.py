"""Seeded uniform sampling of up to k rows per group, without replacement."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, row_cols: Sequence[str]) -> DataFrame:
    """Up to ``k`` rows per group, each subset of size min(k, n) equally likely.

    Every row gets a pseudo-random key from a seeded 64-bit hash of its
    content, so the draw is the same for the same seed whatever the
    partitioning. Keeping the ``k`` smallest keys per group is planned with a
    map-side window group limit: each map task forwards at most ``k`` rows per
    group, so a group holding most rows never reaches one task whole.
    """
    key = F.xxhash64(F.lit(seed), F.col(group), *[F.col(c) for c in row_cols])
    order = F.expr(f"row_number() OVER (PARTITION BY `{group}` ORDER BY __key, __tiebreak)")
    ranked = df.withColumn("__key", key).withColumn(
        "__tiebreak", F.xxhash64(F.lit(seed + 1), F.to_json(F.struct(*[F.col(c) for c in row_cols])))
    ).withColumn("__rank", order)
    return ranked.filter(F.col("__rank") <= k).drop("__key", "__tiebreak", "__rank")
