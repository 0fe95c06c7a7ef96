"""Keyed upsert (merge) without a table format.

``upsert`` replaces matched target rows in full, inserts new keys and deletes
nothing. Keys match by SQL equality, so a NULL key never matches. The staged
side must hold one row per key; :func:`assert_unique` enforces this, because
an anti-join plus union would otherwise keep both duplicates silently.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a staged change set holds a key more than once."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with their row counts."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key is held by more than one row (NULL keys included)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"staged rows repeat key {dict(dup[0].asDict())}")


def upsert(target: DataFrame, staged: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Target rows whose key is not staged, plus every staged row unchanged.

    Only the staged keys are shuffled against the target (the anti-join side is
    projected to the key columns), and the staged rows pass through untouched.
    """
    keys = list(keys)
    if check:
        assert_unique(staged, keys)
    staged_keys = staged.select(*keys).filter(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    )
    kept = target.join(staged_keys, on=keys, how="left_anti")
    return kept.unionByName(staged.select(*target.columns))
