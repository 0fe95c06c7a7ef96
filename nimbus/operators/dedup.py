"""Deterministic deduplication operators.

Two strategies, chosen by the shape of the key:

* :func:`keep_first` ranks rows with ``row_number`` over a window. Spark plans
  the ``rank = 1`` filter with a map-side ``WindowGroupLimit``, so each map
  task forwards at most one row per key before the shuffle; a hot key never
  ships more than one row per input partition. Use it for fine-grained keys.
* :func:`pick_latest` is a two-phase aggregate for coarse keys (a condition
  code, a place): phase one collapses rows sharing the key and the recency
  columns, phase two takes the most recent with ``max_by``. Both phases use
  partial (map-side) aggregation, so a key holding a third of all rows is
  reduced before it is shuffled.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    smallest_first: Sequence[str] | None = None,
    rank_col: str = "__rank",
) -> DataFrame:
    """One row per key: greatest ``newest_first`` columns (NULL lowest), then
    smallest ``smallest_first`` columns (NULL first). With every column in the
    tie-break the choice is total, so exact repeats collapse to one row.
    """
    smallest_first = list(smallest_first) if smallest_first is not None else [
        c for c in df.columns if c not in set(keys) | set(newest_first)
    ]
    order = [f"{_q(c)} DESC NULLS LAST" for c in newest_first]
    order += [f"{_q(c)} ASC NULLS FIRST" for c in smallest_first]
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(_q(k) for k in keys)} ORDER BY {', '.join(order)})"
    )
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) == 1).drop(rank_col)


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def pick_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key with ``values`` from the most recent row.

    Recency is the ``newest_first`` columns, greatest first (NULL lowest); a
    remaining tie takes the smallest ``values`` in column order, NULLs first.
    Runs as two partial aggregates, never as a window over the key.
    """
    keys, newest_first, values = list(keys), list(newest_first), list(values)
    vstruct = "__v"
    # Phase 1: one row per (key, recency) holding the smallest value tuple.
    phase1 = df.groupBy(*keys, *newest_first).agg(F.min(F.struct(*values)).alias(vstruct))
    # Phase 2: the value tuple of the greatest recency per key.
    rec = F.struct(*[F.col(c) for c in newest_first])
    phase2 = phase1.groupBy(*keys).agg(F.max_by(F.col(vstruct), rec).alias(vstruct))
    return phase2.select(*keys, *[F.col(f"{vstruct}.{v}").alias(v) for v in values])
