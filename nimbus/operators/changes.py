"""Row-level change sets between two states of a keyed table."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "change_type"


def change_set(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inserts, deletes and update pre/post images between ``before`` and ``after``.

    One full outer join on the keys; a key in both states with any differing
    column yields two rows. Spark's equality already treats NaN as equal to
    NaN, and ``<=>`` treats NULL as equal to NULL.
    """
    keys = list(keys)
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"b__{c}") for c in cols]).withColumn("b__present", F.lit(True))
    a = after.select(*[F.col(c).alias(f"a__{c}") for c in cols]).withColumn("a__present", F.lit(True))
    cond = None
    for k in keys:
        e = F.col(f"b__{k}") == F.col(f"a__{k}")
        cond = e if cond is None else cond & e
    j = b.join(a, cond, "full_outer")
    differs = ~F.coalesce(
        F.expr(" AND ".join(f"(b__{c} <=> a__{c})" for c in cols)), F.lit(False)
    )
    in_b = F.col("b__present").isNotNull()
    in_a = F.col("a__present").isNotNull()
    kinds = F.when(in_a & ~in_b, F.array(F.lit("insert"))).when(
        in_b & ~in_a, F.array(F.lit("delete"))
    ).when(differs, F.array(F.lit("update_preimage"), F.lit("update_postimage")))
    exploded = j.withColumn(CHANGE_TYPE, F.explode(kinds))
    use_before = F.col(CHANGE_TYPE).isin("delete", "update_preimage")
    return exploded.select(
        F.col(CHANGE_TYPE),
        *[F.when(use_before, F.col(f"b__{c}")).otherwise(F.col(f"a__{c}")).alias(c) for c in cols],
    )
