"""Incremental refresh of the daily rollup from silver's change set.

Only the (location_key, observation_date) groups touched by an old or new
image of a changed row are recomputed; all other daily rows are kept as they
are, and groups left without fact rows disappear. The result equals a full
rebuild from the updated fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.operators.upsert import upsert
from nimbus.plans import gold
from nimbus.plans.weather import DAILY_KEY, FACT_KEY, SILVER_COLUMNS

OLD_IMAGES = ("delete", "update_preimage")
NEW_IMAGES = ("insert", "update_postimage")


def _group_match(left: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Semi/anti join on the daily key where a NULL date matches a NULL date."""
    g = groups.select(*[F.col(c).alias(f"g__{c}") for c in DAILY_KEY])
    cond = None
    for c in DAILY_KEY:
        e = left[c].eqNullSafe(g[f"g__{c}"])
        cond = e if cond is None else cond & e
    return left.join(g, cond, how)


def apply_changes_to_fact(fact_before: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after removing old images and upserting new ones."""
    old = gold.fact_from_silver(changes.filter(F.col("change_type").isin(*OLD_IMAGES)).select(*SILVER_COLUMNS))
    new = gold.fact_from_silver(changes.filter(F.col("change_type").isin(*NEW_IMAGES)).select(*SILVER_COLUMNS))
    kept = fact_before.join(old.select(*FACT_KEY), FACT_KEY, "left_anti")
    return upsert(kept, new, FACT_KEY, check=False)


def refresh_daily(daily_before: DataFrame, fact_after: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily rows of untouched groups, plus touched groups recomputed."""
    images = gold.fact_from_silver(changes.select(*SILVER_COLUMNS))
    touched = images.select(*DAILY_KEY).distinct()
    recomputed = gold.daily_metrics(_group_match(fact_after, touched, "left_semi"))
    kept = _group_match(daily_before, touched, "left_anti")
    return kept.unionByName(recomputed)
