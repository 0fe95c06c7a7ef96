"""Runs of consecutive days and gaps between consecutive events.

Both are per-entity window computations. The window is partitioned by the
entity and holds at most one row per day (or per distinct event time), so a
partition's size is bounded by the length of the period, not by how many raw
rows the entity produced.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    member: Column,
    min_days: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Maximal runs of member days on consecutive calendar dates, per key.

    Gaps-and-islands: among member days, ``date - row_number`` is constant
    within a run of consecutive dates. A missing day or a non-member day
    breaks the run. Returns ``keys, start_date, end_date, days`` plus any
    extra aggregates over the run's rows, for runs of at least ``min_days``.
    """
    keys = list(keys)
    days = df.filter(F.coalesce(member, F.lit(False)) & F.col(date_col).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(date_col))
    islands = days.withColumn(
        "__island", F.unix_date(F.col(date_col)) - F.row_number().over(w)
    )
    runs = islands.groupBy(*keys, "__island").agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        *extra_aggs,
    )
    return runs.filter(F.col("days") >= min_days).drop("__island")


def gaps(df: DataFrame, keys: Sequence[str], time_col: str, min_gap_exclusive: int) -> DataFrame:
    """Consecutive distinct times per key more than ``min_gap_exclusive`` apart."""
    keys = list(keys)
    distinct = df.select(*keys, time_col).filter(F.col(time_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(time_col)
    nxt = distinct.withColumn("__next", F.lead(time_col).over(w))
    return nxt.filter(F.col("__next") - F.col(time_col) > min_gap_exclusive).select(
        *keys,
        F.col(time_col).alias("gap_start_epoch"),
        F.col("__next").alias("gap_end_epoch"),
        (F.col("__next") - F.col(time_col)).alias("gap_seconds"),
    )
