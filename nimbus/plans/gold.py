"""Silver to gold: the observation fact, both dimensions and the daily rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.keys import location_key
from nimbus.functions.rounding import round2
from nimbus.functions.times import wall_date, wall_timestamp
from nimbus.operators.dedup import pick_latest
from nimbus.plans.weather import (
    DAILY_KEY,
    DAILY_MEASURES,
    DIM_LOCATION_COLUMNS,
    FACT_MEASURES,
)

_AGGS = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum}


def fact_from_silver(silver: DataFrame) -> DataFrame:
    """Project silver rows into the 29-column observation fact."""
    return silver.select(
        location_key().alias("location_key"),
        F.col("condition_code"),
        F.col("last_updated_epoch").alias("observation_epoch"),
        wall_date("last_updated").alias("observation_date"),
        wall_timestamp("last_updated").alias("observation_timestamp"),
        *[F.col(c) for c in FACT_MEASURES],
        F.col("batch_id"),
        F.col("ingestion_timestamp"),
    )


def daily_metrics(fact: DataFrame) -> DataFrame:
    """17 daily measures per (location_key, observation_date).

    A NULL date is its own group. Aggregates skip NULLs; NaN propagates into
    averages and sums and is the maximum. Runs as one partial and one final
    hash aggregate, so only one row per group and map task is shuffled.
    """
    aggs = []
    for out, fn, col, rounded in DAILY_MEASURES:
        e = _AGGS[fn](F.col(col))
        aggs.append((round2(e) if rounded else e).alias(out))
    aggs.append(F.count(F.lit(1)).alias("total_observations"))
    return fact.groupBy(*DAILY_KEY).agg(*aggs)


def dim_location(silver: DataFrame) -> DataFrame:
    """One row per location key with the attributes of its latest reading."""
    rows = silver.select(
        location_key().alias("location_key"),
        F.col("name").alias("city"),
        "region", "country", "latitude", "longitude", "timezone_id",
        "last_updated_epoch", "ingestion_timestamp", "batch_id", "localtime_epoch",
    )
    return pick_latest(
        rows,
        ["location_key"],
        ["last_updated_epoch", "ingestion_timestamp", "batch_id", "localtime_epoch"],
        DIM_LOCATION_COLUMNS[1:],
    ).select(*DIM_LOCATION_COLUMNS)


def dim_condition(silver: DataFrame) -> DataFrame:
    """One row per condition code with the text of its latest reading."""
    rows = silver.select(
        "condition_code",
        F.col("condition").alias("condition_text"),
        "last_updated_epoch", "ingestion_timestamp", "batch_id", "localtime_epoch",
    )
    return pick_latest(
        rows,
        ["condition_code"],
        ["last_updated_epoch", "ingestion_timestamp", "batch_id", "localtime_epoch"],
        ["condition_text"],
    )


def fact_keys(rows: DataFrame) -> DataFrame:
    """The fact key columns of silver-shaped rows (no deduplication)."""
    return rows.select(
        location_key().alias("location_key"),
        F.col("last_updated_epoch").alias("observation_epoch"),
    )
