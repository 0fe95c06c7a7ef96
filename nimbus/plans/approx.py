"""Approximate summaries: distinct counts, quantiles and heavy hitters.

All use mergeable sketches or partial aggregates (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so each map task sends one
small sketch per group to the shuffle whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import seconds_between, wall_date

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_places_per_day(valid: DataFrame) -> DataFrame:
    """Estimated distinct (name, region, country) per local day of valid rows."""
    place = F.concat_ws("\u0001", F.col("name"), F.col("region"), F.col("country"))
    return valid.groupBy(wall_date("last_updated").alias("day")).agg(
        F.approx_count_distinct(place, DISTINCT_RSD).cast("double").alias("places_estimate")
    )


def temperature_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per country."""
    t = silver.filter(F.col("temp_celsius").isNotNull() & ~F.isnan("temp_celsius"))
    q = F.percentile_approx("temp_celsius", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "country", "n",
        F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"),
    )


def top_places(bronze: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` places with most bronze rows, with their row counts.

    Counts are exact: a grouped count with map-side combining ships at most one
    row per place and map task, which is already as small as a sketch's
    output; only the ``k`` largest are kept.
    """
    rows = bronze.filter(F.col("location").isNotNull()).groupBy(
        F.col("location.name").alias("name"),
        F.col("location.region").alias("region"),
        F.col("location.country").alias("country"),
    ).agg(F.count(F.lit(1)).alias("rows_estimate"))
    return rows.orderBy(F.col("rows_estimate").desc(), "name", "region", "country").limit(k)


def ingest_lag_quantiles(bronze: DataFrame) -> DataFrame:
    """Approximate median and 95th-percentile ingestion lag per batch."""
    lag = seconds_between(F.col("ingestion_timestamp"), F.col("current.last_updated_epoch"))
    b = bronze.select("batch_id", lag.alias("lag")).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY)
    return b.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "batch_id", "n",
        F.col("__q")[0].cast("bigint").alias("p50_lag_seconds"),
        F.col("__q")[1].cast("bigint").alias("p95_lag_seconds"),
    )
