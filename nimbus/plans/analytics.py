"""Serving-layer analytics over silver, the fact and the daily rollup.

These are the queries behind the temperature, rain and extreme-weather
dashboards and a few data-health views. Every function takes DataFrames and
returns a lazy plan. Aggregations run before joins, so only per-location or
per-country summaries meet the (small) location dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.keys import location_key
from nimbus.functions.rounding import round2
from nimbus.functions.times import wall_date
from nimbus.operators.runs import day_runs, gaps
from nimbus.plans.weather import FACT_MEASURES


def _is_num(c: Column) -> Column:
    """True for a non-NULL, non-NaN number (NaN fails every threshold)."""
    return c.isNotNull() & ~F.isnan(c)


def temperature_trends(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Average, minimum and maximum temperature per location and day, with city."""
    return daily.join(dim.select("location_key", "city"), "location_key").select(
        "location_key", "city", "observation_date",
        "avg_temp_celsius", "min_temp_celsius", "max_temp_celsius",
    )


def rain_wind_summary(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Cumulative rain, peak wind and rainy days per location over the period."""
    per_loc = daily.groupBy("location_key").agg(
        round2(F.sum("total_precipitation_mm")).alias("cumulative_rain_mm"),
        F.max("max_wind_speed_kph").alias("peak_wind_kph"),
        F.count(F.when(F.col("rained_flag") == 1, 1)).alias("rainy_days"),
        F.count(F.lit(1)).alias("days"),
    )
    return per_loc.join(dim.select("location_key", "city", "country"), "location_key").select(
        "location_key", "city", "country", "cumulative_rain_mm", "peak_wind_kph", "rainy_days", "days",
    )


def rolling_7day_temperature(daily: DataFrame) -> DataFrame:
    """Mean of daily mean temperature over each day and the six before it."""
    d = daily.filter(F.col("observation_date").isNotNull()).select(
        "location_key", "observation_date", "avg_temp_celsius"
    )
    w = Window.partitionBy("location_key").orderBy(F.unix_date("observation_date")).rangeBetween(-6, 0)
    return d.select(
        "location_key", "observation_date",
        F.avg("avg_temp_celsius").over(w).alias("rolling_avg_temp"),
        F.count(F.lit(1)).over(w).alias("days_in_window"),
    )


def temperature_anomalies(daily: DataFrame, min_days: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Location-days whose mean temperature is ``sigmas`` or more standard
    deviations from the location's own mean (locations with ``min_days``+ days)."""
    d = daily.filter(F.col("observation_date").isNotNull() & _is_num(F.col("avg_temp_celsius"))).select(
        "location_key", "observation_date", "avg_temp_celsius"
    )
    w = Window.partitionBy("location_key")
    s = d.select(
        "*",
        F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("avg_temp_celsius").over(w).alias("location_mean"),
        F.stddev_samp("avg_temp_celsius").over(w).alias("__sd"),
    )
    dev = F.col("avg_temp_celsius") - F.col("location_mean")
    return s.filter(
        (F.col("__n") >= min_days) & (F.col("__sd") > 0) & (F.abs(dev) >= sigmas * F.col("__sd"))
    ).select(
        "location_key", "observation_date", "avg_temp_celsius", "location_mean",
        (dev / F.col("__sd")).alias("z"),
    )


def heat_streaks(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days``+ consecutive days with maximum temperature >= threshold."""
    hot = _is_num(F.col("max_temp_celsius")) & (F.col("max_temp_celsius") >= threshold)
    return day_runs(
        daily, ["location_key"], "observation_date", hot, min_days,
        [F.max("max_temp_celsius").alias("peak_temp")],
    ).select("location_key", "start_date", "end_date", "days", "peak_temp")


def dry_spells(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Runs of ``min_days``+ consecutive observed days with zero precipitation."""
    dry = F.col("total_precipitation_mm") == 0
    return day_runs(daily, ["location_key"], "observation_date", dry, min_days).select(
        "location_key", "start_date", "end_date", "days"
    )


def monthly_country_climate(silver: DataFrame) -> DataFrame:
    """Monthly mean temperature, rain, strongest gust, places and observations per country."""
    s = silver.withColumn("month", F.trunc(wall_date("last_updated"), "month"))
    return s.groupBy("country", "month").agg(
        F.avg("temp_celsius").alias("mean_temp"),
        F.sum("precipitation_mm").alias("total_precip_mm"),
        F.max("gust_speed").alias("max_gust_kph"),
        F.countDistinct("name", "region").alias("places"),
        F.count(F.lit(1)).alias("observations"),
    )


def top_gusts_by_country(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest gusts per country (ties: earlier epoch, then name).

    The ``rank <= k`` filter is planned with a map-side window group limit, so
    each map task forwards at most ``k`` rows per country to the shuffle.
    """
    w = Window.partitionBy("country").orderBy(
        F.col("gust_speed").desc_nulls_last(), F.col("last_updated_epoch").asc(), F.col("name").asc()
    )
    return (
        silver.select("country", "name", "last_updated_epoch", "gust_speed")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "name", "last_updated_epoch", "gust_speed")
    )


def extreme_weather_days(
    daily: DataFrame, dim: DataFrame, gust_kph: float = 60.0, rain_mm: float = 20.0
) -> DataFrame:
    """Per country: days with strong gusts, heavy rain, or either."""
    gust = _is_num(F.col("max_gust_speed_kph")) & (F.col("max_gust_speed_kph") >= gust_kph)
    rain = _is_num(F.col("total_precipitation_mm")) & (F.col("total_precipitation_mm") >= rain_mm)
    flagged = daily.select(
        "location_key", gust.alias("g"), rain.alias("r")
    ).filter(F.col("g") | F.col("r"))
    per_loc = flagged.groupBy("location_key").agg(
        F.count(F.when(F.col("g"), 1)).alias("gust_days"),
        F.count(F.when(F.col("r"), 1)).alias("heavy_rain_days"),
        F.count(F.lit(1)).alias("extreme_days"),
    )
    return per_loc.join(dim.select("location_key", "country"), "location_key").groupBy("country").agg(
        F.sum("gust_days").alias("gust_days"),
        F.sum("heavy_rain_days").alias("heavy_rain_days"),
        F.sum("extreme_days").alias("extreme_days"),
    )


def observation_gaps(fact: DataFrame, min_gap_seconds: int = 21_600) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between a location's observations."""
    return gaps(fact, ["location_key"], "observation_epoch", min_gap_seconds)


def station_freshness(locations: DataFrame, silver: DataFrame, as_of_epoch: int) -> DataFrame:
    """Last silver observation of every enabled poll-list location and its age."""
    seen = silver.groupBy("name", "region", "country").agg(
        F.max("last_updated_epoch").alias("last_epoch"),
        F.count(F.lit(1)).alias("observations"),
    )
    enabled = locations.filter(F.col("enabled")).select("location_id", "name", "region", "country")
    j = enabled.join(seen, ["name", "region", "country"], "left")
    return j.select(
        "location_id",
        "last_epoch",
        F.floor((F.lit(as_of_epoch) - F.col("last_epoch")) / 3600).cast("bigint").alias("stale_hours"),
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
    )


def dim_location_history(silver: DataFrame) -> DataFrame:
    """Validity ranges of each place's (region, timezone_id) over observation epochs.

    A place is (name, country); consecutive readings with the same attributes
    form one version, and a return to earlier attributes starts a new one.
    """
    place = ["name", "country"]
    w = Window.partitionBy(*place).orderBy("last_updated_epoch")
    prev_region = F.lag("region").over(w)
    prev_tz = F.lag("timezone_id").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(F.col("region").eqNullSafe(prev_region) & F.col("timezone_id").eqNullSafe(prev_tz))
    rows = silver.select(*place, "region", "timezone_id", "last_updated_epoch").withColumn(
        "__new", changed.cast("int")
    )
    starts = rows.filter(F.col("__new") == 1).select(
        *place, "region", "timezone_id", F.col("last_updated_epoch").alias("valid_from_epoch")
    )
    w2 = Window.partitionBy(*place).orderBy("valid_from_epoch")
    nxt = F.lead("valid_from_epoch").over(w2)
    return starts.select(
        *place, "region", "timezone_id", "valid_from_epoch",
        nxt.alias("valid_to_epoch"),
        nxt.isNull().alias("is_current"),
    )


def location_name_collisions(valid: DataFrame) -> DataFrame:
    """Names carried by two or more (region, country) pairs among valid rows."""
    per_key = valid.groupBy("name", "last_updated_epoch").agg(
        F.countDistinct("region", "country").alias("__pairs")
    )
    colliding = per_key.groupBy("name").agg(
        F.count(F.when(F.col("__pairs") >= 2, 1)).alias("colliding_keys")
    )
    per_name = valid.groupBy("name").agg(
        F.countDistinct("region", "country").alias("places"),
        F.count(F.lit(1)).alias("rows"),
    ).filter(F.col("places") >= 2)
    return per_name.join(colliding, "name").select("name", "places", "rows", "colliding_keys")


def condition_text_conflicts(valid: DataFrame) -> DataFrame:
    """Condition codes reported with more than one distinct text."""
    return valid.groupBy("condition_code").agg(
        F.array_sort(F.collect_set("condition")).alias("texts"),
        F.count(F.lit(1)).alias("rows"),
    ).filter(F.size("texts") >= 2)


def conflicting_duplicates(valid: DataFrame) -> DataFrame:
    """Silver keys whose valid readings disagree in the condition or a measure."""
    version = F.struct("condition_code", *FACT_MEASURES)
    return valid.groupBy("name", "last_updated_epoch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(version).alias("versions"),
        F.countDistinct("batch_id").alias("batches"),
    ).filter(F.col("versions") >= 2)


def orphan_fact_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose location key has no row in the location dimension."""
    return fact.join(dim.select("location_key"), "location_key", "left_anti").select(
        "location_key", "observation_epoch", "batch_id"
    )


def surrogate_keys(bronze: DataFrame) -> DataFrame:
    """The location key of every distinct (name, region, country) in bronze."""
    places = bronze.filter(F.col("location").isNotNull()).select(
        F.col("location.name").alias("name"),
        F.col("location.region").alias("region"),
        F.col("location.country").alias("country"),
    ).distinct()
    return places.withColumn("location_key", location_key())
