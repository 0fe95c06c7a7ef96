"""Corrections to a standing warehouse: batches taken back, places renamed, readings repaired.

Each correction changes silver and then brings fact, daily metrics and
dimensions up to date from it. Repeating one changes nothing, so a run that was
interrupted is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import epoch_utc_date, wall_timestamp
from nimbus.plans import silver, stages
from nimbus.plans.weather import SILVER_COLUMNS, SILVER_KEY, SILVER_RECENCY
from nimbus.session import write_and_read
from nimbus.sources.warehouse import Warehouse


def retract_batches(wh: Warehouse, batches: DataFrame) -> None:
    """Take all rows of ``batches`` (``batch_id``) back out of every table.

    Readings that these batches had replaced in silver return from bronze.
    """
    batches = write_and_read(batches.select("batch_id").distinct(), "retracted")
    faulty = lambda rows: rows.join(batches, "batch_id", "left_semi")
    lost = faulty(wh.read("silver"))
    # The fact still has such rows if an earlier retraction stopped half way.
    days = lost.select(stages.PART).union(faulty(wh.read("fact")).select(stages.PART))
    days = write_and_read(days.distinct(), "days")
    keys = write_and_read(lost.select(*SILVER_KEY), "lost")

    for name in ("bronze", "quarantine"):
        wh.replace_rows(name, batches)
    others = silver.valid_rows(silver.flatten_bronze(wh.read("bronze")))
    restored = silver.latest_per_key(others.join(keys, SILVER_KEY, "left_semi"))
    _replace_days(wh, days, lambda rows: rows.join(batches, "batch_id", "left_anti").unionByName(restored))


def _replace_days(wh: Warehouse, days: DataFrame, change) -> None:
    """Apply ``change`` to the silver rows of ``days``, then refresh gold."""
    of_days = lambda rows: rows.join(days, stages.PART, "left_semi")
    changed = change(of_days(wh.read("silver")).select(*SILVER_COLUMNS))
    changed = changed.withColumn(stages.PART, epoch_utc_date("last_updated_epoch"))
    wh.replace_partitions(changed, "silver", [stages.PART], wh.partitions("silver", of_days))
    stages.refresh_gold(wh, days)
    stages.refresh_dimensions(wh)


def corrected_places(rows: DataFrame) -> DataFrame:
    """Places (``name, country``) with other regions than their newest: ``region`` and ``current_region``."""
    # One row per region first: a place may hold a large share of all readings.
    regions = rows.groupBy("name", "country", "region").agg(F.max("last_updated_epoch").alias("latest"))
    current = regions.groupBy("name", "country").agg(F.max_by("region", "latest").alias("current_region"))
    return regions.join(current, ["name", "country"]).where("region <> current_region").drop("latest")


def rekey_places(wh: Warehouse) -> None:
    """Give all readings of a place its newest region, and with it one location key."""
    places = write_and_read(corrected_places(stages.read_silver(wh)), "corrected")
    named = ["name", "country", "region"]
    days = write_and_read(wh.read("silver").join(places, named, "left_semi").select(stages.PART).distinct(), "days")

    def correct(rows: DataFrame) -> DataFrame:
        region = F.coalesce("current_region", "region")
        return rows.join(places, named, "left").withColumn("region", region).select(*SILVER_COLUMNS)

    _replace_days(wh, days, correct)


TIME_RULES = ("last_updated", "last_updated_format")


def repaired_time() -> Column:
    """``last_updated`` from its epoch and the offset between the two local clocks, or NULL."""
    wall = wall_timestamp("localtime")
    seconds = F.unix_date(F.to_date(wall)).cast("bigint") * 86_400 + F.hour(wall) * 3600 + F.minute(wall) * 60
    offset = seconds - F.floor(F.col("localtime_epoch") / 60) * 60
    local = F.col("last_updated_epoch") + offset
    minutes = F.floor(F.pmod(local, F.lit(86_400)) / 60)
    clock = F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)
    return F.concat_ws(" ", epoch_utc_date(local).cast("string"), F.when(local.isNotNull(), clock))


def repair_times(wh: Warehouse) -> DataFrame:
    """Merge quarantined readings whose only fault is their update time into silver.

    Returns the repaired rows. They leave the quarantine; rows beyond repair stay.
    """
    only_time = F.size(F.array_except("failed_rules", F.array(*map(F.lit, TIME_RULES)))) == 0
    names = wh.read("quarantine").columns

    def split(rows: DataFrame) -> DataFrame:
        tried = rows.where(only_time).withColumn("last_updated", repaired_time())
        return silver.valid_rows(tried)

    # Stored first: the quarantine is about to change.
    repaired = write_and_read(split(wh.read("quarantine")).select(*SILVER_COLUMNS), "repaired")
    staged = silver.latest_per_key(repaired)
    stages.merge_partitions(wh, "silver", staged, list(SILVER_KEY), "last_updated_epoch", list(SILVER_RECENCY))
    stages.refresh_gold(wh, repaired.select(epoch_utc_date("last_updated_epoch").alias(stages.PART)))
    stages.refresh_dimensions(wh)

    landed = stages.with_landing_day(repaired).select(stages.LANDED).distinct()
    touched = lambda rows: rows.join(landed, stages.LANDED, "left_semi")
    same = [c for c in SILVER_COLUMNS if c != "last_updated"]
    back = repaired.select(*(F.col(c).alias(f"_{c}") for c in same)).distinct()
    match = " AND ".join(f"{c} <=> _{c}" for c in same)
    left = touched(wh.read("quarantine")).join(back, F.expr(match) & only_time, "left_anti").select(*names)
    wh.replace_partitions(left, "quarantine", [stages.LANDED], wh.partitions("quarantine", touched))
    return repaired
