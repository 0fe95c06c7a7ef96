"""The pipeline's writing stages: clean, model, audit.

Each stage reads and writes tables of a :class:`Warehouse`:

* ``bronze`` (partitioned by ``landed_day``) - landed payloads;
* ``quarantine`` (by ``landed_day``) - rejected rows with the rules they broke;
* ``silver`` and ``fact`` (by ``obs_day``, the UTC day of the key's epoch);
* ``dim_location``, ``dim_condition``, ``daily_metrics`` - rebuilt each run;
* ``dq_results`` and ``pipeline_runs`` - append-only audit logs.

Silver and the fact are partitioned by a function of their key, so an upsert
rewrites only the days its rows fall on and a row never moves between
partitions. Bronze and the quarantine lie by landing day, since batches are many
and small. A stage can be rerun after a failure: the quarantine keeps each distinct
row once, and silver merges rank stored and incoming rows by the
same recency order, so replaying a batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import epoch_utc_date, utc_date
from nimbus.operators.dedup import keep_first
from nimbus.operators.upsert import assert_unique, upsert
from nimbus.plans import audit, gold, maintenance, silver
from nimbus.plans.incremental import _group_match
from nimbus.plans.weather import (
    DAILY_KEY,
    DAILY_MEASURES,
    FACT_COLUMNS,
    FACT_KEY,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_RECENCY,
)
from nimbus.session import write_and_read
from nimbus.sources.warehouse import Warehouse

PART, LANDED = "obs_day", "landed_day"


def with_day(df: DataFrame, epoch_col: str) -> DataFrame:
    """Add the day partition that a row's epoch falls in."""
    return df.withColumn(PART, epoch_utc_date(F.col(epoch_col)))


def with_landing_day(df: DataFrame) -> DataFrame:
    """Add the UTC day on which a row was ingested; rows without that time share the first day."""
    return df.withColumn(LANDED, F.coalesce(utc_date("ingestion_timestamp"), F.date_from_unix_date(F.lit(0))))


def merge_partitions(
    wh: Warehouse,
    name: str,
    staged: DataFrame,
    keys: list[str],
    epoch_col: str,
    newest_first: list[str] | None = None,
    arranged: bool = False,
) -> None:
    """Upsert ``staged`` into table ``name``, rewriting only touched days.

    With ``newest_first`` the stored and incoming rows of each key are ranked
    by recency and the newest wins (replay-safe). Without it the staged row
    replaces the stored one and the staged set must be unique per key.
    Staged rows that are ``arranged``, read from a table by the same days, fill
    a new table without a shuffle.
    """
    cols = staged.columns
    staged_p = with_day(staged, epoch_col)
    if not wh.exists(name):
        if newest_first is None:
            assert_unique(staged, keys)
        merged = staged_p if newest_first is None else keep_first(staged_p, keys, newest_first, [c for c in cols if c not in keys + newest_first])
        wh.replace_partitions(merged, name, [PART], arranged=arranged and newest_first is None)
        return
    staged_p = write_and_read(staged_p, "staged")  # read several times below
    if newest_first is None:
        assert_unique(staged_p, keys)
    target = wh.read(name).select(*cols, PART)
    touched = staged_p.select(PART).distinct()
    stored = target.join(touched, PART, "left_semi")
    if newest_first is None:
        merged = upsert(stored, staged_p, keys, check=False)
    else:
        rest = [c for c in cols if c not in keys + newest_first]
        merged = keep_first(stored.unionByName(staged_p), keys, newest_first, rest + [PART])
    wh.replace_partitions(merged, name, [PART])


def land_batch(wh: Warehouse, rows: DataFrame, batch_id: str) -> None:
    """Add a batch to bronze, in the place of the rows that it may have had there."""
    rows = with_landing_day(rows)
    if wh.exists("bronze"):
        wh.replace_rows("bronze", wh.spark.range(1).select(F.lit(batch_id).alias("batch_id")), rows, [LANDED])
    else:
        wh.replace_partitions(rows, "bronze", [LANDED])


def bronze_stage(wh: Warehouse, payloads: DataFrame, batch_id: str, ingestion_timestamp=None) -> bool:
    """Land one batch of JSON payload strings (column ``json_str``) into bronze.

    The batch's schema is inferred from all of its payloads, the payloads are
    parsed and stamped with lineage, and the batch's bronze rows are
    replaced, so landing the same batch again changes nothing. An empty batch
    writes nothing; returns whether anything was written.
    """
    from nimbus.sources import json_schema
    from nimbus.sources.landing import stamp_lineage

    if payloads.isEmpty():
        return False
    parsed = payloads.select(
        F.xxhash64("json_str").alias("pid"), "json_str", F.try_parse_json("json_str").alias("v")
    ).filter(F.schema_of_variant("v").startswith("OBJECT"))
    types = json_schema.infer_leaf_types(json_schema.leaf_values(parsed.select("pid", "v"))).collect()
    schema = json_schema.struct_from_paths([(r["path"], r["data_type"]) for r in types])
    rows = payloads.select(F.from_json("json_str", schema).alias("p"), F.col("json_str").alias("raw_json"))
    rows = rows.select("p.*", "raw_json")
    ts = ingestion_timestamp if ingestion_timestamp is not None else F.current_timestamp()
    land_batch(wh, stamp_lineage(rows, batch_id, ts), batch_id)
    return True


def merge_quarantine(wh: Warehouse, quarantine: DataFrame) -> None:
    """Add rejected rows to the partitions of their landing days, each distinct row once.

    Stored rows of the touched days are combined with the new ones and
    deduplicated, so replaying a batch, or receiving it in several pieces,
    leaves every rejected row in the table exactly once.
    """
    quarantine = with_landing_day(quarantine)
    if wh.exists("quarantine"):
        quarantine = write_and_read(quarantine, "rejected")  # read twice below
        stored = wh.read("quarantine", quarantine.schema).select(*quarantine.columns)
        touched = quarantine.select(LANDED).distinct()
        quarantine = stored.join(touched, LANDED, "left_semi").unionByName(quarantine).dropDuplicates(
            [c for c in quarantine.columns if c != "failed_rules"]
        )
    wh.replace_partitions(quarantine, "quarantine", [LANDED])


def clean_stage(wh: Warehouse, bronze: DataFrame) -> None:
    """Bronze rows to quarantine (by landing day) and silver (merged by key)."""
    flat = silver.flatten_bronze(bronze)
    merge_quarantine(wh, silver.quarantine_rows(flat))
    # The merge ranks all readings of a key, so they need not be ranked before.
    staged = silver.valid_rows(flat).select(*SILVER_COLUMNS)
    merge_partitions(wh, "silver", staged, list(SILVER_KEY), "last_updated_epoch", list(SILVER_RECENCY))


def read_silver(wh: Warehouse) -> DataFrame:
    return wh.read("silver").select(*SILVER_COLUMNS)


def gold_stage(wh: Warehouse) -> None:
    """Dimensions rebuilt, fact upserted by key, daily rollup rebuilt from the fact."""
    refresh_dimensions(wh)
    merge_partitions(wh, "fact", gold.fact_from_silver(read_silver(wh)), list(FACT_KEY), "observation_epoch", arranged=True)
    wh.overwrite(gold.daily_metrics(read_fact(wh)), "daily_metrics")


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read("fact").select(*FACT_COLUMNS)


def audit_stage(wh: Warehouse, bronze: DataFrame, status: str = "SUCCESS") -> DataFrame | None:
    """Quality checks and run volumes for the latest batch, appended to the logs.

    Returns the two check rows, or None (writing nothing) when bronze is empty.
    """
    latest = audit.latest_batch(bronze).first()
    if latest is None:
        return None
    batch = latest["batch_id"]
    declared = silver.quarantine_rows(silver.flatten_bronze(bronze)).schema
    quarantine = wh.read("quarantine", declared).filter(F.col("batch_id") == F.lit(batch))
    fact = read_fact(wh)
    checks = audit.batch_checks(quarantine, fact, batch)
    wh.append(checks, "dq_results")
    b = bronze.filter(F.col("batch_id") == F.lit(batch))
    s = read_silver(wh).filter(F.col("batch_id") == F.lit(batch))
    metrics = audit.run_metrics(b, s, fact.filter(F.col("batch_id") == F.lit(batch)), status)
    wh.append(metrics, "pipeline_runs")
    return wh.read("dq_results").filter(F.col("batch_id") == F.lit(batch))


# Rows of bronze that one step of ``run_batches`` takes, unless a single batch has more.
STEP_ROWS = 4_000_000


def run_batches(wh: Warehouse, bronze: DataFrame, max_batches: int | None = None, step_rows: int = STEP_ROWS) -> int:
    """Clean bronze in whole batches, in ingestion order, durably.

    A step takes as many of the next batches as have ``step_rows`` together, so
    many small batches don't each pay for a merge. Its batches are appended to
    the ``progress`` log after their silver and quarantine writes commit; a
    rerun skips logged batches and redoes an unfinished step (which is safe, as
    replay changes nothing). Stops after ``max_batches`` batches when given.
    Returns how many batches ran.
    """
    order = audit.batch_order(bronze)
    done = wh.read_or("progress", order.limit(0).select("batch_id"))
    todo = order.join(done.select("batch_id"), "batch_id", "left_anti").orderBy("batch_ts", "batch_id")
    todo = todo if max_batches is None else todo.limit(max_batches)
    ran, step, rows = 0, [], 0

    def finish() -> None:
        clean_stage(wh, bronze.filter(F.col("batch_id").isin(step)))
        wh.append(wh.spark.createDataFrame([(batch,) for batch in step], "batch_id string"), "progress")

    for row in todo.select("batch_id", "rows").collect():
        if step and rows + row["rows"] > step_rows:
            finish()
            step, rows = [], 0
        step.append(row["batch_id"])
        rows, ran = rows + row["rows"], ran + 1
    if step:
        finish()
    return ran


def materialize(wh: Warehouse, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a work table and read it back.

    Cuts lineage and pins the rows, so later writes to the tables ``df`` was
    read from cannot change it; the work table lives in the warehouse folder.
    """
    name = f"_work/{label}"
    wh.overwrite(df, name)
    return wh.read(name)


def refresh_gold(wh: Warehouse, days: DataFrame) -> None:
    """Bring fact and daily metrics up to date for the ``obs_day`` values of ``days``.

    Silver and the fact share their day partitions, so a day's fact is rebuilt
    from that day's silver alone. The location-days that may change are noted
    in a table first and struck off last: after a failure at any point, the
    same call completes the work. Where there are no daily metrics yet, all are
    computed and nothing needs to be noted.
    """
    days = write_and_read(days.select(PART).distinct(), "days")
    of_days = lambda rows: rows.join(days, PART, "left_semi")
    fact = gold.fact_from_silver(of_days(wh.read("silver")))
    emptied = wh.partitions("fact", of_days) if wh.exists("fact") else None
    replace = lambda: wh.replace_partitions(with_day(fact, "observation_epoch"), "fact", [PART], emptied, arranged=True)
    if not wh.exists("daily_metrics"):
        replace()
        wh.overwrite(gold.daily_metrics(read_fact(wh)), "daily_metrics")
        return
    touched = fact.select(*DAILY_KEY)
    if emptied is not None:
        touched = touched.union(of_days(wh.read("fact")).select(*DAILY_KEY))
    wh.append(touched.distinct(), "daily_pending")
    replace()
    refresh_daily_groups(wh, wh.read("daily_pending").distinct())
    wh.overwrite(touched.limit(0), "daily_pending")


def refresh_daily_groups(wh: Warehouse, touched: DataFrame) -> None:
    """Recompute the daily rows of touched (location_key, observation_date) groups.

    Untouched daily rows are carried over as they are, touched groups are
    recomputed from the fact, and groups left without fact rows disappear.
    """
    recomputed = gold.daily_metrics(_group_match(read_fact(wh), touched, "left_semi"))
    if wh.exists("daily_metrics"):
        stored = wh.read("daily_metrics").select(*recomputed.columns)
        recomputed = _group_match(stored, touched, "left_anti").unionByName(recomputed)
    wh.overwrite(recomputed, "daily_metrics")


def refresh_dimensions(wh: Warehouse) -> None:
    """Rebuild both dimensions from silver."""
    s = read_silver(wh)
    wh.overwrite(gold.dim_location(s), "dim_location")
    wh.overwrite(gold.dim_condition(s), "dim_condition")


def run_workflow(wh: Warehouse, landed: DataFrame, batch_id: str | None = None) -> str:
    """Take one new batch through all stages of a standing warehouse; returns its id.

    ``landed`` has bronze rows without a batch id. Each run gets an id of its
    own; with the ``batch_id`` of an earlier run that batch is processed again,
    which changes no table but the logs.
    """
    batch = batch_id or str(uuid.uuid4())
    land_batch(wh, landed.withColumn("batch_id", F.lit(batch)), batch)
    bronze = wh.read("bronze")
    rows = bronze.where(F.col("batch_id") == batch)
    clean_stage(wh, rows)
    epoch = F.col("current.last_updated_epoch")
    refresh_gold(wh, rows.where(epoch.isNotNull()).select(epoch_utc_date(epoch).alias(PART)))
    refresh_dimensions(wh)
    audit_stage(wh, bronze)
    maintenance.maintenance_stage(wh)
    for name in maintenance.WAREHOUSE_TABLES:
        wh.delete_expired(name, F.current_timestamp() if wh.now is None else wh.now, dry_run=False)
    return batch


def read_daily(wh: Warehouse) -> DataFrame:
    cols = DAILY_KEY + [m[0] for m in DAILY_MEASURES] + ["total_observations"]
    return wh.read("daily_metrics").select(*cols)
