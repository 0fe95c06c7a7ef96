"""Audits: data-quality checks, run metrics and pipeline-health reports.

Checks are computed for every batch in one grouped aggregate instead of one
count per batch, and scalar results (the fact-uniqueness count) are single
aggregate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import seconds_between, utc_date
from nimbus.plans.weather import FACT_TABLE, QUARANTINE_TABLE

QUARANTINE_CHECK = "quarantine_record_check"
CHECK_ROW_SCHEMA = (
    "check_name string, target_table string, status string, failed_records bigint, "
    "execution_timestamp timestamp, batch_id string"
)
UNIQUENESS_CHECK = "fact_uniqueness_check"


def _status(n) -> F.Column:
    return F.when(n == 0, F.lit("PASSED")).otherwise(F.lit("FAILED"))


def batches(bronze: DataFrame) -> DataFrame:
    """Distinct batch ids of bronze."""
    return bronze.select("batch_id").distinct()


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per batch, checkpointed.

    The rules plan under the count is large; writing the one-row-per-batch
    result to a work table in the session's checkpoint folder leaves later
    joins a small, already computed input and keeps optimisation of the outer
    plan cheap.
    """
    from nimbus.session import write_and_read

    return write_and_read(quarantine.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")), "quarantine-counts")


def quarantine_check(bronze_batches: DataFrame, counts: DataFrame) -> DataFrame:
    """Per batch: quarantined row count and PASSED only when it is zero."""
    j = bronze_batches.join(counts, "batch_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return j.select(
        "batch_id",
        F.lit(QUARANTINE_CHECK).alias("check_name"),
        _status(n).alias("status"),
        n.alias("failed_records"),
    )


def duplicated_key_count(fact: DataFrame, keys=("location_key", "observation_epoch")) -> DataFrame:
    """One row: number of key values held by two or more rows."""
    dup = fact.groupBy(*keys).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failed_records"))


def uniqueness_check(fact: DataFrame) -> DataFrame:
    """One row: the fact-uniqueness check over the whole fact."""
    d = duplicated_key_count(fact)
    return d.select(
        F.lit(UNIQUENESS_CHECK).alias("check_name"),
        _status(F.col("failed_records")).alias("status"),
        F.col("failed_records").cast("bigint").alias("failed_records"),
    )


def dq_report(quarantine_checks: DataFrame, fact_duplicates: int, clock=None) -> DataFrame:
    """Two rows per batch: quarantine volume and fact uniqueness.

    ``fact_duplicates`` is the single whole-fact figure, attached to every
    batch as a literal. ``clock`` defaults to the run's current timestamp.
    """
    ts = clock if clock is not None else F.current_timestamp()
    q = quarantine_checks.select(
        "batch_id", "check_name", F.lit(QUARANTINE_TABLE).alias("target_table"),
        "status", "failed_records",
    )
    n = F.lit(int(fact_duplicates)).cast("bigint")
    u = quarantine_checks.select(
        "batch_id", F.lit(UNIQUENESS_CHECK).alias("check_name"), F.lit(FACT_TABLE).alias("target_table"),
        _status(n).alias("status"), n.alias("failed_records"),
    )
    return q.unionByName(u).withColumn("execution_timestamp", ts)


def run_metrics(bronze: DataFrame, silver: DataFrame, fact: DataFrame, status: str = "SUCCESS", clock=None) -> DataFrame:
    """Per bronze batch: rows received and silver and fact rows it owns now."""
    tagged = (
        bronze.select("batch_id", F.lit(0).alias("layer"))
        .unionByName(silver.select("batch_id", F.lit(1).alias("layer")))
        .unionByName(fact.select("batch_id", F.lit(2).alias("layer")))
    )
    counts = tagged.groupBy("batch_id").agg(
        F.count_if(F.col("layer") == 0).alias("bronze_count"),
        F.count_if(F.col("layer") == 1).alias("silver_count"),
        F.count_if(F.col("layer") == 2).alias("gold_fact_count"),
    ).filter(F.col("bronze_count") > 0)
    ts = clock if clock is not None else F.current_timestamp()
    return counts.select(
        "batch_id", "bronze_count", "silver_count", "gold_fact_count",
        F.lit(status).alias("status"), ts.alias("execution_timestamp"),
    )


def run_health(run_log: DataFrame, check_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per logged batch: latest run's volumes and status, quarantine count, latency."""
    order = F.struct(
        "execution_timestamp",
        (F.col("status") == "FAILED").alias("failed"),
        "bronze_count", "silver_count", "gold_fact_count",
    )
    latest = run_log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct("status", "bronze_count", "silver_count", "gold_fact_count", "execution_timestamp"), order).alias("r"),
    )
    q = check_log.filter(F.col("check_name") == "quarantine_record_check").groupBy("batch_id").agg(
        F.max_by("failed_records", F.struct("execution_timestamp", "failed_records")).alias("quarantined")
    )
    ingest = bronze.groupBy("batch_id").agg(F.max("ingestion_timestamp").alias("__last_ingest"))
    j = latest.join(q, "batch_id", "left").join(ingest, "batch_id", "left")
    return j.select(
        "batch_id", "runs",
        F.col("r.status").alias("status"),
        F.col("r.bronze_count").alias("bronze_count"),
        F.col("r.silver_count").alias("silver_count"),
        F.col("r.gold_fact_count").alias("gold_fact_count"),
        F.col("quarantined"),
        F.floor(
            (F.unix_micros(F.col("r.execution_timestamp")) - F.unix_micros(F.col("__last_ingest"))) / F.lit(1_000_000)
        ).cast("bigint").alias("latency_seconds"),
    )


def batch_reconciliation(flat: DataFrame, validated_distinct: DataFrame, silver: DataFrame) -> DataFrame:
    """Per batch: received, distinct, valid, quarantined and still-owned rows."""
    received = flat.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received"))
    verdicts = validated_distinct.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.size("failed_rules") == 0).alias("valid"),
        F.count_if(F.size("failed_rules") > 0).alias("quarantined"),
    )
    owned = silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_owned"))
    j = received.join(verdicts, "batch_id", "left").join(owned, "batch_id", "left")
    so = F.coalesce(F.col("silver_owned"), F.lit(0)).cast("bigint")
    return j.select(
        "batch_id", "received", "distinct_rows", "valid", "quarantined",
        so.alias("silver_owned"), (F.col("valid") - so).alias("superseded"),
    )


def late_arrival_report(bronze: DataFrame, late_seconds: int = 10_800) -> DataFrame:
    """Per batch: rows checked, rows landed more than ``late_seconds`` late, max lag."""
    lag = seconds_between(F.col("ingestion_timestamp"), F.col("current.last_updated_epoch"))
    b = bronze.select("batch_id", lag.alias("lag"))
    return b.groupBy("batch_id").agg(
        F.count("lag").alias("checked"),
        F.count_if(F.col("lag") > late_seconds).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def run_log_anomalies(run_log: DataFrame, bronze_batches: DataFrame) -> DataFrame:
    """Repeated, failed, incomplete or inconsistent run-log entries, and unlogged batches."""
    per = run_log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "FAILED").alias("__failed"),
        F.count_if(F.col("silver_count").isNull() | F.col("gold_fact_count").isNull()).alias("__missing"),
        F.count_if((F.col("silver_count") > F.col("bronze_count")) | (F.col("gold_fact_count") > F.col("silver_count"))).alias("__inv"),
    )
    flags = F.array_compact(F.array(
        F.when(F.col("rows") >= 2, F.lit("repeated_run")),
        F.when(F.col("__failed") > 0, F.lit("failed_run")),
        F.when(F.col("__missing") > 0, F.lit("missing_counts")),
        F.when(F.col("__inv") > 0, F.lit("count_inversion")),
    ))
    logged = per.select("batch_id", F.explode(flags).alias("anomaly"), "rows")
    never = bronze_batches.join(run_log.select("batch_id").distinct(), "batch_id", "left_anti").select(
        "batch_id", F.lit("never_logged").alias("anomaly"), F.lit(0).cast("bigint").alias("rows")
    )
    return logged.unionByName(never)


def dq_trend(check_log: DataFrame) -> DataFrame:
    """Per check and UTC day: runs, failures, flagged records and batches."""
    c = check_log.distinct().withColumn("day", utc_date("execution_timestamp"))
    return c.groupBy("check_name", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.sum("failed_records").alias("failed_records"),
        F.countDistinct("batch_id").alias("batches"),
    )


def rule_failure_summary(quarantine: DataFrame, rule_names) -> DataFrame:
    """Quarantined rows per batch and broken rule.

    One conditional count per rule in a single grouped aggregate (partial
    aggregation keeps the shuffle at one row per batch and map task), then an
    unpivot to one row per (batch, rule) with a non-zero count.
    """
    names = sorted(rule_names)
    per_batch = quarantine.groupBy("batch_id").agg(
        *[F.count_if(F.array_contains("failed_rules", n)).alias(f"r{i}") for i, n in enumerate(names)]
    )
    long = per_batch.unpivot(
        "batch_id", [f"r{i}" for i in range(len(names))], "__rule", "failed_rows"
    )
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.substring("__rule", 2, 10).cast("int") + 1)
    return long.filter(F.col("failed_rows") > 0).select("batch_id", label.alias("rule"), "failed_rows")


def batch_order(bronze: DataFrame) -> DataFrame:
    """One row per batch with its newest ingestion time, for ordering batches."""
    return bronze.groupBy("batch_id").agg(
        F.max("ingestion_timestamp").alias("batch_ts"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_batch(bronze: DataFrame) -> DataFrame:
    """The most recently ingested batch (ties to the greatest id), or no row."""
    return batch_order(bronze).orderBy(F.col("batch_ts").desc(), F.col("batch_id").desc()).limit(1).select(
        "batch_id", F.col("batch_ts").alias("ingestion_timestamp"), "rows"
    )


def batch_order_first(bronze: DataFrame) -> str | None:
    """Batch id of the earliest-ingested row (ties to the smallest id), or None.

    A single scalar goes to the driver; it becomes a pushed-down filter.
    """
    row = bronze.groupBy("batch_id").agg(F.min("ingestion_timestamp").alias("t")).orderBy(
        "t", "batch_id"
    ).select("batch_id").first()
    return None if row is None else row["batch_id"]


def _positions(order: DataFrame) -> DataFrame:
    """Batches numbered from 1 by newest ingestion time, then batch id.

    The batch table holds one row per batch, so this window sees metadata
    only, never observation rows.
    """
    from pyspark.sql import Window

    w = Window.orderBy("batch_ts", "batch_id")
    return order.select("batch_id", "batch_ts", F.row_number().over(w).cast("bigint").alias("position"))


def fold_sizes(order: DataFrame, valid: DataFrame, keys=("name", "last_updated_epoch")) -> DataFrame:
    """Silver row count after each batch is folded in, in ingestion order.

    After step k, silver holds one row per key seen among valid rows of
    batches 1..k. So each key is counted at the position of the first batch
    that carries it, and sizes are the running total of those counts.
    """
    from pyspark.sql import Window

    pos = _positions(order)
    first_seen = valid.select("batch_id", *keys).join(pos.select("batch_id", "position"), "batch_id").groupBy(
        *keys
    ).agg(F.min("position").alias("position"))
    new_keys = first_seen.groupBy("position").agg(F.count(F.lit(1)).alias("__new"))
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return pos.join(new_keys, "position", "left").select(
        "batch_id", "position",
        F.sum(F.coalesce(F.col("__new"), F.lit(0))).over(w).cast("bigint").alias("silver_rows"),
    )


def bronze_through_middle_batch(bronze: DataFrame) -> DataFrame:
    """Bronze rows of the middle batch in ingestion order and of all batches before it.

    The middle batch is at position floor(n/2), counting from 0. Only its
    (time, id) pair reaches the driver; rows are selected by a join with the
    one-row-per-batch table.
    """
    order = batch_order(bronze)
    n = order.count()
    if n == 0:
        return bronze.limit(0)
    us = F.unix_micros("batch_ts")
    cut = order.orderBy("batch_ts", "batch_id").offset(n // 2).limit(1).select(
        us.alias("us"), "batch_id"
    ).first()
    cut_us, cut_id = cut["us"], cut["batch_id"]
    upto = order.filter(
        (us < F.lit(cut_us)) | ((us == F.lit(cut_us)) & (F.col("batch_id") <= F.lit(cut_id)))
    ).select("batch_id")
    return bronze.join(upto, "batch_id", "left_semi")


def batch_checks(batch_quarantine: DataFrame, fact: DataFrame, batch_id: str, clock=None) -> DataFrame:
    """The two check rows of one batch, in the quality-results layout."""
    q = batch_quarantine.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(QUARANTINE_CHECK).alias("check_name"),
        F.lit(QUARANTINE_TABLE).alias("target_table"),
        _status(F.col("n")).alias("status"),
        F.col("n").cast("bigint").alias("failed_records"),
    )
    u = duplicated_key_count(fact).select(
        F.lit(UNIQUENESS_CHECK).alias("check_name"),
        F.lit(FACT_TABLE).alias("target_table"),
        _status(F.col("failed_records")).alias("status"),
        F.col("failed_records").cast("bigint").alias("failed_records"),
    )
    ts = clock if clock is not None else F.current_timestamp()
    return q.unionByName(u).select("*", ts.alias("execution_timestamp"), F.lit(batch_id).alias("batch_id"))
