"""Upserts, replays, change sets and the incremental rollup."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from nimbus.operators.changes import change_set
from nimbus.operators.upsert import DuplicateKeyError, upsert
from nimbus.plans import gold, incremental, silver, stages
from nimbus.plans.weather import SILVER_KEY
from nimbus.sources.warehouse import Warehouse


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    staged = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    got = sorted(spark_rows(upsert(target, staged, ["k"])), key=str)
    assert got == sorted([(1, "a"), (None, "n"), (2, "B"), (3, "C"), (None, "N")], key=str)


def test_upsert_rejects_duplicate_staged_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    staged = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, staged, ["k"])


def test_change_set_kinds(spark):
    before = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (4, 4.0)], "k int, v double")
    after = spark.createDataFrame([(1, 1.5), (2, float("nan")), (3, None), (5, 5.0)], "k int, v double")
    got = sorted((r[0], r[1]) for r in change_set(before, after, ["k"]).select("change_type", "k").collect())
    assert got == [("delete", 4), ("insert", 5), ("update_postimage", 1), ("update_preimage", 1)]


def _bronze(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "bronze_observations.parquet"))


def test_batches_in_order_replayed_equal_one_shot(spark, data_dir):
    bronze = _bronze(spark, data_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    batches = [r[0] for r in bronze.select("batch_id").distinct().orderBy("batch_id").collect()]
    half = batches[: len(batches) // 2]
    stages.clean_stage(wh, bronze.filter(F.col("batch_id").isin(batches[len(batches) // 2:])))
    stages.clean_stage(wh, bronze.filter(F.col("batch_id").isin(half)))
    stages.clean_stage(wh, bronze.filter(F.col("batch_id").isin(half[:1])))  # a replay
    expected = spark_rows(silver.silver_from_bronze(bronze))
    assert_same_rows(spark_rows(stages.read_silver(wh)), expected, tol=0.0)
    q_once = silver.quarantine_rows(silver.flatten_bronze(bronze)).count()
    assert wh.read("quarantine").count() == q_once


def test_resume_after_stop_equals_one_shot(spark, data_dir):
    bronze = _bronze(spark, data_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    assert stages.run_batches(wh, bronze, max_batches=2) == 2
    stages.run_batches(wh, bronze)
    assert_same_rows(spark_rows(stages.read_silver(wh)), spark_rows(silver.silver_from_bronze(bronze)), tol=0.0)


def test_incremental_daily_equals_full_rebuild(spark, data_dir):
    bronze = _bronze(spark, data_dir)
    cut = F.unix_seconds("ingestion_timestamp") < 1_739_577_600
    before = silver.silver_from_bronze(bronze.filter(cut))
    after = silver.silver_from_bronze(bronze)
    fact_before = gold.fact_from_silver(before)
    delta = change_set(before, after, SILVER_KEY)
    fact_after = incremental.apply_changes_to_fact(fact_before, delta)
    got = incremental.refresh_daily(gold.daily_metrics(fact_before), fact_after, delta)
    assert_same_rows(spark_rows(got), spark_rows(gold.daily_metrics(gold.fact_from_silver(after))), tol=0.0)


def test_bronze_stage_lands_and_replays(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    # Made-up payloads: one with an extra nested field, one truncated.
    bodies = [
        '{"location": {"name": "A", "lat": 1.5}, "current": {"temp_c": 10, "condition": {"code": 1000}}}',
        '{"location": {"name": "B", "lat": 2}, "current": {"temp_c": 11.5, "air_quality": {"pm2_5": 3.1}}}',
        '{"location": {"name": "C"',
    ]
    payloads = spark.createDataFrame([(b,) for b in bodies], "json_str string")
    assert stages.bronze_stage(wh, payloads, "b1", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    assert stages.bronze_stage(wh, payloads, "b1", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    bronze = wh.read("bronze")
    assert bronze.count() == 3
    assert dict(bronze.select("location.name", "current.temp_c").collect()) == {"A": 10.0, "B": 11.5, None: None}
    assert not stages.bronze_stage(wh, payloads.limit(0), "b2")
    assert wh.register_views(["bronze"], "brz_") == ["brz_bronze"]
    assert spark.sql("SELECT count(*) FROM brz_bronze WHERE raw_json IS NOT NULL").first()[0] == 3


def test_restart_after_crash_inside_a_batch(spark, data_dir, monkeypatch):
    bronze = _bronze(spark, data_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    assert stages.run_batches(wh, bronze, max_batches=1) == 1
    real_merge = stages.merge_partitions
    calls = {"n": 0}

    def crash_once(*args, **kwargs):
        # Simulated failure: the batch's quarantine is committed, silver is not.
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("simulated executor loss")
        return real_merge(*args, **kwargs)

    monkeypatch.setattr(stages, "merge_partitions", crash_once)
    with pytest.raises(RuntimeError):
        stages.run_batches(wh, bronze)
    monkeypatch.setattr(stages, "merge_partitions", real_merge)
    stages.run_batches(wh, bronze)
    assert_same_rows(spark_rows(stages.read_silver(wh)), spark_rows(silver.silver_from_bronze(bronze)), tol=0.0)
    expected_q = silver.quarantine_rows(silver.flatten_bronze(bronze))
    assert wh.read("quarantine").count() == expected_q.count()
    assert wh.read("progress").count() == bronze.select("batch_id").distinct().count()


def test_batches_without_rejects_can_follow_each_other(spark, data_dir):
    bronze = _bronze(spark, data_dir)
    flat = silver.flatten_bronze(bronze)
    rejected = silver.quarantine_rows(flat).select("name", "last_updated_epoch")
    places = F.struct(F.col("location.name").alias("name"), F.col("current.last_updated_epoch").alias("epoch"))
    bad = {(r[0], r[1]) for r in rejected.collect()}
    good = [r for r in bronze.where(places.isNotNull()).limit(200).collect()
            if r.location and r.current and (r.location.name, r.current.last_updated_epoch) not in bad][:20]
    valid = spark.createDataFrame(good, bronze.schema)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-"))
    for _ in range(2):
        stages.clean_stage(wh, valid)
        stages.gold_stage(wh)
        assert stages.audit_stage(wh, valid) is not None
    assert stages.read_silver(wh).count() > 0


def _silver_rows(spark):
    from nimbus.plans.weather import SILVER_FIELDS

    made = {
        "name": "concat('p', id % 3)", "last_updated_epoch": "1735689600 + id * 3600",
        "last_updated": "date_format(timestamp_seconds(1735689600 + id * 3600), 'yyyy-MM-dd H:mm')",
    }
    return spark.range(60).selectExpr(*(f"cast({made.get(c, 'NULL')} AS {t}) AS {c}" for c, _, t in SILVER_FIELDS))


def test_first_fact_is_written_as_silver_lies(spark, monkeypatch):
    wh, shuffled = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-")), {}
    write = wh._write

    def spy(df, name, *args):
        shuffled[name] = "Rebalance" in df._jdf.queryExecution().optimizedPlan().toString()
        write(df, name, *args)

    monkeypatch.setattr(wh, "_write", spy)
    wh.replace_partitions(stages.with_day(_silver_rows(spark), "last_updated_epoch"), "silver", [stages.PART])
    stages.gold_stage(wh)
    assert shuffled["silver"] and not shuffled["fact"]
    assert wh.read("fact").count() == 60 == wh.read("fact").where("observation_timestamp IS NOT NULL").count()


def test_first_daily_metrics_need_no_notes(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    rows = stages.with_day(_silver_rows(spark), "last_updated_epoch")
    wh.replace_partitions(rows, "silver", [stages.PART])
    # The second call finds daily metrics and refreshes them group by group.
    for noted in (False, True):
        stages.refresh_gold(wh, rows)
        assert wh.exists("daily_pending") == noted
        assert wh.read("daily_metrics").agg({"total_observations": "sum"}).first()[0] == 60
        assert wh.read("daily_metrics").count() == 9
