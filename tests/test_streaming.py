"""Streaming silver equals batch silver whatever the micro-batch split."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from nimbus.plans import silver, stages
from nimbus.sources.warehouse import Warehouse
from nimbus.streaming import stages as streams


def test_stream_in_several_files_equals_batch(spark, data_dir):
    bronze = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bronze_observations.parquet"))
    src = tempfile.mkdtemp(prefix="nimbus-test-stream-")
    batches = [r[0] for r in bronze.select("batch_id").distinct().orderBy("batch_id").collect()]
    for i, b in enumerate(batches):
        bronze.filter(F.col("batch_id") == b).write.parquet(os.path.join(src, f"part{i:03d}"))
    # A last file repeats the first batch, as a relanded batch would.
    bronze.filter(F.col("batch_id") == batches[0]).write.parquet(os.path.join(src, "part999"))
    stream = spark.readStream.schema(bronze.schema).option("maxFilesPerTrigger", 3).option(
        "recursiveFileLookup", "true").parquet(src)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    streams.silver_stream(stream, wh, streams.checkpoint_dir(wh, "s"))
    assert_same_rows(spark_rows(stages.read_silver(wh)), spark_rows(silver.silver_from_bronze(bronze)), tol=0.0)
    assert wh.read("quarantine").count() == silver.quarantine_rows(silver.flatten_bronze(bronze)).count()


def test_daily_stream_equals_batch_rollup(spark, data_dir):
    from nimbus.plans import gold

    bronze = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bronze_observations.parquet"))
    src = tempfile.mkdtemp(prefix="nimbus-test-stream-")
    batches = [r[0] for r in bronze.select("batch_id").distinct().orderBy("batch_id").collect()]
    # Files in reverse batch order, so later readings often arrive first.
    for i, b in enumerate(reversed(batches)):
        bronze.filter(F.col("batch_id") == b).write.parquet(os.path.join(src, f"part{i:03d}"))
    stream = spark.readStream.schema(bronze.schema).option("maxFilesPerTrigger", 2).option(
        "recursiveFileLookup", "true").parquet(src)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    streams.daily_stream(stream, wh, streams.checkpoint_dir(wh, "d"))
    expected = gold.daily_metrics(gold.fact_from_silver(silver.silver_from_bronze(bronze)))
    assert_same_rows(spark_rows(stages.read_daily(wh)), spark_rows(expected), tol=0.0)


def test_fetch_outcome_stream_equals_batch(spark, data_dir):
    from nimbus.sources import fetch

    folder = os.path.join(data_dir, "sf0.001")
    attempts = spark.read.parquet(os.path.join(folder, "fetch_attempts.parquet"))
    requests = spark.read.parquet(os.path.join(folder, "fetch_requests.parquet"))
    src = tempfile.mkdtemp(prefix="nimbus-test-stream-")
    # Attempts split by descending attempt number: retries arrive before first tries.
    for k in (5, 4, 3, 2, 1):
        attempts.filter(F.col("attempt") == k).write.parquet(os.path.join(src, f"a{6 - k}"))
    stream = spark.readStream.schema(attempts.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    streams.attempt_stream(stream, requests, wh, streams.checkpoint_dir(wh, "a"))
    stored = fetch.request_outcomes(requests, wh.read("attempts").drop("bucket"))
    expected = fetch.request_outcomes(requests, attempts)
    assert_same_rows(spark_rows(stored), spark_rows(expected), tol=0.0)
    live = wh.read("outcomes").drop("bucket")
    touched = expected.join(attempts.select("request_id").distinct(), "request_id", "left_semi")
    assert_same_rows(spark_rows(live.select(*touched.columns)), spark_rows(touched), tol=0.0)


def test_hourly_windows_drop_late_readings_and_keep_state_on_disk(spark):
    start = 1_735_689_600
    schema = "location struct<name: string, region: string, country: string>, current struct<last_updated_epoch: long, temp_c: double>"
    src = tempfile.mkdtemp(prefix="nimbus-test-stream-")
    reading = lambda hour, temp: (("Port", "R", "C"), (start + 3600 * hour, temp))
    # The last reading at hour 1 arrives after its window was closed; that at hour 9 is in time.
    files = [[reading(1, 4.0), reading(10, 6.0)], [reading(9, 5.0), reading(20, 7.0)], [reading(1, 8.0)]]
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    before = {name: spark.conf.get(name, None) for name in streams.STATE_ON_DISK}
    checkpoint = streams.checkpoint_dir(wh, "h")
    streams.write_append(streams.hourly_windows(stream), wh.path("hourly"), checkpoint)
    rows = spark.read.parquet(wh.path("hourly")).select(F.unix_seconds("window_start"), "readings", "avg_temp_c").collect()
    assert sorted(((t - start) // 3600, n, avg) for t, n, avg in rows) == [(1, 1, 4.0), (9, 1, 5.0), (10, 1, 6.0)]
    with open(os.path.join(checkpoint, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert {name: spark.conf.get(name, None) for name in streams.STATE_ON_DISK} == before
