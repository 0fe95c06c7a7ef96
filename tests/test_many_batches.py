"""Work on many small batches grows with their rows, not with their number."""

import os
import tempfile

from pyspark.sql import functions as F

from nimbus.plans import stages
from nimbus.sources.warehouse import Warehouse
from nimbus.streaming import stages as streams


def _new(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))


def test_streamed_attempts_are_written_once(spark):
    source, wh = tempfile.mkdtemp(prefix="nimbus-test-stream-"), _new(spark)
    requests = spark.range(20).select(F.col("id").alias("request_id"), F.timestamp_seconds(F.col("id") * 9000).alias("requested_at"))
    columns = "id AS request_id", "int({k}) AS attempt", "int({s}) AS status_code", "string(NULL) AS error", "'{{}}' AS body"
    # The third file repeats the first.
    for i, (k, status) in enumerate(((1, 503), (2, 200), (1, 503))):
        spark.range(20).selectExpr(*(c.format(k=k, s=status) for c in columns)).coalesce(1).write.parquet(os.path.join(source, f"a{i}"))
    schema = spark.read.parquet(os.path.join(source, "a0")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    streams.attempt_stream(stream, requests, wh, streams.checkpoint_dir(wh, "a"))
    assert wh.read("attempts").count() == 40
    assert wh.files("attempts").where("retired_at IS NOT NULL").count() == 0
    assert wh.read("outcomes").where("outcome = 'success' AND attempts = 2").count() == 20 == wh.read("outcomes").count()


def test_rejected_rows_of_a_day_share_a_partition(spark):
    wh = _new(spark)
    rejected = spark.range(50).selectExpr("string(id) AS batch_id", "timestamp_seconds(id) AS ingestion_timestamp", "array('humidity') AS failed_rules")
    for _ in range(2):
        stages.merge_quarantine(wh, rejected)
    assert wh.read("quarantine").count() == 50
    assert wh.live_files("quarantine").select("partition_value").distinct().count() == 1


def test_small_batches_are_cleaned_together(spark, monkeypatch):
    wh, steps = _new(spark), []
    bronze = spark.range(8).selectExpr("string(id div 2) AS batch_id", "timestamp_seconds(id) AS ingestion_timestamp")
    monkeypatch.setattr(stages, "clean_stage", lambda _, rows: steps.append(sorted({r[0] for r in rows.collect()})))
    assert stages.run_batches(wh, bronze, max_batches=3, step_rows=4) == 3
    assert stages.run_batches(wh, bronze, step_rows=1) == 1
    assert steps == [["0", "1"], ["2"], ["3"]]
    assert wh.read("progress").count() == 4


def test_each_batch_is_an_append_of_its_own(spark, monkeypatch):
    wh, seen = _new(spark), []
    whole = spark.range(6).selectExpr("string(id % 3) AS batch", "3 - id % 3 AS time", "id AS n")
    fractions = spark.range(2).selectExpr("'x/y' AS batch", "9L AS time", "id + 0.5D AS n", "'new' AS added")
    publish = wh._publish
    monkeypatch.setattr(wh, "_publish", lambda name, files: (seen.append(files.where("path IS NOT NULL").count()), publish(name, files)))
    wh.append_each([whole, fractions], "t", "batch", "time")
    rows = wh.read("t").orderBy("time", "n").select("batch", "n", "added").collect()
    assert [tuple(r) for r in rows] == [("2", 2.0, None), ("2", 5.0, None), ("1", 1.0, None), ("1", 4.0, None), ("0", 0.0, None), ("0", 3.0, None), ("x/y", 0.5, "new"), ("x/y", 1.5, "new")]
    assert seen == [0, 4]


def test_bronze_batches_of_a_day_share_files(spark):
    wh = _new(spark)
    rows = lambda first: spark.range(first, first + 4).selectExpr("id", "timestamp_seconds(id) AS ingestion_timestamp")
    for batch, first in (("a", 0), ("b", 10), ("c", 20)):
        stages.land_batch(wh, rows(first).withColumn("batch_id", F.lit(batch)), batch)
    assert wh.live_files("bronze").select("partition_value").distinct().count() == 1
    assert wh.compact("bronze") == 3
    # Landed again with other rows, a batch leaves those of the others as they are.
    stages.land_batch(wh, rows(30).withColumn("batch_id", F.lit("b")), "b")
    stored = lambda: sorted((r["batch_id"], r["id"]) for r in wh.read("bronze").collect())
    assert stored() == [(b, i) for b, first in (("a", 0), ("b", 30), ("c", 20)) for i in range(first, first + 4)]
    for _ in range(2):
        wh.replace_rows("bronze", spark.createDataFrame([("a",), ("c",)], "batch_id string"))
        assert stored() == [("b", i) for i in range(30, 34)]


def test_waiting_files_are_merged_at_once(spark, monkeypatch, tmp_path):
    for i in range(3):
        spark.range(5).coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
    wh, merged = _new(spark), []
    monkeypatch.setattr(stages, "clean_stage", lambda _, rows: merged.append(rows.count()))
    for limit, expected in ((1, [5, 5, 5]), (None, [15])):
        merged.clear()
        stream = streams.read_stream(spark, str(tmp_path / "rows"), "id bigint", limit)
        streams.silver_stream(stream, wh, streams.checkpoint_dir(wh, f"s{limit}"))
        assert [n for n in merged if n] == expected


def test_merged_rows_are_computed_once(spark):
    wh, seen = _new(spark), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(4).selectExpr("id", "id AS epoch")
    for staged in (rows, rows.mapInPandas(count, "id bigint, epoch bigint")):
        stages.merge_partitions(wh, "t", staged, ["id"], "epoch")
    assert seen.value == 4 == wh.read("t").count()
