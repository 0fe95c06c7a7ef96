"""Retention and compaction planning from a file inventory."""

import tempfile
from datetime import datetime

from nimbus.plans import maintenance
from nimbus.sources.warehouse import Warehouse

SCHEMA = (
    "file_id bigint, table_name string, partition_value string, path string, size_bytes bigint, "
    "row_count bigint, added_at timestamp, retired_at timestamp"
)


def test_retention_window_boundaries(spark):
    t0 = datetime(2025, 3, 1)
    rows = [
        (1, "fact_weather", "", "warehouse/fact_weather/a.parquet", 10, 1, t0, datetime(2025, 3, 25, 1)),  # 167 h
        (2, "fact_weather", "", "warehouse/fact_weather/b.parquet", 10, 1, t0, datetime(2025, 3, 24, 23)),  # 169 h
        (3, "fact_weather", "", "warehouse/fact_weather/c.parquet", 10, 1, t0, None),  # live
        (4, "fact_weather", "", "warehouse/fact_weather/d.parquet", 10, 1, t0, datetime(2025, 3, 25)),  # exactly 168 h
        (5, "other_table", "", "warehouse/other_table/e.parquet", 10, 1, t0, datetime(2025, 1, 1)),
        (6, "fact_weather", "", "elsewhere/f.parquet", 10, 1, t0, datetime(2025, 1, 1)),
        (2, "fact_weather", "", "warehouse/fact_weather/b.parquet", 10, 1, t0, datetime(2025, 3, 24, 23)),
    ]
    files = spark.createDataFrame(rows, SCHEMA)
    got = [r["file_id"] for r in maintenance.retention_candidates(files, "2025-04-01 00:00:00").collect()]
    assert got == [2]


def test_compaction_plan_and_rewrite(spark):
    t0 = datetime(2025, 3, 1)
    rows = [(i, "silver_weather", "obs_day=2025-01-01", f"p{i}", 1000, 5, t0, None) for i in range(3)]
    rows += [(9, "silver_weather", "obs_day=2025-01-02", "p9", 1000, 5, t0, None)]
    plan = maintenance.compaction_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["partition_value"], r["small_files"], r["target_files"]) for r in plan] == [("obs_day=2025-01-01", 3, 1)]
    path = tempfile.mkdtemp(prefix="nimbus-test-compact-") + "/t"
    spark.range(1000).repartition(20).write.parquet(path)
    retired = maintenance.compact_table(spark, path)
    assert spark.read.parquet(path).count() == 1000
    assert len(spark.read.parquet(path).inputFiles()) == 1
    assert spark.read.parquet(retired).count() == 1000


def test_deletion_plan_stays_inside_table():
    inside, outside = "/w/t/x.parquet", "/w/other/y.parquet"
    assert maintenance.deletion_plan("/w/t", [inside, outside, "/w/t/../other/z.parquet"]) == [inside]


def test_inventory_of_a_written_table(spark):
    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="nimbus-test-inv-") + "/silver"
    spark.range(100).withColumn("obs_day", F.lit("2025-01-01")).repartition(4).write.partitionBy("obs_day").parquet(path)
    inv_df = maintenance.file_inventory(spark, path, "silver_weather")
    inv = inv_df.collect()
    assert sum(r["row_count"] for r in inv) == 100
    assert {r["partition_value"] for r in inv} == {"obs_day=2025-01-01"}
    plan = maintenance.compaction_plan(inv_df)
    assert plan.first()["small_files"] == len(inv)


def test_maintenance_stage_compacts_small_files(spark):
    from pyspark.sql import functions as F

    from nimbus.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    wh.overwrite(spark.range(500).withColumn("v", F.col("id") * 2).repartition(10), "silver")
    plan = maintenance.maintenance_stage(wh, tables=("silver",))
    assert plan is not None and plan.first()["small_files"] == 10
    assert wh.read("silver").count() == 500
    assert len(wh.read("silver").inputFiles()) == 1
    assert maintenance.maintenance_stage(wh, tables=("silver",)) is None


def test_compaction_keeps_partition_layout(spark):
    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="nimbus-test-compact-") + "/fact"
    df = spark.range(300).withColumn("obs_day", F.expr("date_add(DATE'2025-01-01', CAST(id % 3 AS INT))"))
    df.repartition(6).write.partitionBy("obs_day").parquet(path)
    maintenance.compact_table(spark, path, ("obs_day",))
    back = spark.read.parquet(path)
    assert back.count() == 300 and "obs_day" in back.columns
    assert len(back.inputFiles()) == 3
    assert back.filter("obs_day = DATE'2025-01-02'").count() == 100


def test_paths_are_cut_once_a_file(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))
    stored = wh._store(spark.range(6).selectExpr("id", "'a b' AS day"), "t", ["day"])
    _, per_row = stored._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")
    assert "substring_index" not in per_row.split("\n", 1)[1]
    assert stored.agg({"row_count": "sum"}).first()[0] == 6
    assert all("/day=a" in r["path"] and "write=" not in r["path"] for r in stored.collect())
