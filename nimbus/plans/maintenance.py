"""Table maintenance from a file inventory: compaction plans and retention.

The inventory has one row per data file (table, partition, path, size,
rows, added and retired times). Planning is a grouped aggregate over it;
the rewrite and delete steps act on tables this library writes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.times import utc_date, utc_instant
from nimbus.plans.weather import MAINTAINED_TABLES, RETENTION_HOURS, SMALL_FILE_BYTES
from nimbus.sources.warehouse import Warehouse


def _inventory(files: DataFrame, tables=MAINTAINED_TABLES) -> DataFrame:
    return files.distinct().filter(F.col("table_name").isin(list(tables)))


def _cutoff(as_of: str, hours: int):
    return F.timestamp_add("HOUR", F.lit(-hours), utc_instant(as_of))


def retention_candidates(files: DataFrame, as_of: str, hours: int = RETENTION_HOURS, root: str = "warehouse/") -> DataFrame:
    """Retired files of maintained tables older than the retention window.

    A file qualifies when retired strictly before ``as_of - hours`` and its
    path lies inside its own table's directory; live files never qualify.
    """
    inv = _inventory(files)
    inside = F.col("path").startswith(F.concat(F.lit(root), F.col("table_name"), F.lit("/")))
    return inv.filter(
        F.col("retired_at").isNotNull() & (F.col("retired_at") < _cutoff(as_of, hours)) & inside
    ).select("file_id", "table_name", "path", "size_bytes", "retired_at").dropDuplicates(["file_id"])


def compaction_plan(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Partitions of maintained tables holding two or more small live files."""
    small = _inventory(files).filter(F.col("retired_at").isNull() & (F.col("size_bytes") < small_bytes))
    return small.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("small_files"),
        F.sum("size_bytes").alias("small_bytes"),
    ).filter(F.col("small_files") >= 2).withColumn(
        "target_files", F.greatest(F.lit(1), F.ceil(F.col("small_bytes") / F.lit(small_bytes))).cast("bigint")
    )


def maintenance_summary(files: DataFrame, as_of: str, hours: int = RETENTION_HOURS, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per maintained table: live files and bytes, compactable files, stale files and bytes."""
    inv = _inventory(files)
    live = F.col("retired_at").isNull()
    small_live = live & (F.col("size_bytes") < small_bytes)
    part_small = inv.filter(small_live).groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") >= 2).groupBy("table_name").agg(F.sum("n").alias("small_live_files"))
    stale = F.col("retired_at").isNotNull() & (F.col("retired_at") < _cutoff(as_of, hours))
    per = inv.groupBy("table_name").agg(
        F.count_if(live).alias("live_files"),
        F.sum(F.when(live, F.col("size_bytes")).otherwise(0)).cast("bigint").alias("live_bytes"),
        F.count_if(stale).alias("stale_files"),
        F.sum(F.when(stale, F.col("size_bytes")).otherwise(0)).cast("bigint").alias("stale_bytes"),
    )
    return per.join(part_small, "table_name", "left").select(
        "table_name", "live_files", "live_bytes",
        F.coalesce(F.col("small_live_files"), F.lit(0)).cast("bigint").alias("small_live_files"),
        "stale_files", "stale_bytes",
    )


def table_growth_by_day(files: DataFrame) -> DataFrame:
    """Files, bytes and rows added per table and UTC day."""
    return files.distinct().groupBy("table_name", utc_date("added_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files_added"),
        F.sum("size_bytes").alias("bytes_added"),
        F.sum("row_count").alias("rows_added"),
    )


# -- acting on tables this library writes ----------------------------------

def compact_table(
    spark, path: str, partition_by=(), target_files: int | None = None, target_bytes: int = SMALL_FILE_BYTES
) -> str:
    """Rewrite a Parquet table into fewer files; every row and partition is kept.

    An unpartitioned table gets one file per ``target_bytes`` of data (or
    ``target_files``). A table partitioned by ``partition_by`` keeps its
    layout; rows are rebalanced by the partition columns, so small partitions
    collapse to one file while adaptive execution splits a large one. The
    compacted copy is written beside the table and swapped in by renames; the
    old files are kept in a retired folder, whose path is returned, for the
    retention step to list.
    """
    df = spark.read.parquet(path)
    partition_by = [c for c in partition_by if c in df.columns]
    out = path.rstrip("/") + ".compacted"
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).mode("errorifexists").parquet(out)
    else:
        if target_files is None:
            files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
            size = files.agg(F.sum("file_size")).first()[0] or 0
            target_files = max(1, -(-int(size) // target_bytes))
        df.repartition(target_files).write.mode("errorifexists").parquet(out)
    jvm = spark._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    retired = path.rstrip("/") + ".retired"
    if not fs.rename(fs_path, jvm.org.apache.hadoop.fs.Path(retired)):
        raise OSError(f"{path} could not be moved to {retired}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(out), fs_path):
        fs.rename(jvm.org.apache.hadoop.fs.Path(retired), fs_path)
        raise OSError(f"{out} could not be moved to {path}; the table is as before")
    return retired


def deletion_plan(table_dir: str, paths: list[str]) -> list[str]:
    """The listed files that lie inside ``table_dir``: what retention may delete.

    A dry run only: files outside the table's own directory are never listed,
    and the deletion itself is left to the operator's storage tooling.
    """
    base = os.path.abspath(table_dir) + os.sep
    return [p for p in paths if os.path.abspath(p).startswith(base)]


def file_inventory(spark, path: str, table_name: str) -> DataFrame:
    """Inventory rows of a Parquet table's live data files, from file metadata.

    One grouped aggregate over the hidden ``_metadata`` columns gives each
    file's size, row count and modification time; the partition value is the
    file's folder below the table root (empty when unpartitioned).
    """
    df = spark.read.parquet(path)
    root = path.rstrip("/")
    files = df.select(
        F.col("_metadata.file_path").alias("fp"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("added_at"),
    ).groupBy("fp", "size_bytes", "added_at").agg(F.count(F.lit(1)).alias("row_count"))
    rel = F.regexp_replace(F.col("fp"), r"^.*?" + _regex_escape(os.path.basename(root)) + "/", "")
    part = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    return files.select(
        F.xxhash64("fp").alias("file_id"),
        F.lit(table_name).alias("table_name"),
        part.alias("partition_value"),
        F.col("fp").alias("path"),
        "size_bytes",
        "row_count",
        "added_at",
        F.lit(None).cast("timestamp").alias("retired_at"),
    )


def _regex_escape(s: str) -> str:
    import re

    return re.escape(s)


# Warehouse tables that the maintenance stage looks after.
WAREHOUSE_TABLES = ("bronze", "silver", "fact", "daily_metrics", "quarantine")


def maintenance_stage(wh: Warehouse, tables=WAREHOUSE_TABLES, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame | None:
    """Compact maintained warehouse tables whose partitions hold several small files.

    Returns the compaction plan that was acted on, or None if there was nothing
    to do. Partitions outside the plan keep their files.
    """
    done = []
    for name in tables:
        if wh.exists(name):
            # The plan reads the list of files as it was before compaction.
            plan = wh.small_files(name, small_bytes).groupBy(F.lit(name).alias("table_name"), "partition_value").agg(
                F.count("*").alias("small_files"), F.sum("size_bytes").alias("small_bytes")
            )
            if wh.compact(name, small_bytes):
                done.append(plan)
    return reduce(DataFrame.union, done) if done else None
