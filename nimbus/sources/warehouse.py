"""A warehouse of Parquet tables under one root folder.

Files are never changed. Every write adds a folder ``write=<id>`` to its table
and then publishes a new list of the table's files: one row a file, with the
times at which it was added and, once other files have replaced it, retired.
Readers open what the newest complete list calls live, so they see a table
before or after a write, never in between, and a failed write changes nothing.
A job may therefore read the table that it replaces.

A table has one writer at a time; of two lists published at once one fails.
Writes may differ in their schemas: fields that a file lacks read as NULL, and
numbers that are integral in one file and fractional in another as double. The
list also keeps the schema of a table that holds no rows.

Retired files stay on disk until :meth:`Warehouse.delete_expired` removes them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nimbus.plans.weather import RETENTION_HOURS, SMALL_FILE_BYTES
from nimbus.sources.json_schema import conform, widen

LIST = "_files"
# ``path`` is relative to the table and NULL in a row that only declares a schema.
FILES = (
    "path string, partition_value string, size_bytes bigint, row_count bigint, schema string, "
    "added_at timestamp, retired_at timestamp"
)
_LISTED = {"bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}


class Warehouse:
    """Named Parquet tables under ``root`` (a local or shared file system path).

    ``now`` is the time that writes record; by default the clock's.
    """

    def __init__(self, spark: SparkSession, root: str, now: Column | None = None):
        self.spark = spark
        self.root = root
        self.now = now
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # -- the list of files ------------------------------------------------

    def _newest(self, name: str, pattern: str) -> int | None:
        """Number of the newest list that matches ``pattern``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{LIST}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        if not found:
            return None
        return int(str(found[len(found) - 1].getPath()).split(f"/{LIST}/")[-1].split("/")[0])

    def exists(self, name: str) -> bool:
        """True when the table has been written at least once (even empty)."""
        return self._newest(name, "*/_SUCCESS") is not None

    def files(self, name: str) -> DataFrame:
        """One row per live or retired file of a table."""
        newest = self._newest(name, "*/_SUCCESS")
        if newest is None:
            return self.spark.createDataFrame([], FILES)
        # One task: the list is small beside its table, and shuffling it would take longer.
        return self.spark.read.schema(FILES).parquet(f"{self.path(name)}/{LIST}/{newest:09d}").coalesce(1)

    def live_files(self, name: str) -> DataFrame:
        return self.files(name).where("retired_at IS NULL AND path IS NOT NULL")

    def _publish(self, name: str, files: DataFrame) -> None:
        number = (self._newest(name, "*") or 0) + 1
        files.select(*[c.split()[0] for c in FILES.split(", ")]).coalesce(1).write.parquet(
            f"{self.path(name)}/{LIST}/{number:09d}"
        )

    # -- reading ----------------------------------------------------------

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Scan a table; partition columns come back as ordinary columns.

        With ``schema`` a table that was never written reads as an empty one.
        """
        groups = self._groups(self.files(name).where("retired_at IS NULL"))
        if not groups:
            if schema is None:
                raise FileNotFoundError(f"no table {name} in {self.root}")
            return self.spark.createDataFrame([], schema)
        return self._scan(name, groups)

    def _groups(self, files: DataFrame) -> list[tuple[StructType, list[str]]]:
        """Files by schema, oldest schema first."""
        rows = files.groupBy("schema").agg(F.min("added_at").alias("since"), F.collect_list("path").alias("paths"))
        ordered = sorted(rows.collect(), key=lambda r: (r["since"], r["schema"]))
        return [(StructType.fromJson(json.loads(r["schema"])), r["paths"]) for r in ordered]

    def _scan(self, name: str, groups: list[tuple[StructType, list[str]]], *more: Column) -> DataFrame:
        table = self.path(name)
        whole = reduce(widen, (schema for schema, _ in groups))
        parts = []
        for schema, paths in [g for g in groups if g[1]]:
            reader = self.spark.read.schema(schema).option("basePath", table)
            part = reader.parquet(*(f"{table}/write={unquote(p)}" for p in paths))
            types = {f.name: f.dataType for f in schema.fields}
            columns = [conform(F.col(f"`{f.name}`"), types.get(f.name), f.dataType).alias(f.name) for f in whole.fields]
            parts.append(part.select(*columns, *more))
        if not parts:
            return self.spark.createDataFrame([], whole)
        return reduce(DataFrame.union, parts)

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        """The table, or ``empty`` (a DataFrame of the right shape) when absent."""
        return self.read(name) if self.exists(name) else empty

    # -- writing ----------------------------------------------------------

    def _store(self, df: DataFrame, name: str, partition_by: Sequence[str], *more: Column) -> DataFrame:
        """Write ``df`` as files that no list names yet; their rows for the list, with the aggregates ``more``."""
        write = uuid.uuid4().hex
        self._made.add(write)
        folder = f"{self.path(name)}/write={write}"
        df.write.partitionBy(*partition_by).parquet(folder)
        now = F.current_timestamp() if self.now is None else self.now
        return (
            self.spark.read.schema(df.schema).parquet(folder)
            .groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes"))
            .agg(F.count("*").alias("row_count"), *more)
            .withColumn("path", _stored_path("path"))  # once a file, not once a row
            .withColumn("partition_value", _partition("path"))
            .withColumns({"schema": _schema_text(df), "added_at": now, "retired_at": F.lit(None).cast("timestamp")})
        )

    def _write(self, df: DataFrame, name: str, partition_by: Sequence[str], retire, kept: DataFrame | None = None) -> None:
        """Add ``df`` as new files; ``retire(old, new)`` gives the rows of ``old`` that they replace.

        ``kept`` lists further files that :meth:`_store` has written, to be added with them.
        """
        now = F.current_timestamp() if self.now is None else self.now
        schema = _schema_text(df)
        new = self._store(df, name, partition_by)
        new = new if kept is None else new.unionByName(kept)
        old = self.files(name)
        kept = _retired(old, retire(old.where("retired_at IS NULL"), new), now).where("path IS NOT NULL OR retired_at IS NULL")
        declared = self.spark.range(1).select(
            *(F.lit(None).cast(t).alias(c) for c, t in (f.split() for f in FILES.split(", ")) if c not in ("schema", "added_at")),
            schema.alias("schema"), now.alias("added_at"),
        )
        if retire is _all or not self.exists(name):
            kept = kept.where("path IS NOT NULL").unionByName(declared)
        self._publish(name, kept.unionByName(new))

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's data and schema."""
        self._write(df, name, partition_by, _all)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Add rows; earlier files are untouched."""
        self._write(df, name, partition_by, lambda old, new: old.limit(0))

    def append_each(self, parts: Sequence[DataFrame], name: str, column: str, order_by: str) -> None:
        """Append the rows of each value of ``column`` by themselves, the smallest ``order_by`` first.

        ``parts`` may differ in their schemas; a value's rows are all in one of
        them. The files of a part are written together, then each value's files
        join the table in an append of their own: one more file in the newest
        list, which costs milliseconds however many there are.
        """
        self.create_if_absent(parts[0], name, [column])
        first = F.min(order_by).alias("_first")
        stored = [self._store(part.repartition(column), name, [column], first) for part in parts]
        files = reduce(DataFrame.union, stored).toPandas()
        files["_first"] = files.groupby("partition_value")["_first"].transform("min")
        system, folder = fs.FileSystem.from_uri(f"{self.path(name)}/{LIST}/{self._newest(name, '*/_SUCCESS'):09d}")
        names = [c.split()[0] for c in FILES.split(", ")]
        types = pa.schema([(c, _LISTED.get(t, pa.string())) for c, t in (f.split() for f in FILES.split(", "))])
        for _, value in files.groupby(["_first", "partition_value"]):
            listed = pa.Table.from_pandas(value[names], types, preserve_index=False)
            file = uuid.uuid4().hex
            # Readers skip names with a leading underscore, so they never see half a file.
            pq.write_table(listed, f"{folder}/_{file}", filesystem=system)
            system.move(f"{folder}/_{file}", f"{folder}/part-{file}.parquet")
        self._publish(name, self.files(name))  # in one file again

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str], emptied: DataFrame | None = None, arranged: bool = False
    ) -> None:
        """Rewrite only the partitions that ``df`` has rows for, and those of ``emptied``.

        ``emptied`` has a column ``partition_value``, such as ``obs_day=2025-03-01``.
        Rows are rebalanced by the partition columns first (Spark's REBALANCE
        hint): adaptive execution coalesces small shuffle partitions and splits
        a skewed one, so each table partition gets few, reasonably sized files
        even when one partition holds a large share of the rows. Rows that are
        ``arranged`` come straight from a table with the same partitions and are
        written as they lie there, without a shuffle.
        """

        def touched(old: DataFrame, new: DataFrame) -> DataFrame:
            partitions = new.select("partition_value")
            partitions = partitions if emptied is None else partitions.union(emptied.select("partition_value"))
            return old.join(partitions.distinct(), "partition_value", "left_semi")

        self._write(df if arranged else df.hint("rebalance", *partition_by), name, partition_by, touched)

    def replace_rows(self, name: str, keys: DataFrame, df: DataFrame | None = None, partition_by: Sequence[str] = ()) -> None:
        """Remove the rows whose values are in ``keys``, which has some of the table's columns, and add ``df``.

        Of the stored files only those that hold such rows are written anew.
        """
        live = self.live_files(name)
        old, rest, layout = live.limit(0), None, []
        if groups := self._groups(live):
            held = self._scan(name, groups, _stored_path().alias("path")).join(keys, keys.columns, "left_semi")
            old = live.join(held.select("path").distinct(), "path", "left_semi").cache()
        try:
            if (first := old.select("partition_value").first()) is not None:
                layout = _partition_columns(first[0])
                rest = self._scan(name, self._groups(old)).join(keys, keys.columns, "left_anti").hint("rebalance", *layout)
            if df is not None:
                kept = None if rest is None else self._store(rest, name, layout)
                self._write(df.hint("rebalance", *partition_by), name, partition_by, lambda *_: old, kept)
            elif rest is not None:
                self._write(rest, name, layout, lambda *_: old)
        finally:
            old.unpersist()

    def partitions(self, name: str, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``partition_value`` of the partitions whose rows ``select`` keeps."""
        rows = self._scan(name, self._groups(self.files(name).where("retired_at IS NULL")), _stored_path().alias("_path"))
        return select(rows).select(_partition("_path").alias("partition_value")).distinct()

    def create_if_absent(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table shaped like ``df`` when none exists."""
        if not self.exists(name):
            self.overwrite(df.limit(0), name, partition_by)

    # -- maintenance ------------------------------------------------------

    def small_files(self, name: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
        """Live files under ``small_bytes`` that share a partition with another one.

        ``bin`` numbers the files to be written in their place, each of at
        least ``small_bytes`` where the partition has as much.
        """
        rows = self.live_files(name).where(F.col("size_bytes") < small_bytes).selectExpr(
            "*",
            "count(*) OVER (PARTITION BY partition_value) AS together",
            "sum(size_bytes) OVER (PARTITION BY partition_value ORDER BY path) - size_bytes AS before",
        )
        packed = rows.where("together > 1").withColumn("bin", F.floor(F.col("before") / small_bytes))
        return packed.withColumn("bin", F.dense_rank().over(Window.orderBy("partition_value", "bin")) - 1).drop("together", "before")

    def compact(self, name: str, small_bytes: int = SMALL_FILE_BYTES) -> int:
        """Merge small files that share a partition; returns how many were merged.

        Other files stay as they are. Rows of one new file meet in one task, so
        a task holds some ``small_bytes`` to twice as much.
        """
        plan = self.small_files(name, small_bytes).cache()
        try:
            merged, bins = plan.agg(F.count("*"), F.coalesce(F.max("bin") + 1, F.lit(0))).first()
            if merged:
                rows = self._scan(name, self._groups(plan), _stored_path().alias("_path"))
                rows = rows.join(plan.select(F.col("path").alias("_path"), "bin"), "_path")
                keys = _partition_columns(plan.select("partition_value").first()[0])
                packed = rows.repartitionById(bins, F.col("bin").cast("int")).drop("_path", "bin")
                self._write(packed, name, keys, lambda old, new: plan)
            return merged
        finally:
            plan.unpersist()

    def expired_files(self, name: str, as_of: Column, hours: int = RETENTION_HOURS) -> DataFrame:
        """Files retired more than ``hours`` before ``as_of``."""
        return self.files(name).where(F.col("retired_at") < F.timestamp_add("HOUR", F.lit(-hours), as_of))

    def delete_expired(
        self, name: str, as_of: Column, hours: int = RETENTION_HOURS, dry_run: bool = True
    ) -> DataFrame:
        """Delete expired files and return them; a dry run only returns what it would delete.

        Only files that this object has written are deleted, inside the table's
        own folder. :meth:`expired_files` lists the others for the storage's own
        tools.
        """
        own = F.substring_index("path", "/", 1).isin(list(self._made))
        expired = self.expired_files(name, as_of, hours).where(own)
        if not dry_run and not expired.isEmpty():
            self._visit(name, expired, delete=True).where("found").count()
            self._publish(name, self.files(name).join(expired.select("path"), "path", "left_anti"))
        return expired

    def on_disk(self, name: str, files: DataFrame) -> DataFrame:
        """``files`` with ``found``: whether each is still there."""
        return self._visit(name, files, delete=False)

    def _visit(self, name: str, files: DataFrame, delete: bool) -> DataFrame:
        root = self.path(name)

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            system, table = fs.FileSystem.from_uri(root)
            for batch in batches:
                found = []
                for path in batch["path"]:
                    file = f"{table}/write={unquote(path)}"
                    found.append(system.get_file_info(file).type == fs.FileType.File)
                    if delete and found[-1]:
                        system.delete_file(file)
                yield pd.DataFrame({"path": batch["path"], "found": found})

        return files.select("path").repartition("path").mapInPandas(visit, "path string, found boolean")

    def register_views(self, names: Sequence[str], prefix: str = "") -> list[str]:
        """Expose existing tables as temporary views for ``spark.sql`` over the layers."""
        done = []
        for n in names:
            if self.exists(n):
                view = prefix + n.replace("/", "_")
                self.read(n).createOrReplaceTempView(view)
                done.append(view)
        return done


def _all(old: DataFrame, new: DataFrame) -> DataFrame:
    return old


def _schema_text(df: DataFrame) -> Column:
    return F.lit(re.sub('("nullable"|"containsNull"|"valueContainsNull"):false', r"\1:true", df.schema.json()))


def _stored_path(path: str = "_metadata.file_path") -> Column:
    """Where a row's file lies within its table, after ``write=``."""
    return F.substring_index(path, "/write=", -1)


def _partition(path: str) -> Column:
    return F.regexp_extract(path, "^[^/]*/(.*)/[^/]*$", 1)


def _partition_columns(value: str) -> list[str]:
    return [unquote(part.split("=")[0]) for part in value.split("/") if part]


def _retired(files: DataFrame, gone: DataFrame, now: Column) -> DataFrame:
    """``files``, with those that are also in ``gone`` retired."""
    gone = gone.select(F.col("path").alias("_gone"), F.lit(True).alias("_leaves")).distinct()
    marked = files.join(gone, F.col("path").eqNullSafe(F.col("_gone")), "left")
    return marked.withColumn("retired_at", F.coalesce("retired_at", F.when(F.col("_leaves"), now))).drop("_gone", "_leaves")
