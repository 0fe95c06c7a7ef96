"""Where jobs keep the tables they write.

Jobs that store tables or cut lineage put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Where that is unset they use the
session's warehouse folder, which Spark's driver and executors share as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered from the warehouse if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the scratch root and read it back.

    Cuts lineage like a reliable checkpoint, but keeps none of the source
    plan's metadata, so later plans over the result stay small. Within
    ``passing_tables`` the table is deleted at the end, unless it is ``lasting``.
    """
    path = new_folder(df.sparkSession, label)
    passing = _passing.get()
    if passing is not None and not lasting:
        passing.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that ``write_and_read`` writes within this block when it ends.

    What the block returns must not read them any more: store it as ``lasting``.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(token)
        for spark, folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
