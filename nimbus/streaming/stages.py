"""Streaming stages built on ``foreachBatch``.

Bronze (or the attempt log) is read with Structured Streaming; each
micro-batch is applied with the same replay-safe merges as the batch stages,
so a micro-batch that is re-run after a failure, or any split of the input
into micro-batches, gives the same tables. Progress lives in the query's
checkpoint folder; no watermark drops late rows except in
:func:`hourly_windows`, whose purpose is a watermarked windowed aggregate.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.times import epoch_utc_date, utc_date
from nimbus.plans import silver, stages
from nimbus.session import write_and_read
from nimbus.sources import fetch
from nimbus.sources.warehouse import Warehouse


def read_stream(spark: SparkSession, path: str, schema, max_bytes_per_trigger: int | None = 128 << 20) -> DataFrame:
    """A Parquet folder, or one Parquet file, as a streaming source.

    A micro-batch takes whole files of ``max_bytes_per_trigger`` together, at
    least one, so that many small files don't make as many micro-batches. With
    None it takes all files that are waiting: right for streams that merge into
    stored days, since every micro-batch writes the days it touches anew and a
    backlog in many pieces would write the same days as many times.
    A single file is read as its folder restricted to that file name, since
    the file source watches folders.
    """
    r = spark.readStream.schema(schema)
    if max_bytes_per_trigger is not None:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    """Drain the stream with ``fn(batch_df, epoch_id)`` per micro-batch."""
    q = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def silver_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Quarantine and upsert silver for each micro-batch of bronze."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        stages.clean_stage(wh, batch)

    _run(stream, each, checkpoint)


def daily_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Keep silver, the fact and the daily rollup current per micro-batch.

    The fact is rebuilt for the days that a micro-batch touches, so a revised
    reading leaves its old daily group and joins its new one, however late it
    arrives and wherever an earlier attempt at the micro-batch stopped.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        stages.clean_stage(wh, batch)
        epoch = F.col("current.last_updated_epoch")
        stages.refresh_gold(wh, batch.where(epoch.isNotNull()).select(epoch_utc_date(epoch).alias(stages.PART)))

    _run(stream, each, checkpoint)


def quarantine_count_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Per micro-batch: rows received per batch, and rejected rows merged once."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received")).withColumn(
            "epoch", F.lit(epoch_id)
        )
        wh.replace_partitions(counts, "received", ["epoch"])
        stages.merge_quarantine(wh, silver.quarantine_rows(silver.flatten_bronze(batch)))

    _run(stream, each, checkpoint)


def quarantine_counts(wh: Warehouse) -> DataFrame:
    """Received and distinct quarantined rows per batch, from the streamed tables."""
    received = wh.read("received").groupBy("batch_id").agg(F.sum("received").cast("bigint").alias("received"))
    q = wh.read_or("quarantine", received.select("batch_id").limit(0))
    quarantined = q.groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined"))
    return received.join(quarantined, "batch_id", "left").select(
        "batch_id", "received", F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined")
    )


REQUEST_DAY = "request_day"


def attempt_stream(stream: DataFrame, requests: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Store streamed attempt rows once each and refresh touched outcomes.

    A micro-batch adds the attempts that are not stored yet as a partition of
    its own. The outcomes of the requests it touched are then recomputed from
    all of their stored attempts, so arrival order never matters. Outcomes lie
    by the day of their request: only the days that a micro-batch touches are
    rewritten, which are few where attempts arrive soon after the request.
    """
    known = fetch.distinct_requests(requests).withColumn(REQUEST_DAY, utc_date("requested_at"))

    def each(batch: DataFrame, epoch_id: int) -> None:
        keys = ["request_id", "attempt"]
        new = batch.dropDuplicates(keys)
        if wh.exists("attempts"):
            # A micro-batch that runs again replaces what it had stored.
            earlier = wh.read("attempts").where(F.col("epoch") != epoch_id)
            new = new.join(earlier.select(*keys), keys, "left_anti")
        wh.replace_partitions(new.withColumn("epoch", F.lit(epoch_id)), "attempts", ["epoch"])

        touched = write_and_read(batch.select("request_id").distinct(), "touched")
        of_touched = lambda rows: rows.join(touched, "request_id", "left_semi")
        req = of_touched(known)
        outcomes = fetch.request_outcomes(req, of_touched(wh.read("attempts")))
        outcomes = outcomes.join(req.select("request_id", REQUEST_DAY), "request_id")
        if wh.exists("outcomes"):
            stored = wh.read("outcomes").join(req.select(REQUEST_DAY).distinct(), REQUEST_DAY, "left_semi")
            outcomes = stored.join(touched, "request_id", "left_anti").unionByName(outcomes)
        wh.replace_partitions(outcomes, "outcomes", [REQUEST_DAY])

    _run(stream, each, checkpoint)


def hourly_windows(stream: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Hourly event-time windows of temperature per place, with a watermark.

    Readings older than the watermark when they arrive are dropped by design.
    """
    ev = stream.filter(F.col("current.last_updated_epoch").isNotNull()).select(
        F.timestamp_seconds(F.col("current.last_updated_epoch")).alias("event_time"),
        F.col("location.name").alias("name"),
        F.col("location.region").alias("region"),
        F.col("location.country").alias("country"),
        F.col("current.temp_c").alias("temp_c"),
    )
    return ev.withWatermark("event_time", watermark).groupBy(
        F.window("event_time", "1 hour"), "name", "region", "country"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "name", "region", "country", "readings", "avg_temp_c", "min_temp_c", "max_temp_c",
    )


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's own settings return afterwards."""
    earlier = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_append(df: DataFrame, path: str, checkpoint: str) -> None:
    """Drain a streaming aggregate into Parquet in append mode.

    Groups stay open until the watermark has passed them, so a large backlog
    opens about as many as it has rows. They are kept on the executors' disks,
    since their heap would limit how much one micro-batch can take.
    """
    with _state_on_disk(df.sparkSession):
        q = (
            df.writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    q.awaitTermination()


def checkpoint_dir(wh: Warehouse, name: str) -> str:
    return os.path.join(wh.root, "_checkpoints", name)
