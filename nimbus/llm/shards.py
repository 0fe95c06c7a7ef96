"""Training shards of near-equal bytes by histogram sort.

Every document gets a 63-bit sort key: its high part is a hash of the text, so
equal texts lie side by side, and its low part a hash of the document's id, so
that a very large group of copies can still be cut. The cuts between shards are
found without sorting: exact byte sums below candidate keys are counted over
all partitions, and only the intervals in which a cut must fall are probed
again, ``STEP`` bits finer each time, until every cut is within tolerance or
the key is used up. Then all rows are exchanged once, straight to their place.

Defined results for odd rows: a NULL text has no bytes (size 1 for its record
end); NULL ids and repeated rows are placed like others; an empty table gives
an empty result. Input columns named like output columns are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.session import new_folder, write_and_read
from nimbus.sources.tables import read_table

KEY_BITS, ID_BITS, STEP = 60, 24, 12


@dataclass(frozen=True)
class Cuts:
    """Ascending keys; a row belongs after as many cuts as are at or below its key."""

    keys: tuple[int, ...]

    def place(self, key: Column) -> Column:
        """Number of cuts at or below ``key``."""
        at = F.lit(0)
        for cut in self.keys:
            at = at + F.when(key >= cut, 1).otherwise(0)
        return at


def sort_key(text: Column, row_id: Column) -> Column:
    """Equal texts share all but the low ``ID_BITS`` bits."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - ID_BITS))
    return F.shiftleft(high, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS))


def find_cuts(sizes: DataFrame, parts: int, tolerance: float) -> Cuts:
    """Cut ``sizes`` (columns ``key``, ``size``) into ``parts`` of near-equal bytes.

    A cut is final once it misses its target by at most ``tolerance`` of a part.
    Each round brings at most ``parts * 2 ** STEP`` sums to the driver.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    if not total:
        return Cuts((0,) * (parts - 1))
    goals = [total * k / parts for k in range(1, parts)]
    # Of every cut: where its interval starts, and the exact bytes before that.
    start, before = [0] * len(goals), [0] * len(goals)
    cuts = [0] * len(goals)
    open_cuts, shift = set(range(len(goals))), KEY_BITS
    while open_cuts and shift > 0:
        shift -= STEP
        intervals = sorted({start[k] >> (shift + STEP) for k in open_cuts})
        probed = sizes if shift + STEP == KEY_BITS else sizes.where(
            F.shiftright("key", shift + STEP).isin(intervals)
        )
        sums: dict[int, list[tuple[int, int]]] = {}
        for bucket, size in probed.groupBy(F.shiftright("key", shift).alias("b")).agg(F.sum("size")).collect():
            sums.setdefault(bucket >> STEP, []).append((bucket, size))
        for k in sorted(open_cuts):
            below = before[k]
            for bucket, size in sorted(sums[start[k] >> (shift + STEP)]):
                if below + size >= goals[k]:
                    break
                below += size
            start[k], before[k] = bucket << shift, below
            under, over = goals[k] - below, below + size - goals[k]
            cuts[k] = (bucket if under <= over else bucket + 1) << shift
            if min(under, over) <= tolerance * total / parts:
                open_cuts.discard(k)
    return Cuts(tuple(sorted(cuts)))


def shard_by_bytes(
    docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id", tolerance: float = 0.001, pieces: int = 4
) -> DataFrame:
    """Exchange ``docs`` into ``shards`` of near-equal bytes and number their rows.

    Adds ``size``, ``shard`` and ``slot`` (gapless from 0 within the shard). The
    result is a stored table; every shard consists of ``pieces`` files or more.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")
    keyed = docs.withColumns({"size": size, "_key": sort_key(F.col(text), F.col(row_id))})
    sizes = write_and_read(keyed.select(F.col("_key").alias("key"), "size"), "shard-sizes")
    cuts = find_cuts(sizes, shards * pieces, tolerance)

    placed = (
        keyed.withColumn("_piece", cuts.place(F.col("_key")))
        .repartitionById(shards * pieces, F.col("_piece"))
        .sortWithinPartitions("_key")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    path = new_folder(spark, "shards")
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)

    shard = F.floor(F.col("_piece") / pieces).cast("int")
    # One row per piece: where its numbering starts within the shard.
    firsts = stored.groupBy("_piece").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("_piece", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        stored.join(F.broadcast(firsts), "_piece")
        .withColumns({"shard": shard, "slot": F.col("_row") - F.col("_first") + F.col("_offset")})
        .drop("_piece", "_first", "_offset", "_row", "_key")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document among 16 shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents")
    return shard_by_bytes(docs, 16).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
