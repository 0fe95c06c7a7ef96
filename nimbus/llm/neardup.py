"""Near-duplicate documents by weighted MinHash (BagMinHash).

A document is the multiset of its five-word shingles. For every shingle a
Poisson process runs over time and weight: the weight axis is cut into blocks
(0, 1], (1, 2], (2, 4], (4, 8], ..., each with its own stream of random points,
and a document uses the points at or below its shingle's count. Each point
falls to one of ``HASHES`` signature places, and each place keeps its earliest
point. Two documents keep the same point with exactly the probability of their
weighted Jaccard similarity. Since late points can't win, a process stops at a
time by which most places are filled; documents with empty places go on longer.

Signatures are cut into bands, and documents that share a band form a bucket.
Buckets don't emit all pairs at first: one leader is compared exactly with the others
and leaves. Leaders are the documents with the fewest shingles of their own, that
is, shingles which no other candidate has, and of these the longest: an original
comes before its edited and shortened copies. Shingles of one's own also bound how similar two documents can be, and pairs
that can't reach ``SIMILAR`` are left out.

Where the members of a bucket don't all belong to one class by then, shingles that
at most ``FEW`` of the open documents hold split the rest in two. Pairs that share
such a shingle are listed from it, which makes at most ``FEW`` / 2 pairs for each
holder. All other pairs have only common shingles in common, so that whoever has many
rare ones, like an edited copy, can't be similar to anyone else. What remains goes on
with more leaders a bucket, members of small classes first. So no pair of a bucket stays untested unless both are of
one class or can't be similar.
A pair of similarity 0.8 shares a band with probability 0.99997.

Defined results for odd rows: equal texts are one class, whatever their length;
a text of one to four words is one shingle; texts without a word are similar to
equal texts only; a NULL text counts as empty; of repeated ids one row is returned,
and of their different texts only the one with the smallest digest is compared, so
that the others are never dropped; rows without an id are in no class; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import hashing
from nimbus.operators.components import connected_components
from nimbus.session import passing_tables, write_and_read
from nimbus.sources.tables import read_table

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS
FEW = 16


def shingles(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, sorted by both."""
    text_of, _, _, words = hashing.words(texts)
    text_of, found = hashing.word_windows(text_of, words, SHINGLE)
    order = np.lexsort((found, text_of))
    return text_of[order], found[order]


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(text_of: np.ndarray, found: np.ndarray, n_texts: int) -> np.ndarray:
    """Signature (texts x HASHES) of the shingles of each text; 0 where it has none."""
    first = np.flatnonzero(np.append(True, (np.diff(text_of) != 0) | (found[1:] != found[:-1]))) if len(found) else []
    counts = np.diff(np.append(first, len(found))).astype(np.int64)
    text_of, found = text_of[first], found[first]
    signature = np.zeros((n_texts, HASHES), np.uint64)
    total = np.bincount(text_of, counts, n_texts)
    horizon = (np.log(HASHES) + 4) / np.maximum(total, 1)
    todo = np.flatnonzero(total)
    while len(todo):
        chosen = np.isin(text_of, todo)
        earliest = _first_points(text_of[chosen], found[chosen], counts[chosen], horizon, signature)
        todo = todo[np.isinf(earliest[todo]).any(1)]
        horizon[todo] *= 2
    return signature


def _first_points(text_of, found, counts, horizon, signature) -> np.ndarray:
    """Run all processes up to each text's horizon; enter the earliest points."""
    earliest = np.full(signature.shape, np.inf)
    points = []
    low, width = 0, 1
    while len(text_of):
        stream = hashing.mix(found + np.uint64(low * 2 + 1))
        text, count, time = text_of, counts, np.zeros(len(text_of))
        while len(text):
            stream = hashing.mix(stream + np.uint64(hashing.BASE))
            time = time - np.log(_uniform(stream)) / (HASHES * width)
            on = time <= horizon[text]
            text, count, time, stream = text[on], count[on], time[on], stream[on]
            drawn = hashing.mix(stream ^ np.uint64(0xD1B54A32D192ED03))
            place = (drawn % np.uint64(HASHES)).astype(np.int64)
            weight = low + 1 + ((drawn >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
            used = weight <= count
            points.append((text[used] * HASHES + place[used], time[used], stream[used]))
        low, width = low + width, width if low == 0 else width * 2
        deeper = counts > low
        text_of, found, counts = text_of[deeper], found[deeper], counts[deeper]
    at, time, stream = (np.concatenate(x) for x in zip(*points))
    np.minimum.at(earliest.reshape(-1), at, time)
    won = time == earliest.reshape(-1)[at]
    signature.reshape(-1)[at[won]] = stream[won]
    return earliest


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Band hashes of every text that has a word."""
    for batch in batches:
        texts = _bytes(batch["text"])
        for part in hashing.blocks(texts):
            signed = signatures(*shingles(texts[part]), part.stop - part.start).reshape(-1, BANDS, ROWS)
            bands = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(signed), 1), np.uint64)
            for k in range(ROWS):
                bands = hashing.mix(bands ^ signed[:, :, k]) * np.uint64(hashing.BASE)
            some = (signed != 0).any((1, 2))
            yield pd.DataFrame(
                {
                    "node": batch["node"].to_numpy()[part][some],
                    "copy": batch["copy"].to_numpy()[part][some],
                    "bands": pd.Series(list(bands[some].view(np.int64)), dtype=object),
                }
            )


def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All shingle hashes of every text, sorted, as bytes."""
    for batch in batches:
        texts = _bytes(batch["text"])
        for part in hashing.blocks(texts):
            text_of, found = shingles(texts[part])
            cuts = np.searchsorted(text_of, np.arange(1, part.stop - part.start))
            yield pd.DataFrame(
                {"node": batch["node"].to_numpy()[part], "shingles": [x.tobytes() for x in np.split(found, cuts)]}
            )


def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for every different shingle of a profile, with its count."""
    for batch in batches:
        for part in hashing.blocks(batch["shingles"]):
            found = np.frombuffer(b"".join(batch["shingles"][part]), np.int64)
            text_of = np.repeat(np.arange(part.start, part.stop), batch["shingles"][part].str.len() // 8)
            first = np.flatnonzero(np.append(True, (np.diff(text_of) != 0) | (np.diff(found) != 0))[: len(found)])
            yield pd.DataFrame(
                {
                    "node": batch["node"].to_numpy()[text_of[first]],
                    "shingle": found[first],
                    "n": np.diff(np.append(first, len(found))),
                }
            )


def shingle_counts(profiles: DataFrame) -> DataFrame:
    """Per profile its ``size``, how many shingles are its ``own``, and its ``reach``.

    Shingles of one's own are those that no other profile has. Two profiles can be
    similar only if neither is larger than the other's reach: they have at most
    ``size - own`` shingles in common, which must be ``SIMILAR`` of their union.
    """
    kind = profiles.schema["node"].dataType.simpleString()
    by_shingle = profiles.mapInPandas(spread, f"node {kind}, shingle long, n long").groupBy("shingle")
    alone = by_shingle.agg(F.count("*").alias("holders"), F.min("node").alias("node"), F.sum("n").alias("n")).where("holders = 1")
    return _with_reach(profiles, alone.groupBy("node").agg(F.sum("n").alias("own")))


def _with_reach(profiles: DataFrame, own: DataFrame) -> DataFrame:
    sizes = profiles.select("node", (F.length("shingles") / 8).cast("long").alias("size"))
    sizes = sizes.join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    return sizes.withColumn("reach", (F.col("size") - F.col("own")) * (1 + SIMILAR) / SIMILAR - F.col("size") + 1e-6)


def rare_shingles(profiles: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts as in ``shingle_counts``, and the pairs that these counts leave out.

    A profile's ``own`` shingles are here those that at most ``FEW`` profiles hold.
    Pairs ``a``, ``b`` of two classes that share some are returned if they can be similar.
    """
    kind = profiles.schema["node"].dataType.simpleString()
    held = write_and_read(profiles.mapInPandas(spread, f"node {kind}, shingle long, n long"), "held")
    few = held.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= FEW)
    # Frequent shingles find no partner here; Spark splits their partitions where they are large.
    rare = write_and_read(held.join(few.select("shingle"), "shingle"), "rare")
    counts = write_and_read(_with_reach(profiles, rare.groupBy("node").agg(F.sum("n").alias("own"))), "counts")
    shared = (
        rare.select("shingle", F.col("node").alias("a"), F.col("n").alias("in_a"))
        .join(rare.select("shingle", F.col("node").alias("b"), F.col("n").alias("in_b")), "shingle")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum(F.least("in_a", "in_b")).alias("shared"))
    )
    about = counts.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    for end in ("a", "b"):
        shared = shared.join(about.select(F.col("node").alias(end), F.struct("size", "own", "component").alias(f"of_{end}")), end)
    common = F.col("shared") + F.least(F.expr("of_a.size - of_a.own"), F.expr("of_b.size - of_b.own"))
    can_be = common * (1 + SIMILAR) + 1e-6 >= SIMILAR * F.expr("of_a.size + of_b.size")
    return counts, shared.where(can_be & (F.col("of_a.component") != F.col("of_b.component"))).select("a", "b")


def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two profiles."""

    def similarity(a: bytes, b: bytes) -> float:
        (x, in_x), (y, in_y) = (np.unique(np.frombuffer(s, np.uint64), return_counts=True) for s in (a, b))
        _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        both = np.minimum(in_x[at_x], in_y[at_y]).sum()
        return both / max(1, in_x.sum() + in_y.sum() - both)

    return pd.Series([similarity(a, b) for a, b in zip(left, right)], dtype=float)


def still_open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that may hold a similar pair of two classes, with their ``component``."""
    members = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ends = F.min("component").alias("c"), F.max("component").alias("d")
    by_size = members.groupBy("bucket", "size").agg(F.max("reach").alias("reach"), *ends).groupBy("bucket")
    others = by_size.agg(F.collect_list(F.struct("size", "reach", "c", "d")).alias("others"))
    other_class = lambda x: (x["c"] != F.col("component")) | (x["d"] != F.col("component"))
    in_reach = F.exists("others", lambda x: other_class(x) & (x["size"] <= F.col("reach")) & (F.col("size") <= x["reach"]))
    return write_and_read(members.join(others, "bucket").where(in_reach).drop("others"), "open")


def _classes(docs: DataFrame, text: str, row_id: str) -> DataFrame:
    """``id``, ``copy`` (digest of the text that was compared) and ``class_id``."""
    with passing_tables():
        return write_and_read(_find_classes(docs, text, row_id), "classes", lasting=True)


def _find_classes(docs: DataFrame, text: str, row_id: str) -> DataFrame:
    docs = docs.where(F.col(row_id).isNotNull())
    whole = F.coalesce(F.col(text), F.lit(""))
    # Copies are represented by their smallest id; only that text is compared.
    copies = docs.groupBy(F.col(row_id).alias("id")).agg(F.min(F.md5(whole)).alias("copy"))
    copies = write_and_read(copies, "copies")
    nodes = copies.groupBy("copy").agg(F.min("id").alias("node"))
    members = copies.join(nodes, "copy").select("id", "copy", "node")
    texts = docs.select(F.col(row_id).alias("node"), F.md5(whole).alias("copy"), whole.alias("text"))
    kind = docs.schema[row_id].dataType.simpleString()

    signed = write_and_read(texts.mapInPandas(sign, f"node {kind}, copy string, bands array<bigint>"), "bands")
    first = signed.join(nodes, ["node", "copy"], "left_semi")
    buckets = first.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = write_and_read(buckets.join(shared, "bucket").distinct(), "buckets")
    compared = texts.join(nodes.join(buckets.select("node").distinct(), "node"), ["node", "copy"], "left_semi")
    profiles = write_and_read(compared.mapInPandas(profile, f"node {kind}, shingles binary"), "profiles")

    def similar(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(profiles.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a")
            .join(profiles.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
            .where(F.pandas_udf(overlap, "double")("in_a", "in_b") >= SIMILAR)
            .select("a", "b")
        )

    links = None
    counts = write_and_read(shingle_counts(profiles), "counts")
    classes = buckets.select("node").distinct().withColumn("component", F.col("node"))
    open_buckets = still_open(buckets.join(counts, "node"), classes)
    lots = 1
    while not open_buckets.isEmpty():
        lot = F.pmod(F.xxhash64("node"), F.lit(lots))
        if lots > 1:
            # Members of small classes lead: once all of them have, only one class is left.
            crowds = open_buckets.groupBy("component").agg(F.count("*").alias("crowd"))
            open_buckets = open_buckets.join(crowds, "component")
        else:
            open_buckets = open_buckets.withColumn("crowd", F.lit(0))
        first = F.min(F.struct("crowd", "own", (-F.col("size")).alias("shortness"), "node", "component", "size", "reach")).alias("leader")
        leaders = open_buckets.groupBy("bucket", lot.alias("lot")).agg(first)
        leaders = leaders.groupBy("bucket").agg(F.collect_list("leader").alias("leaders"))
        led = open_buckets.join(leaders, "bucket")
        matches = lambda x: (x["component"] != F.col("component")) & (x["size"] <= F.col("reach")) & (F.col("size") <= x["reach"])
        # A node meets the same leaders in many buckets: list them once.
        others = F.transform(F.filter("leaders", matches), lambda x: x["node"])
        met = led.select("node", others.alias("others")).where(F.size("others") > 0).groupBy("node")
        pairs = (
            met.agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
            .select("node", F.explode("others").alias("other"))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .distinct()
        )
        tested = write_and_read(similar(pairs), "similar")
        if links is None or not tested.isEmpty():
            links = tested if links is None else links.union(tested)
            classes = connected_components(links, "a", "b")
        followers = led.where(~F.array_contains("leaders.node", F.col("node"))).select("bucket", *counts.columns)
        open_buckets = still_open(followers, classes)
        if lots == 1 and not open_buckets.isEmpty():
            open_profiles = profiles.join(open_buckets.select("node").distinct(), "node", "left_semi")
            counts, pairs = rare_shingles(open_profiles, classes)
            links = links.union(write_and_read(similar(pairs), "similar"))
            classes = connected_components(links, "a", "b")
            open_buckets = still_open(open_buckets.select("bucket", "node").join(counts, "node"), classes)
        lots *= 32
    return members.join(classes, "node", "left").select("id", "copy", F.coalesce("component", "node").alias("class_id"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``row_id`` and ``class_id``, the smallest id of the class."""
    return _classes(docs, text, row_id).select(F.col("id").alias(row_id), "class_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of every class; rows without an id stay."""
    dropped = _classes(docs, text, row_id).where("id != class_id")
    same = (F.col(row_id) == dropped["id"]) & (F.md5(F.coalesce(F.col(text), F.lit(""))) == dropped["copy"])
    return docs.join(dropped, same, "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
