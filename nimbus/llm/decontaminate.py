"""Find documents that contain benchmark items, reworded ones included.

1. Word statistics: in how many documents each word occurs, over all documents.
2. Benchmark items are cut into passages of ``PASSAGE`` words, weighted by
   TF-IDF, and factorised by randomised SVD. Tasks get about ``GROUP`` items each
   and make a latent space of every ``RANK`` passages. A space has as many
   dimensions as passages, so it keeps each of them whole.
3. Documents are read in overlapping windows of the same length and projected
   into the latent space; items at a cosine of ``CLOSE`` or more are candidates.
   A window that outweighs a passage counts as long as the passage, so the words
   around an item can't hide it: of two neighbouring windows that hold a passage
   together, one always reaches 0.5. Windows that can't reach ``CLOSE`` by the
   weights of their words are not projected.
4. A candidate counts if the longest common subsequence of words covers
   ``COVERED`` of the item near that window, and half of the item's last
   ``ANSWER`` words, where the answer is, lie in it in order too.

Case and ASCII punctuation are ignored. The latent spaces are stored as a table.
Each pass over the documents searches a block of ``SEARCHED`` spaces and stores
its hits before the next one starts, so what the driver and the executors hold
doesn't grow with the benchmark.

Defined results for odd rows: NULL and empty texts contain nothing, items
without a word or an id are never found, repeated rows and items give equal
results, empty tables give no hits. An input column named like an output column
is replaced.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import hashing
from nimbus.session import new_folder, write_and_read
from nimbus.sources.tables import read_table

PASSAGE, STEP = 32, 16  # a window is two steps long
GROUP, SEARCHED, RANK = 250, 20, 256
CLOSE, COVERED, ANSWER = 0.25, 0.65, 8
BUCKETS = 1 << 20
HIT = "_copy string, item_id long, cosine double, coverage double"
_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain(texts: pd.Series) -> list[bytes]:
    """Lower-case UTF-8 without ASCII punctuation."""
    return [(t or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN) for t in texts]


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(BUCKETS - 1)).astype(np.int64)


def inverse_frequency(docs: DataFrame, text: str) -> np.ndarray:
    """Squared weight of every word bucket, counted over all of ``docs``.

    The weight is the squared IDF: frequent words say little about an item. Words
    of more than half of the documents count as if half had them, so that an item
    has weight even if every document contains it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts = plain(batch[text])
            n += len(texts)
            for part in hashing.blocks(texts):
                text_of, _, _, words = hashing.words(texts[part])
                for once in np.split(_bucket(words), np.flatnonzero(np.diff(text_of)) + 1):
                    found[once] += 1  # once per text, however often the word occurs
        at = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(found[at], n)})

    counted = docs.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = counted.toArrow()  # at most BUCKETS + 1 rows of two numbers
    found = np.zeros(BUCKETS + 1)
    found[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return (np.log(np.maximum((found[-1] + 1) / (found[:-1] + 1), 2)) ** 4).astype(np.float32)


@dataclass
class Space:
    """Latent space of at most ``RANK`` passages of benchmark items."""

    words: np.ndarray  # sorted word hashes
    known: np.ndarray  # whether a word bucket has one of them
    factors: np.ndarray  # words x rank, weighted by IDF
    passages: np.ndarray  # passages x rank, of length one
    lengths: np.ndarray  # of the passages before that
    most: np.ndarray  # words x 2: most that one occurrence adds to a product with a passage, over its length and its square
    item_of: np.ndarray  # item number of each passage
    items: list[tuple[int, np.ndarray]]  # id and word hashes


def factorise(ids: list[int], texts: list[bytes], weights: np.ndarray) -> Iterator[Space]:
    """Latent spaces that together hold all passages of some items."""
    text_of, _, _, hashes = hashing.words(texts)
    items = [(i, w) for k, i in enumerate(ids) if len(w := hashes[text_of == k])]
    cut = [(k, w[at : at + PASSAGE]) for k, (_, w) in enumerate(items) for at in range(0, max(1, len(w) - STEP), STEP)]
    for first in range(0, len(cut), RANK):
        yield _space(items, cut[first : first + RANK], weights)


def _space(items: list[tuple[int, np.ndarray]], cut: list[tuple[int, np.ndarray]], weights: np.ndarray) -> Space:
    """Randomised SVD of the TF-IDF passages ``cut``, given with their item numbers."""
    words, column = np.unique(np.concatenate([w for _, w in cut]), return_inverse=True)
    idf = np.sqrt(weights[_bucket(words)])
    sizes = np.array([len(w) for _, w in cut])
    matrix = np.zeros((len(cut), len(words)), np.float32)
    np.add.at(matrix, (np.repeat(np.arange(len(cut)), sizes), column), idf[column])
    lengths = np.linalg.norm(matrix, axis=1)
    matrix /= lengths[:, None]  # else short items and common words would drown in rounding errors
    most = np.stack([matrix.max(0) * idf, (matrix / lengths[:, None]).max(0) * idf], 1)
    # Orthogonal basis of what the passages span, sharpened by two power steps.
    basis = matrix @ np.random.default_rng(0).standard_normal((len(words), len(cut))).astype(np.float32)
    for _ in range(2):
        basis = matrix @ (matrix.T @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis, "complete")[0]
    factors = np.linalg.svd(basis.T @ matrix, full_matrices=False)[2].T
    passages = matrix @ factors
    known = np.zeros(BUCKETS, bool)
    known[_bucket(words)] = True
    first, last = cut[0][0], cut[-1][0]
    item_of = np.array([k - first for k, _ in cut])
    return Space(words, known, idf[:, None] * factors, passages, lengths, most, item_of, items[first : last + 1])


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    all_bits = row = (1 << len(item)) - 1
    for word in words:
        if match := row & places.get(word, 0):
            row = ((row + match) | (row - match)) & all_bits
    return len(item) - row.bit_count()


def find_items(texts: list[bytes], weights: np.ndarray, spaces: list[Space]) -> list[list[dict]]:
    """Items in each text."""
    hits: list[dict[int, dict]] = [{} for _ in texts]
    text_of, _, _, hashes = hashing.words(texts)
    if not len(hashes):
        return [[] for _ in texts]
    # Halves of windows: a window is a half and the next one of the same text, if there is one.
    firsts = np.flatnonzero(np.diff(text_of, prepend=-1))
    sizes = np.diff(np.append(firsts, len(hashes)))
    halves = -(-sizes // STEP)
    starts = np.repeat(firsts, halves) + STEP * (np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves))
    ends = np.minimum(starts + STEP, np.repeat(firsts + sizes, halves))
    paired = np.append(text_of[starts[1:]] == text_of[starts[:-1]], False)

    def whole(x: np.ndarray) -> np.ndarray:
        return x + np.append(x[1:], x[:1], 0) * paired.reshape(-1, *[1] * (x.ndim - 1))

    buckets = _bucket(hashes)
    length = np.sqrt(whole(np.add.reduceat(weights[buckets].astype(np.float64), starts)))
    half_of = np.repeat(np.arange(len(starts)), ends - starts)
    for space in spaces:
        at = np.flatnonzero(space.known[buckets])
        row = np.minimum(np.searchsorted(space.words, hashes[at]), len(space.words) - 1)
        same = space.words[row] == hashes[at]
        row, half = row[same], half_of[at[same]]
        most, most_of_square = (whole(np.bincount(half, space.most[row, k], len(starts))) for k in (0, 1))
        near = (most >= CLOSE * length) | (most_of_square >= CLOSE)
        if not near.any():
            continue
        needed = near | np.append(False, (near & paired)[:-1])
        row, half = row[needed[half]], half[needed[half]]
        new = np.flatnonzero(np.diff(half, prepend=-1))
        latent = np.zeros((len(starts), space.factors.shape[1]), np.float32)
        latent[half[new]] = np.add.reduceat(space.factors[row], new)
        cosine = whole(latent)[near] @ space.passages.T / np.minimum(length[near, None], space.lengths)
        some = np.flatnonzero(near)
        for k, passage in zip(*np.nonzero(cosine >= CLOSE)):
            window, (item_id, item) = some[k], space.items[space.item_of[passage]]
            text = text_of[starts[window]]
            first, last = np.searchsorted(text_of, [text, text + 1])
            around = hashes[max(first, starts[window] - len(item)) : min(last, starts[window] + PASSAGE + len(item))].tolist()
            item = item.tolist()
            coverage = common_subsequence(item, around) / len(item)
            answer = item[-ANSWER:]
            if coverage >= COVERED and 2 * common_subsequence(answer, around) >= len(answer):
                best = hits[text].get(item_id)
                if best is None or (coverage, cosine[k, passage]) > (best["coverage"], best["cosine"]):
                    hits[text][item_id] = {
                        "item_id": item_id, "cosine": float(min(1, cosine[k, passage])), "coverage": coverage
                    }
    return [[found[i] for i in sorted(found)] for found in hits]


def _search(weights: Broadcast, spaces: Broadcast):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = plain(batch["text"])
            for part in hashing.blocks(texts):
                found = find_items(texts[part], weights.value, spaces.value)
                if rows := [{"_copy": copy, **hit} for copy, hits in zip(batch["_copy"][part], found) for hit in hits]:
                    yield pd.DataFrame(rows)

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Texts that contain benchmark items.

    ``_copy`` is the MD5 of the text, ``hits`` has the items' ids, cosines and the
    share of each item that is covered.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(inverse_frequency(docs, text))

    def factorise_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 0
        for items in batches:
            for space in factorise(items["item_id"].tolist(), plain(items["text"]), weights.value):
                yield pd.DataFrame({"number": [(int(items["group"].iloc[0]) << 32) + n], "space": [pickle.dumps(space)]})
                n += 1

    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    group = F.pmod(F.xxhash64("item_id"), F.lit(items.count() // GROUP + 1))
    grouped = items.withColumn("group", group).groupBy("group")
    spaces = write_and_read(grouped.applyInPandas(factorise_group, "number long, space binary"), "spaces")
    numbers = sorted(r["number"] for r in spaces.select("number").collect())  # one for up to RANK passages
    texts = docs.select(F.md5(text).alias("_copy"), F.col(text).alias("text"))
    stored = new_folder(spark, "hits")
    spark.createDataFrame([], HIT).write.parquet(stored)
    for first in range(0, len(numbers), SEARCHED):
        block = spaces.where(F.col("number").isin(numbers[first : first + SEARCHED])).select("space")
        held = spark.sparkContext.broadcast([pickle.loads(r["space"]) for r in block.toLocalIterator()])
        texts.mapInPandas(_search(weights, held), HIT).write.mode("append").parquet(stored)
        held.destroy()
    # An item's passages can lie in several blocks.
    best = spark.read.schema(HIT).parquet(stored).groupBy("_copy", "item_id").agg(F.max(F.struct("coverage", "cosine")).alias("best"))
    hits = F.array_sort(F.collect_list(F.struct("item_id", "best.cosine", "best.coverage")))
    return write_and_read(best.groupBy("_copy").agg(hits.alias("hits")), "texts-with-hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    found = benchmark_hits(docs, benchmark, text).select("_copy")
    return docs.withColumn("_copy", F.md5(text)).join(found, "_copy", "left_anti").drop("_copy")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.md5("text").alias("_copy")).join(hits, "_copy", "left").select(
        "doc_id",
        F.col("hits").isNotNull().alias("contaminated"),
        F.coalesce("hits.item_id", F.array().cast("array<long>")).alias("item_ids"),
        F.array_max("hits.coverage").alias("coverage"),
    )
