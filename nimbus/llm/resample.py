"""Importance resampling: draw the documents that most resemble a target text.

Every text is a bag of runs of one to ``LONGEST`` words, hashed into
``BUCKETS`` buckets. A bucket's gain is the logarithm of how much more often the
target uses it than the corpus does. A document's weight is the mean gain of its
features; with Gumbel noise added, taking the highest scores draws without
replacement in proportion to the weights.

Words are found in UTF-8 bytes: one table of 256 bytes lower-cases A-Z and
blanks all other ASCII but digits, so ``bytes.split`` yields the words. The CRC
of a run seeds the CRC of the run that is one word longer.

Only one number a bucket passes through Spark's driver. Ranks come from counts
per score: noise spreads even equal documents, so no score holds more than some
0.04 % of the rows.

Defined results for odd rows: a NULL text has no words, hence weight 0; texts
with fewer than ``min_words`` words get a score but no rank; a row without an id
gets the noise of an empty id; repeated rows tie and take neighbouring ranks; an
empty table gives an empty result and an empty target leaves only the corpus's
own frequencies to tell documents apart. Input columns named like output columns
are replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.session import write_and_read
from nimbus.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 2
# Digits and letters stay, A-Z become a-z, bytes of other alphabets stay, all else is a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words and the bucket of every feature of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = runs.copy()
    following = [b" " + word for word in words]
    for _ in range(1, LONGEST):
        following = following[1:]
        runs = list(map(crc32, following, runs))
        found += runs
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for whole in batch["text"]:
                counts.update(feature_buckets(whole)[1].tolist())
        yield pd.DataFrame({"bucket": list(counts.keys()), "n": list(counts.values())}, dtype="int64")

    sums = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's features."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def mean_gain(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for whole in texts:
            n_words, buckets = feature_buckets(whole)
            total = int(shared.value[buckets].sum())
            rows.append((n_words, len(buckets), total // max(len(buckets), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    names = ("n_words", "n_features", "weight")
    weighed = docs.withColumn("_weighed", mean_gain(F.col(text)))
    return weighed.withColumns({name: F.col(f"_weighed.{name}") for name in names}).drop("_weighed")


def draw(weighed: DataFrame, percent: int, row_id: str = "doc_id", min_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank``: from 1 for the highest scores up to ``percent`` of the eligible rows, else NULL."""
    noise_bits = F.conv(
        F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256), 1, 8),
        16, 10,
    ).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise_bits + 0.5) / 4294967296)))
    scored = weighed.withColumns(
        {"score": (F.col("weight") + noise).cast("long"), "_eligible": F.col("n_words") >= min_words}
    )
    scored = write_and_read(scored, "scored")
    per_score = scored.where("_eligible").groupBy("score").agg(F.count("*").alias("_n"))
    # One row per distinct score: scores are logarithms, so there are some ten thousands at any size.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_score.select(
        F.col("score").alias("_score"),
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"),
        F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"),
    )
    among_equals = F.row_number().over(Window.partitionBy("_eligible", "score").orderBy(row_id, "n_features"))
    place = F.col("_higher") + among_equals
    return (
        scored.join(starts, F.col("_eligible") & (F.col("score") == F.col("_score")), "left")
        .withColumn("rank", F.when(F.col("_eligible") & (place <= F.col("_drawn")), place))
        .drop("_eligible", "_score", "_higher", "_drawn")
    )


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents of 20 words or more, by likeness to the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    gain = gains(bucket_counts(docs), bucket_counts(read_table(spark, folder, "benchmark")))
    weighed = weigh(docs, gain).drop("text")
    return draw(weighed, percent=25).select("doc_id", "n_features", "weight", "score", "rank")
