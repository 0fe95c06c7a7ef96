"""From raw documents to token ids: the stages that a training corpus passes.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. ``folder`` holds the other tables, of which the benchmark
is used. All but the last stage return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import decontaminate, neardup, pieces, quality, repeats
from nimbus.session import write_and_read
from nimbus.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    return neardup.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long passages that an earlier document has; drop documents left without a word."""
    cut = repeats.remove_repeats(docs).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"\S")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every document."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_texts),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents of ``folder`` through the stages, storing what each returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
