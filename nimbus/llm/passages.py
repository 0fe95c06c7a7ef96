"""Removal of passages of words that occur more than once in a corpus.

A word goes if it lies in a window of ``WINDOW`` consecutive words that also
starts anywhere else, in the same document or another. All copies go, the first
one too.

Comparing every window would mean one row a word. Instead, only positions whose
remainder modulo ``PERIOD`` lies in a difference cover are looked at: for any two
starts there is an offset below ``PERIOD`` that takes both of them to such
positions. Two equal windows therefore share an *anchor*, the ``ANCHOR`` words at
such a position.

1. Anchors meet by hash. Each brings a hash of its surroundings, that is of all
   windows which contain it. Equal surroundings are repeated as a whole.
2. Where equal anchors have different surroundings (at the edges of copied
   passages), the match is extended: the windows around them meet by hash, and
   those that occur twice are repeated.

What a batch of documents can decide alone does not travel: of equal anchors in
a batch only one goes to the meeting, so a passage in very many documents sends
one row a batch there, whatever surrounds it. Equality rests on 128 bits.

Defined results for odd rows: a NULL text has no words; texts shorter than a
window stay whole; a repeated row is a copy like any other, so both go; rows
that share an id but not the text, and rows without an id, are documents of
their own; an empty table gives an empty result. Input columns named like output
columns are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm import hashing
from nimbus.session import write_and_read
from nimbus.sources.tables import read_table

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every remainder modulo PERIOD is a difference of two of these
ANCHOR = WINDOW - PERIOD + 1
SECOND = np.uint64(0xD6E8FEB86659FD93)  # makes a second, independent hash of the same words

# Words ``start`` to ``end`` of document ``doc``; ``name`` and ``rest`` are compared.
FOUND = "name long, rest long, doc long, mark int, start int, end int, repeats boolean, edge boolean"


def _settle(name, rest, row, start, end, keys: pd.DataFrame) -> pd.DataFrame:
    """Compare the rows of one batch; all but one of each ``name`` are settled and joined to runs.

    A name with different rests leaves one row of each rest as an edge.
    """
    order = np.lexsort((rest, name))
    new_name = np.append(True, np.diff(name[order]) != 0)[: len(order)]
    new_rest = new_name | np.append(True, np.diff(rest[order]) != 0)[: len(order)]
    of_rest, of_name = np.cumsum(new_rest) - 1, np.cumsum(new_name) - 1
    rests = np.bincount(of_name[new_rest])
    repeats, edge, meets = (np.zeros(len(order), bool) for _ in range(3))
    repeats[order] = np.bincount(of_rest)[of_rest] > 1
    edge[order] = new_rest & (rests[of_name] > 1)
    meets[order] = new_name

    # Settled neighbours in one document become one row.
    settled = ~meets
    joins = np.zeros(len(order), bool)
    joins[1:] = (
        settled[1:] & settled[:-1] & (row[1:] == row[:-1]) & (start[1:] <= end[:-1]) & (start[1:] >= start[:-1])
        & (repeats[1:] == repeats[:-1]) & (edge[1:] == edge[:-1])
    )
    first = np.flatnonzero(~joins)
    last = np.append(first[1:], len(order))[: len(first)] - 1
    name, rest, row = name[first].copy(), rest[first], row[first]
    alone = settled[first]
    # A settled row needs no meeting place: spread it.
    name[alone] = hashing.mix(rest[alone] + start[first][alone].astype(np.uint64) * np.uint64(hashing.BASE))
    return pd.DataFrame(
        {
            "name": name.view(np.int64), "rest": rest.view(np.int64),
            "doc": keys["doc"].to_numpy()[row], "mark": keys["mark"].to_numpy()[row],
            "start": start[first].astype(np.int32), "end": end[last].astype(np.int32),
            "repeats": repeats[first], "edge": edge[first],
        }
    )


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every word; first word and number of words of every text."""
    text_of, _, _, word = hashing.words(texts)
    n = np.bincount(text_of, minlength=len(texts))
    return text_of, word, np.cumsum(n) - n, n


def _by_block(batch: pd.DataFrame, find) -> pd.DataFrame:
    """Settle what ``find`` returns for the texts of a batch, a block at a time."""
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
    parts = []
    for part in hashing.blocks(texts):
        name, rest, row, start, end = find(texts[part], part)
        parts.append((name, rest, row + part.start, start, end))
    if not parts:
        parts = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3]
    return _settle(*map(np.concatenate, zip(*parts)), batch)


def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every anchor with all windows that contain it."""

    def find(texts: list[bytes], part: slice) -> tuple[np.ndarray, ...]:
        text_of, word, first, n = _words(texts)
        place = np.arange(len(word)) - first[text_of]
        covered = np.isin(np.arange(PERIOD), COVER)
        at = np.flatnonzero(covered[place % PERIOD] & (place + ANCHOR <= n[text_of]) & (n[text_of] >= WINDOW))
        row = text_of[at]
        start = np.maximum(at - (WINDOW - ANCHOR), first[row])
        end = np.minimum(at + WINDOW, first[row] + n[row])
        name = hashing.Sequences(word).hash(at, at + ANCHOR)
        # Where the anchor lies is part of its surroundings: else they could equal themselves.
        rest = hashing.mix(hashing.Sequences(word ^ SECOND).hash(start, end) + (at - start).astype(np.uint64))
        return name, rest, row, start - first[row], end - first[row]

    for batch in batches:
        yield _by_block(batch, find)


def find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window within the spans that ``starts`` and ``ends`` give."""
    for batch in batches:

        def find(texts: list[bytes], part: slice) -> tuple[np.ndarray, ...]:
            text_of, word, first, n = _words(texts)
            rows = batch[part]
            span_of = np.repeat(np.arange(len(rows)), [len(x) for x in rows["starts"]])
            starts, ends = (np.concatenate([*rows[c]]).astype(np.int64) + first[span_of] for c in ("starts", "ends"))
            change = np.zeros(len(word) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, ends - WINDOW + 1, -1)
            at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            row = text_of[at]
            name = hashing.Sequences(word).hash(at, at + WINDOW)
            rest = hashing.Sequences(word ^ SECOND).hash(at, at + WINDOW)
            return name, rest, row, at - first[row], at - first[row] + WINDOW

        yield _by_block(batch, find)


def _meet(found: DataFrame) -> DataFrame:
    """Compare rows of equal ``name``; ``edge`` marks one row of each ``rest`` where rests differ."""
    same_name = Window.partitionBy("name").orderBy("rest")
    whole = same_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    as_before = F.coalesce(F.lag("rest").over(same_name) == F.col("rest"), F.lit(False))
    as_after = F.coalesce(F.lead("rest").over(same_name) == F.col("rest"), F.lit(False))
    differ = F.first("rest").over(whole) != F.last("rest").over(whole)
    return found.withColumns(
        {"repeats": F.col("repeats") | as_before | as_after, "edge": F.col("edge") | (differ & ~as_before)}
    )


def _keys(text: Column, row_id: Column) -> dict[str, Column]:
    """Tell documents apart by id and text, as ids may repeat or be missing."""
    return {"doc": F.xxhash64(row_id, text), "mark": F.hash(text)}


def _spans(found: DataFrame) -> DataFrame:
    """The spans of every document as arrays ``starts`` and ``ends``."""
    spans = found.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    return spans.select("doc", "mark", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))


def repeated_passages(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Spans of repeated words: ``doc`` and ``mark`` (which document), ``start`` and ``end`` (word numbers)."""
    keys = _keys(F.col(text), F.col(row_id))
    texts = docs.select(*(key.alias(name) for name, key in keys.items()), F.col(text).alias("text"))
    anchors = _meet(texts.mapInPandas(find_anchors, FOUND))
    place = ["doc", "mark", "start", "end"]
    anchors = write_and_read(anchors.where("repeats OR edge").select(*place, "repeats", "edge"), "anchors")
    edges = texts.join(_spans(anchors.where("edge")), ["doc", "mark"])
    windows = _meet(edges.mapInPandas(find_windows, FOUND))
    windows = write_and_read(windows.where("repeats").select(place), "windows")
    return anchors.where("repeats").select(place).union(windows)


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, end in zip(texts, starts, ends):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        n = len(words)
        if start is not None:
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
    return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])


def remove_passages(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``kept`` (the remaining words, one space between two), ``n_words`` and ``n_removed``."""
    cut = F.pandas_udf(_cut, "kept string, n_words long, n_removed long")
    spans = _spans(repeated_passages(docs, text, row_id)).select(
        F.struct("doc", "mark").alias("_key"), F.struct("starts", "ends").alias("_spans")
    )
    keyed = docs.withColumn("_key", F.struct(*(key.alias(name) for name, key in _keys(F.col(text), F.col(row_id)).items())))
    kept = cut(F.col(text), F.col("_spans.starts"), F.col("_spans.ends"))
    return (
        keyed.join(spans, "_key", "left")
        .withColumn("_cut", kept)
        .withColumns({name: F.col(f"_cut.{name}") for name in ("kept", "n_words", "n_removed")})
        .drop("_cut", "_spans", "_key")
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
