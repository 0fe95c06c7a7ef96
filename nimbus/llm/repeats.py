"""Removal of long strings that repeat across or within documents.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in
a document with a smaller id, or earlier in the same one) is removed. The result
is what a suffix array over all documents would give, but only text that can
repeat is sorted:

1. Every string of ``LENGTH`` bytes is assigned to its *anchor*, the ``ANCHOR``
   bytes within it with the smallest hash. Equal strings have equal anchors.
   Neighbouring strings with one anchor form a stretch, so a stretch stands for
   dozens of suffixes.
2. Stretches are sorted by anchor and content. All but the first of equal
   stretches repeat as a whole. If an anchor has one content only, nothing else
   in it repeats.
3. Where equal anchors have different surroundings (at the edges of copied
   passages), the suffixes themselves are sorted by their first ``LENGTH``
   bytes, and all but the first of equal ones repeat.

Equal stretches and strings are reduced within each task before the exchange, so
a passage in very many documents sends one row a task.

Defined results for odd rows: a NULL text counts as empty, texts shorter than
``LENGTH`` bytes stay whole, rows without an id stay whole and match nothing,
rows that repeat an id count as one document, an empty table gives an empty
result. Input columns named like output columns are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm import hashing
from nimbus.session import passing_tables, write_and_read
from nimbus.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR + 1  # anchors to choose from within one string
FOUND = "anchor long, content long, id long, start int, n int, repeats boolean"


def anchors(data: np.ndarray, spans: hashing.Spans) -> np.ndarray:
    """Position of the anchor of the string that starts at each byte of ``data``."""
    at = np.arange(len(data) - ANCHOR + 1)
    order = (spans.hash(at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    # Minimum of REACH neighbours: from the end of one block and the start of the next.
    rows = -(-len(order) // REACH)
    blocks = np.full(rows * REACH, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(order)] = order
    blocks = blocks.reshape(rows, REACH)
    to_end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    from_start = np.minimum.accumulate(blocks, 1).reshape(-1)
    n = len(data) - LENGTH + 1
    return (np.minimum(to_end[:n], from_start[REACH - 1 :][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, anchor and content hash of every stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    spans = hashing.Spans(data)
    anchor = anchors(data, spans)
    sizes = np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    # Strings that would run on into the next text don't count.
    inside = np.flatnonzero(np.arange(LENGTH, len(data) + 1) <= (firsts + sizes)[text_of])
    text_of, anchor = text_of[inside], anchor[inside]
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text_of) != 0)))[: len(inside)]
    n = np.diff(np.append(new, len(inside)))
    start, text_of, anchor = inside[new], text_of[new], anchor[new]
    return (
        text_of, start - firsts[text_of], n,
        spans.hash(anchor, anchor + ANCHOR), spans.hash(start, start + n + LENGTH - 1),
    )


def _reduced(anchor, content, ids, start, n) -> pd.DataFrame:
    """Keep the first of equal contents to compare further; join the others to runs."""
    order = np.lexsort((start, ids, content))
    first = np.append(True, np.diff(content[order]) != 0)[: len(order)]
    first = order[first][np.cumsum(first) - 1]
    repeats = np.zeros(len(order), bool)
    repeats[order] = (ids[order] != ids[first]) | (start[order] != start[first])
    new = ~repeats
    new[:1] = True
    new[1:] |= ~repeats[:-1] | (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + n[:-1])
    new = np.flatnonzero(new)
    runs = np.add.reduceat(n, new) if len(new) else n
    anchor, content = anchor[new].copy(), content[new]
    # What is known to repeat needs no meeting place: spread it.
    anchor[repeats[new]] = hashing.mix(ids[new].astype(np.uint64) * np.uint64(hashing.BASE) + start[new].astype(np.uint64))[repeats[new]]
    return pd.DataFrame(
        {
            "anchor": anchor.view(np.int64), "content": content.view(np.int64), "id": ids[new],
            "start": start[new].astype(np.int32), "n": runs.astype(np.int32), "repeats": repeats[new],
        }
    )


def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
        for part in hashing.blocks(texts):
            text_of, start, n, anchor, content = _stretches(texts[part])
            yield _reduced(anchor, content, batch["id"].to_numpy()[part][text_of], start, n)


def find_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every single string of the stretches in ``starts`` and ``ns``."""
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
        for part in hashing.blocks(texts):
            spans = hashing.Spans(np.frombuffer(b"".join(texts[part]), np.uint8))
            rows = batch[part]
            sizes = np.array([len(t) for t in texts[part]])
            counts = [len(x) for x in rows["starts"]]
            start, n = (np.concatenate([*rows[c]]).astype(np.int64) for c in ("starts", "ns"))
            start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            text_of = np.repeat(np.repeat(np.arange(len(rows)), counts), n)
            there = start + LENGTH <= sizes[text_of]  # an id may belong to texts of different length
            start, text_of = start[there], text_of[there]
            at = start + (np.cumsum(sizes) - sizes)[text_of]
            name = spans.hash(at, at + LENGTH)
            yield _reduced(name, name, rows["id"].to_numpy()[text_of], start, np.ones(len(start), np.int64))


def _compare(found: DataFrame) -> DataFrame:
    """Mark all but the first of equal contents, and anchors with different contents."""
    known = F.col("repeats")
    place = F.struct("id", "start")
    return found.withColumns(
        {
            "repeats": known | (place != F.min(place).over(Window.partitionBy("anchor", "content"))),
            "mixed": ~known & (F.min("content").over(Window.partitionBy("anchor")) != F.max("content").over(Window.partitionBy("anchor"))),
        }
    )


def repeated_strings(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Where repeated strings start: ``id``, ``start`` (byte) and ``n`` (how many in a row)."""
    texts = docs.where(F.col(row_id).isNotNull()).select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    stretches = _compare(texts.mapInPandas(find_stretches, FOUND).repartition("anchor"))
    stretches = write_and_read(
        stretches.where("repeats OR mixed").select("id", "start", "n", "repeats"), "stretches"
    )
    edges = stretches.where("NOT repeats").groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("s")
    ).select("id", F.col("s.start").alias("starts"), F.col("s.n").alias("ns"))
    strings = _compare(texts.join(edges, "id").mapInPandas(find_strings, FOUND).repartition("anchor"))
    strings = write_and_read(strings.where("repeats").select("id", "start", "n"), "strings")
    return stretches.where("repeats").select("id", "start", "n").union(strings)


def cut_out(whole_characters: bool):
    """A function that removes the strings at ``starts`` from texts."""

    def cut(texts: pd.Series, starts: pd.Series, ns: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, n in zip(texts, starts, ns):
            if start is None:
                rows.append((None, 0, 0))
                continue
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(start, len(data)), 1)
            np.add.at(change, np.minimum(start + n + LENGTH - 1, len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters:
                # A character goes only if all its bytes go.
                first = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(data))))
            runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            rows.append((data[~gone].tobytes(), int(gone.sum()), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")


def remove_repeats(docs: DataFrame, text: str = "text", row_id: str = "doc_id", whole_characters: bool = True) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    With ``whole_characters``, characters that are covered in part stay.
    """
    with passing_tables():
        spans = repeated_strings(docs, text, row_id).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("_spans"))
        spans = write_and_read(spans, "spans", lasting=True)
    # The input's columns stay in one, so that none of their names can clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    joined = rows.join(spans, F.col("_row")[row_id] == F.col("id"), "left")
    whole = F.col("_row")[text]
    # Only texts with something to remove go through Python.
    touched: Column = F.when(F.col("_spans").isNotNull(), whole)
    cut = cut_out(whole_characters)(touched, F.col("_spans.start"), F.col("_spans.n"))
    return joined.select("_row", whole.alias("_whole"), cut.alias("_cut")).select(
        *(F.col("_row")[c].alias(c) for c in docs.columns if c not in ("kept", "n_removed", "n_spans")),
        F.coalesce(F.col("_cut.kept"), F.col("_whole").cast("binary"), F.lit("").cast("binary")).alias("kept"),
        F.col("_cut.n_removed").alias("n_removed"),
        F.col("_cut.n_spans").alias("n_spans"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its repeated strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, whole_characters=False).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
