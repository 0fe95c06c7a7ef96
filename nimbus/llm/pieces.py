"""SentencePiece encoding and decoding by suffix-array matching.

A batch of texts is cut into stretches that no vocabulary piece crosses (spaces
followed by a word), and every stretch that is new is encoded once. All new
stretches are concatenated and their suffixes sorted; a binary search per piece
then finds every place where it occurs. These occurrences, laid out by position,
are the edges of one graph over the text. Relaxing a stretch joins its symbols
along the best-scored edge until no edge is left, which gives the same ids as
the model's own merge rules. Characters that the vocabulary lacks become bytes.
Long stretches, as in scripts without spaces, are also cut between characters
that stand side by side in no piece.

Works with BPE models with byte fallback. A partition remembers the stretches
that it met last, up to twice ``MEMORY``.

Defined results for odd rows: a NULL text has NULL ids, an empty text has none,
repeated rows are encoded alike, an empty table gives an empty result. Input
columns named like output columns are replaced.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import hashing
from nimbus.sources.tables import read_table

SPACE = "▁"
MEMORY = 150_000
INDEXED = 200_000  # characters in one suffix array; longer only if one stretch is
LONG = 64  # longer stretches are relaxed one by one
NONE = 2**31 - 1
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def suffix_order(key: np.ndarray, known: int, wanted: int) -> np.ndarray:
    """Positions of a text that ends with a 0, sorted by the ``wanted`` characters from each.

    ``key`` orders them by their first ``known`` characters. The ranks of two
    positions that far apart give the order by twice as many.
    """
    while True:
        order = np.argsort(key)
        if known >= wanted:
            return order
        ordered = key[order]
        rank = np.zeros(len(key) + known, np.int64)  # behind the end lie zeros, which come first
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        key = rank[: len(key)] * len(key) + rank[known:]
        known *= 2


class PieceModel:
    """Vocabulary of a SentencePiece BPE model, with encoding and decoding."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        ids = sorted((i for i in range(len(model)) if not special(i)), key=model.get_score, reverse=True)
        self.ids = ids
        # Joins go by score; of equal ones the leftmost comes first.
        scores = np.array([-model.get_score(i) for i in ids])
        self.levels = np.unique(scores, return_inverse=True)[1].tolist()
        self.pieces = [model.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError(f"{model_file} has pieces across words")
        self.bytes = {model.piece_to_id(f"<0x{b:02X}>"): b for b in range(256)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.written = [b"" if special(i) else model.id_to_piece(i).encode() for i in range(len(model))]
        for i, b in self.bytes.items():
            self.written[i] = bytes([b])

        # Characters by number, from 1; 0 is the end of a stretch or a character that no piece has.
        self.longest = -(-max(map(len, self.pieces)) // 4) * 4
        self.numbers = np.zeros(0x110000, np.uint16)
        used = sorted({ord(c) for p in self.pieces for c in p})
        self.numbers[used] = np.arange(1, len(used) + 1)
        low = np.zeros((len(ids), self.longest), ">u2")
        high = np.full((len(ids), self.longest), 0xFFFF, ">u2")
        for k, piece in enumerate(self.pieces):
            low[k, : len(piece)] = high[k, : len(piece)] = self.numbers[[ord(c) for c in piece]]
        side_by_side = {a + b for p in self.pieces for a, b in zip(p, p[1:])}
        self.pairs = np.array(sorted(self._pairs("".join(side_by_side))[::2].tolist()), np.uint32)
        self.lengths = np.array([len(p) for p in self.pieces])
        low, high = (x.view(f"S{2 * self.longest}").ravel() for x in (low, high))
        self.alphabetic = np.argsort(low)  # searches in this order take less time
        self.low, self.high = low[self.alphabetic], high[self.alphabetic]

    def _pairs(self, text: str) -> np.ndarray:
        """A number for every two neighbouring characters."""
        numbers = self.numbers[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint32)
        return (numbers[:-1] << 16) | numbers[1:]

    def stretches(self, text: str) -> list[str]:
        """``text`` cut where no piece can cross."""
        found, cut = STRETCH.findall(self.model.normalize(text)), []
        if max(map(len, found), default=0) <= LONG:
            return found
        for stretch in found:
            if len(stretch) <= LONG:
                cut.append(stretch)
                continue
            ends = np.flatnonzero(~np.isin(self._pairs(stretch), self.pairs)) + 1
            cut += [stretch[a:b] for a, b in zip([0, *ends.tolist()], [*ends.tolist(), len(stretch)])]
        return cut

    def edges(self, text: np.ndarray) -> np.ndarray:
        """Rank of the piece from each position over each length; ``NONE`` where none occurs."""
        padded = np.append(text, np.zeros(self.longest, np.uint16)).astype(">u2")
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(text)]
        keys = np.ascontiguousarray(suffixes).view(">u8").astype(np.uint64)
        order = suffix_order(keys[:, 0], 4, self.longest)
        ordered = keys[order].astype(">u8").view(f"S{2 * self.longest}").ravel()
        first = np.searchsorted(ordered, self.low, "left")
        found = np.searchsorted(ordered, self.high, "right") - first
        rank = np.repeat(self.alphabetic, found)
        within = np.arange(len(rank)) - np.repeat(np.cumsum(found) - found, found)
        by_position = np.full((len(text), self.longest + 1), NONE, np.int32)
        by_position[order[np.repeat(first, found) + within], self.lengths[rank]] = rank
        return by_position

    def encode_stretches(self, stretches: list[str]) -> Iterator[bytes]:
        """Piece ids of each stretch as 32-bit numbers, matched together in one suffix array."""
        text = np.frombuffer("".join(s + "\0" for s in stretches).encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = self.edges(self.numbers[text])
        ends = np.cumsum([len(s) + 1 for s in stretches])
        starts = ends - [len(s) + 1 for s in stretches]
        begins = np.ones(len(text) + 1, bool)  # where a symbol begins; every stretch ends with a mark of its own
        long = ends - starts > LONG
        self.relax_short(edges, starts[~long], ends[~long], begins)
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            self.relax_long(edges, start, end - 1, begins)

        at = np.flatnonzero(begins)
        rank = edges[at[:-1], np.minimum(np.diff(at), self.longest)]
        at = at[:-1]
        chars, which = np.unique(np.where(rank == NONE, text[at], 0), return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(c).encode("utf-8", "replace")] for c in chars]
        parts = np.where(rank == NONE, np.array([len(x) for x in spelled])[which], 1)
        parts[np.isin(at, ends - 1)] = 0
        ids = np.repeat(np.where(rank == NONE, 0, np.array(self.ids)[np.minimum(rank, len(self.ids) - 1)]), parts)
        to = np.cumsum(parts) - parts
        table = np.array([x + [0] * (4 - len(x)) for x in spelled])
        for k in range(4):
            lacks = (rank == NONE) & (parts > k)
            ids[to[lacks] + k] = table[which[lacks], k]
        cuts = np.append(to, len(ids))[np.searchsorted(at, np.append(starts, len(text)))].tolist()
        written = ids.astype(np.int32).tobytes()
        return (written[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:]))

    def relax_short(self, edges: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> None:
        """Join symbols along the best edge that spans two, in all stretches at once."""
        levels = np.append(self.levels, NONE)
        sizes = ends - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        while len(sizes):
            first = np.cumsum(sizes) - sizes
            span = np.append(at[2:] - at[:-2], [0, 0])
            span[(span > self.longest) | (span < 0)] = 0
            # The last two symbols of a stretch, its end mark among them, have no two after them.
            span[first + sizes - 1] = span[np.maximum(first + sizes - 2, first)] = 0
            level = levels[np.minimum(edges[at, span], len(levels) - 1)]
            best = np.minimum.reduceat((level << 32) + np.arange(len(at)), first)
            joins = best >> 32 < NONE
            middle = (best[joins] & 0xFFFFFFFF) + 1
            begins[at[middle]] = False
            stays = np.repeat(joins, sizes)
            stays[middle] = False
            at, sizes = at[stays], sizes[joins] - 1

    def relax_long(self, edges: np.ndarray, start: int, end: int, begins: np.ndarray) -> None:
        """The same for one stretch of any length, with a heap of open joins."""
        after = dict(zip(range(start, end), range(start + 1, end + 1)))
        before = {b: a for a, b in after.items()}
        open_joins: list[tuple[int, int, int, int]] = []

        def offer(left: int | None, middle: int, right: int | None) -> None:
            if left is not None and right is not None and right - left <= self.longest:
                if (rank := int(edges[left, right - left])) != NONE:
                    heapq.heappush(open_joins, (self.levels[rank], left, middle, right))

        for at in range(start, end - 1):
            offer(at, at + 1, at + 2)
        while open_joins:
            _, left, middle, right = heapq.heappop(open_joins)
            if after.get(left) == middle and after.get(middle) == right:
                after[left], before[right] = right, left
                del after[middle]
                begins[middle] = False
                offer(left, right, after.get(right))
                offer(before.get(left), left, right)

    def decode(self, ids) -> str:
        """Text of piece ids; the space that encoding puts in front is dropped."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def encode(text: Column, model_file: str) -> Column:
    """Struct of ``token_ids`` and ``exact`` (decoding gives the text back).

    ``model_file`` must be readable on every executor.
    """

    @F.pandas_udf("token_ids array<int>, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_file)
        known: dict[str, bytes] = {}
        older: dict[str, bytes] = {}

        def learn(stretches: set[str]) -> None:
            new, size = [], 0
            for stretch in stretches:
                new.append(stretch)
                size += len(stretch)
                if size > INDEXED:
                    known.update(zip(new, model.encode_stretches(new)))
                    new, size = [], 0
            if new:
                known.update(zip(new, model.encode_stretches(new)))

        for texts in batches:
            # Only some texts at a time are cut up and returned, since stretches take far more memory than their text.
            for part in hashing.blocks([t or "" for t in texts]):
                if len(known) > MEMORY:
                    known, older = {}, known
                cut = [None if t is None else model.stretches(t) for t in texts[part]]
                new = set().union(*(c for c in cut if c)).difference(known)
                known.update((s, older[s]) for s in new & older.keys())
                learn(new.difference(known))
                ids = [None if c is None else np.frombuffer(b"".join(map(known.__getitem__, c)), np.int32) for c in cut]
                exact = [i is None or model.decode(i.tolist()) == t for i, t in zip(ids, texts[part])]
                yield pd.DataFrame({"token_ids": ids, "exact": exact})

    return encoded(text)


def decode(token_ids: Column, model_file: str) -> Column:
    """Text of an array of piece ids; NULL for NULL."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_file)
        for batch in batches:
            yield pd.Series([None if ids is None else model.decode(ids) for ids in batch], dtype=object)

    return decoded(token_ids)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``exact``."""
    return (
        docs.withColumn("_encoded", encode(F.col(text), model_file))
        .withColumns(
            {
                "token_ids": F.col("_encoded.token_ids"),
                "n_tokens": F.coalesce(F.size("_encoded.token_ids"), F.lit(0)),
                "exact": F.col("_encoded.exact"),
            }
        )
        .drop("_encoded")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), model_file).drop("text")
