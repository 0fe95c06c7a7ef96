"""Word-piece token counts by a linear longest-match automaton.

Greedy word-piece tokenisation takes the longest vocabulary piece at each
position. A trie with failure links does this in one pass over a word: when no
edge continues, the automaton jumps to where the rest of the word would stand
after the longest pieces have been cut off, and adds how many were cut. Only
those counts are kept, so no piece is ever built.

Words are split at white space. A word that the pieces cannot cover counts as
one unknown token. Every partition remembers the words it has seen, up to
``MEMORY`` of them, and starts afresh beyond that.

Defined results for odd rows: a NULL or empty text has no words and no tokens;
repeated rows are counted alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.sources.tables import read_table

MEMORY = 500_000
INNER = 1  # the node from which pieces inside a word continue


class Automaton:
    """Trie over word-initial and inner pieces; ``count`` returns a word's tokens."""

    def __init__(self, first: Iterable[str], inner: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        ends = {self._add(0, p) for p in first if p} | {self._add(INNER, p) for p in inner if p}
        self.link: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        level = [0, INNER]
        while level:
            below = []
            for parent in level:
                for char, node in self.edges[parent].items():
                    below.append(node)
                    if node in ends:
                        self.link[node], self.popped[node] = INNER, 1
                    else:
                        at, popped = self._follow(self.link[parent], self.popped[parent], char)
                        self.link[node], self.popped[node] = at, popped
            level = below

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.edges[node]:
                self.edges[node][char] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][char]
        return node

    def _follow(self, at: int | None, popped: int, char: str) -> tuple[int | None, int]:
        while at is not None:
            if (to := self.edges[at].get(char)) is not None:
                return to, popped
            popped += self.popped[at]
            at = self.link[at]
        return None, 0

    def count(self, word: str) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        at, tokens = 0, 0
        for char in word:
            while (to := edges[at].get(char)) is None:
                tokens += popped[at]
                if (at := link[at]) is None:
                    return 1
            at = to
        while at != INNER:
            tokens += popped[at]
            if (at := link[at]) is None:
                return 1
        return tokens


def load_pieces(model_file: str) -> tuple[list[str], list[str]]:
    """Word-initial and inner pieces of a SentencePiece vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    mark = "▁"
    return [p[1:] for p in pieces if p.startswith(mark)], [p for p in pieces if not p.startswith(mark)]


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens``; columns of these names are replaced.

    ``model_file`` must be readable on every executor.
    """

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(*load_pieces(model_file))
        seen: dict[str, int] = {}
        for texts in batches:
            n_words, n_tokens = [], []
            for whole in texts:
                words = (whole or "").split()
                for word in set(words).difference(seen):
                    seen[word] = automaton.count(word)
                n_words.append(len(words))
                n_tokens.append(sum(map(seen.__getitem__, words)))
                if len(seen) > MEMORY:
                    seen.clear()
            yield pd.DataFrame({"n_words": n_words, "n_tokens": n_tokens}, dtype="int64")

    count = F.pandas_udf(counted, "n_words long, n_tokens long")
    return (
        docs.withColumn("_tokens", count(F.col(text)))
        .withColumns({"n_words": F.col("_tokens.n_words"), "n_tokens": F.col("_tokens.n_tokens")})
        .drop("_tokens")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), model_file).drop("text")
