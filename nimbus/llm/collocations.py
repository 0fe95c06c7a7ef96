"""Collocations: phrases whose parts occur together more often than apart.

A phrase of two to ``LONGEST`` words counts if it occurs ``min_count`` times in
its language. No phrase can be more frequent than a part of it, so phrases are
found level by level. The frequent phrases of one level are stored as
double-array tries; every position of a text advances through them at the same
time. Where two neighbouring positions both end in a known phrase, the two
together are a candidate that is one word longer. Each task counts its
candidates by those two end states, and Spark sums the counts.

A trie holds at most some ``IN_A_TRIE`` phrases and a worker holds one trie at a
time, so memory stays the same however many phrases there are.

A phrase may be cut in two after any of its words. Its score compares how often
it occurs with how often both parts do, for the cut where that is lowest.
Phrases that mostly occur inside a longer one are left out.

Texts are split at punctuation and line breaks, then at spaces and tabs; A-Z are
lower-cased. Defined results for odd rows: a NULL text is empty; rows without a
language count as ``und``; repeated rows count each time; an empty table gives an
empty result. Other columns of the input don't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm import hashing, tries
from nimbus.session import new_folder, write_and_read
from nimbus.sources.tables import read_table

LONGEST = 4
IN_A_TRIE = 100_000
SUMMED = 500_000  # pairs of states that a worker sums at once; Spark adds up the sums
SPACE, BREAK = ord(" "), ord("\n")
PLAIN = bytes(
    BREAK if chr(b) in ".,;:!?\n\v\f\r" else SPACE if chr(b) in " \t" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b
    for b in range(256)
)


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of every word per language; an empty word stands for all words."""
    for batch in batches:
        found: defaultdict[str, Counter[bytes]] = defaultdict(Counter)
        for lang, text in zip(batch["lang"], batch["text"]):
            words = text.encode("utf-8", "surrogatepass").translate(PLAIN).split()
            found[lang].update(words)
            found[lang][b""] += len(words)
        for lang, counts in found.items():
            yield pd.DataFrame({"lang": lang, "phrase": list(counts.keys()), "n": list(counts.values())})


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts with one space between two.

    Returns the bytes, the text number, start and end of every word, and whether
    the next word belongs to the same piece of text.
    """
    data = np.frombuffer(b"\n".join(texts).translate(PLAIN), np.uint8)
    gap = np.concatenate([[True], (data == SPACE) | (data == BREAK), [True]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    breaks = np.append(0, np.cumsum(data == BREAK))
    linked = np.zeros(len(starts), bool)
    linked[:-1] = breaks[ends[:-1]] == breaks[starts[1:]]
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    text_of = np.searchsorted(firsts, starts, "right") - 1
    kept = ~gap[1:-1] | ~gap[:-2]  # words and the first byte after each
    data = np.where(gap[1:-1], np.uint8(SPACE), data)[kept]
    sizes = ends - starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    return data, text_of, starts, starts + sizes, linked


def count_longer(known: tries.StoredTries, words: int):
    """A function that counts pairs of overlapping known phrases of ``words`` words."""

    def pairs(langs: list[str], texts: list[bytes], trie: tries.Trie, found: np.ndarray | None, laid) -> np.ndarray:
        data, text_of, starts, ends, linked = laid
        roots = {lang: trie.follow(lang.encode("utf-8", "surrogatepass") + b"\n") for lang in set(langs)}
        slots = np.array([roots[lang] for lang in langs], np.int64)[text_of]
        whole = np.ones(len(starts), bool)
        for k in range(words - 1):
            whole[: len(linked) - k] &= linked[k:]
            whole[len(linked) - k :] = False
        last = np.minimum(np.arange(len(starts)) + words - 1, len(starts) - 1)
        here = trie.find(data, starts, ends[last], np.where(whole, slots, -1))
        return here if found is None else np.maximum(found, here)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs = batch["lang"].tolist()
            texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
            parts = list(hashing.blocks(texts))
            laid: list = [None] * len(parts)
            found: list = [None] * len(parts)
            for trie in known:
                for k, part in enumerate(parts):
                    laid_out = lay_out(texts[part])
                    found[k] = pairs(langs[part], texts[part], trie, found[k], laid_out)
                    laid[k] = laid_out[4]
            firsts, seconds, waiting = [], [], 0
            for states, linked in zip(found, laid):
                if states is None:
                    continue
                both = np.flatnonzero((states[:-1] >= 0) & (states[1:] >= 0) & linked[: len(states) - 1])
                firsts.append(states[both])
                seconds.append(states[both + 1])
                waiting += len(both)
                if waiting >= SUMMED:
                    yield _summed(np.concatenate(firsts), np.concatenate(seconds))
                    firsts, seconds, waiting = [], [], 0
            if waiting:
                yield _summed(np.concatenate(firsts), np.concatenate(seconds))

    return count


def _summed(first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    """How often each pair of states occurs."""
    states, dense = np.unique(np.append(first, second), return_inverse=True)
    code = dense[: len(first)] * len(states) + dense[len(first) :]
    pair, counts = np.unique(code, return_counts=True)
    size = max(len(states), 1)
    return pd.DataFrame({"first": states[pair // size], "second": states[pair % size], "n": counts})


def store_level(phrases: DataFrame) -> tuple[DataFrame, str]:
    """Number the phrases (``lang``, ``phrase``, ``n``), store them, and store tries of them.

    Returns the numbered phrases and the folder of the tries.
    """
    phrases = write_and_read(phrases, "phrases")
    count = phrases.count()
    ordered = (
        phrases.repartitionByRange(1 + count // IN_A_TRIE, "lang", "phrase")
        .sortWithinPartitions("lang", "phrase")
        .withColumn("id", F.monotonically_increasing_id())
    )
    ordered = write_and_read(ordered, "level")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        strings = [f"{r.lang}\n{r.phrase}".encode("utf-8", "surrogatepass") for r in rows.itertuples()]
        return pd.DataFrame([tries.Trie.build(strings, int(rows["id"].iloc[0])).row()])

    folder = new_folder(phrases.sparkSession, "tries")
    ordered.groupBy(F.shiftright("id", 33)).applyInPandas(build, tries.STORED).write.parquet(folder)
    return ordered, folder


def frequent_phrases(docs: DataFrame, min_count: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words (``lang``, ``phrase``, ``words``, ``n``), and all words per ``lang``."""
    texts = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    counted = texts.mapInPandas(count_words, "lang string, phrase binary, n long")
    counted = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    counted = write_and_read(counted.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "words")
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))

    level = counted.where("phrase <> ''")
    found = None
    for words in range(1, LONGEST + 1):
        level, folder = store_level(level)
        of_level = level.select("lang", "phrase", F.lit(words).alias("words"), "n")
        found = of_level if found is None else found.union(of_level)
        if words == LONGEST:
            break
        longer = texts.mapInPandas(count_longer(tries.StoredTries(folder), words), "first long, second long, n long")
        longer = longer.groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        begin = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
        end = level.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("end"))
        level = longer.join(begin, "first").join(end, "second").select(
            "lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "n"
        )
    return found, totals


def _part(first: int, words: int) -> Column:
    """``words`` words of ``phrase``, from number ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first + 1, words), " ")


def collocations(
    docs: DataFrame, min_count: int = 30, absorbed: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Phrases with ``score``: how often they occur (``a``) against their parts (``l``, ``r``).

    Phrases of which ``absorbed`` percent lie inside one longer phrase are left
    out. ``n`` counts all words of the language.
    """
    found, totals = frequent_phrases(docs, min_count, text, lang)
    candidates = found.where("words > 1").withColumnRenamed("n", "a")
    exact = lambda name: F.col(name).cast("decimal(20,0)")

    cuts, inner = F.array(), F.array()
    for words in range(2, LONGEST + 1):
        of_cut = [
            F.struct(F.lit(k).alias("cut"), _part(0, k).alias("left"), _part(k, words - k).alias("right"))
            for k in range(1, words)
        ]
        parts = [_part(k, size) for size in range(2, words) for k in range(words - size + 1)]
        cuts = F.when(F.col("words") == words, F.array(*of_cut)) if words == 2 else F.when(
            F.col("words") == words, F.array(*of_cut)
        ).otherwise(cuts)
        if parts:
            inner = F.when(F.col("words") == words, F.array(*parts)).otherwise(inner)

    scored = (
        candidates.select("lang", "phrase", "a", F.inline(cuts))
        .join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumns({"twice": 2_000_000 * exact("a"), "apart": exact("l") + exact("r")})
        .withColumn("score", F.expr("twice div apart"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    around = (
        candidates.where("words > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    stands_alone = F.col("around").isNull() | (100 * exact("around") < absorbed * exact("a"))
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .where(stands_alone)
        .join(totals, "lang")
        .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    found = collocations(read_table(spark, folder, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where("rank <= 2000")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
