"""Counts, shards and token counts against slow plain versions, on texts made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from nimbus.llm import quality, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Few different words, so that lines and windows repeat; odd texts besides."""
    draw = random.Random(5)
    made = ["".join(draw.choice(["a ", "b ", "cé ", "# ", "\n", "\t", "<d> ", "😀 "]) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    lines = ["\n".join(draw.choice(["one line", "another", " ", "", "a third line"]) for _ in range(12)) for _ in range(50)]
    return [None, "", " \n ", "word", "x " * 3000, "long" * 5000, *made, *lines]


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(n - 1 for n in lines.values()), len(repeated),
    )


def test_quality_counts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r["doc_id"]: tuple(r[n] for n in names) for r in quality.measure(docs).select("doc_id", *names).collect()}
    assert found == {i: _counts(t) for i, t in enumerate(texts)}


def test_shards_hold_near_equal_bytes(spark, tmp_path):
    draw = random.Random(6)
    rows = [(i, "w" * draw.randint(0, 400)) for i in range(4000)] + [(5000 + i, "one copy of many " * 9) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = shards.document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(t) + 1 for i, t in rows}
    held, slots = Counter(), defaultdict(list)
    for r in found:
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(held) == set(range(16))
    assert max(held.values()) < 1.1 * sum(held.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
