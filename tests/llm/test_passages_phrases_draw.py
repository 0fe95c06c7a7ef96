"""Repeated passages, collocations and importance resampling against plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from nimbus.llm import collocations, passages, resample, tries

SCHEMA = "doc_id long, text string, lang string, n_words string, phrase string, score string"


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copied passages, few distinct words, odd and repeated rows."""
    draw = random.Random(3)
    common = [" ".join(draw.choices("red green blue dark light Sky sea".split(), k=60)) for _ in range(4)]
    texts = []
    for i in range(60):
        own = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(5, 90))]
        at = draw.randrange(len(own))
        passage = common[i % 4].split()[draw.randrange(20) :]
        texts.append((i, " ".join(own[:at] + passage + own[at:]) + ("." if i % 3 else ", new york\nNew York"), "en" if i % 5 else "de"))
    texts += [
        (100, None, "en"), (101, "", None), (102, " \t\n ", "de"), (103, "x y", None), (104, "a b " * 3_000, "en"),
        (105, "中文 😀 é\xa0ß " * 12, None), (106, common[0], "en"), (106, common[0], "en"), (None, common[1], "en"),
        (107, "\x0b\x0c!?;:", "en"), (108, " ".join(f"u{k}" for k in range(35)), "de"),
    ]
    return texts


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_passages_equal_all_windows_compared(docs, rows, empty):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    windows = collections.Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    expected = []
    for (i, _, _), w in zip(rows, split):
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = passages.remove_passages(docs)
    assert set(found.columns) == {*docs.columns, "kept", "n_removed"}
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in found.collect()) == sorted(expected)
    assert sum(e[2] > 0 for e in expected) > 20 and any(0 < e[2] < e[1] for e in expected)
    assert passages.remove_passages(empty).count() == 0


def _collocations(rows, min_count, absorbed):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    candidates = {c: a for c, a in counts.items() if a >= min_count and len(c[1]) > 1}
    inside = collections.Counter()
    for (lang, phrase), a in candidates.items():
        for size in range(2, len(phrase)):
            for k in range(len(phrase) - size + 1):
                part = (lang, phrase[k : k + size])
                inside[part] = max(inside[part], a)
    found = set()
    for (lang, phrase), a in candidates.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        if 100 * inside[lang, phrase] < absorbed * a:
            found.add((lang, " ".join(phrase), a, l, r, totals[lang], score))
    return found


@pytest.mark.parametrize("in_a_trie", [500_000, 7])
def test_collocations_equal_counting_every_phrase(docs, rows, empty, monkeypatch, in_a_trie):
    """The same with one trie a level and with many."""
    monkeypatch.setattr(collocations, "IN_A_TRIE", in_a_trie)
    found = {tuple(r) for r in collocations.collocations(docs, min_count=4).collect()}
    expected = _collocations(rows, 4, 80)
    assert found == expected and len({p for _, p, *_ in expected if p.count(" ") == 3}) > 5
    assert collocations.collocations(empty).count() == 0


def test_tries_find_exactly_their_strings():
    draw = random.Random(1)
    strings = sorted({bytes(draw.choices(b"ab\x00\xff", k=draw.randrange(1, 7))) for _ in range(500)})
    trie = tries.Trie.build(strings, first=10)
    for number, string in enumerate(strings):
        assert trie.first + trie.accept[trie.follow(string)] == 10 + number
    others = {bytes(draw.choices(b"abc\xff", k=4)) for _ in range(300)} - set(strings)
    assert all(trie.follow(o) == -1 or trie.accept[trie.follow(o)] == -1 for o in others)


def test_draw_equals_plain_arithmetic(spark, docs, rows, empty):
    target = [("red green SKY sea",), (None,), ("w1 w2 w3 1st",)]

    def features(text):
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    corpus = collections.Counter(b for _, text, _ in rows for b in features(text)[1])
    wanted = collections.Counter(b for (text,) in target for b in features(text)[1])
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    scored = []
    for i, text, _ in rows:
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        noise = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        scored.append((i, n_words, len(found), weight, score))
    eligible = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[4], s[0] or -1))
    drawn = [s[0] for s in eligible[: 25 * len(eligible) // 100]]

    gains = resample.gains(resample.bucket_counts(docs), resample.bucket_counts(spark.createDataFrame(target, "text string")))
    result = resample.draw(resample.weigh(docs, gains), percent=25).collect()
    key = lambda s: tuple(-1 if x is None else x for x in s)
    assert sorted(((r["doc_id"], r["n_words"], r["n_features"], r["weight"], r["score"]) for r in result), key=key) == sorted(scored, key=key)
    assert [r["doc_id"] for r in sorted((r for r in result if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in result if r["rank"]) == list(range(1, len(drawn) + 1))
    assert resample.draw(resample.weigh(empty, gains), percent=25).count() == 0
    no_target = resample.gains(resample.bucket_counts(docs), resample.bucket_counts(empty))
    assert resample.weigh(docs.where(F.col("text").isNull()), no_target).first()["weight"] == 0
