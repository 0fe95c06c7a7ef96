"""Corpus operators against plain Python, on small texts made up for the tests."""

import collections
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from nimbus.llm import chat, decontaminate, hashing, language, neardup, pieces, quality, repeats, shards, tokencount, warc
from nimbus.session import new_folder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, n_words string, size string"
STORY = " ".join(f"word{i} tale{i * 7 % 31}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty, repeated, very long, no words; columns that clash with results."""
    texts = [
        (1, STORY), (2, STORY), (3, STORY.replace("word3 ", "other ")), (4, None), (5, ""), (6, "  \n\t "),
        (7, "one two"), (8, "é" * 80 + " " + STORY[40:400]), (9, "# % & " * 40), (10, "long text " * 50_000),
        (11, "中文 😀 test"), (None, "no id"), (11, "中文 😀 test"),
    ]
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_and_empty_table(docs, empty):
    rows = {r["doc_id"]: r for r in quality.score(docs).collect()}
    assert (rows[1]["n_words"], rows[1]["kept"], rows[1]["base_failed"]) == (120, True, False)
    assert (rows[4]["n_words"], rows[4]["kept"]) == (0, False)
    assert rows[10]["n_repeat_words"] == 100_000 and rows[10]["base_failed"]
    assert rows[9]["n_symbols"] == 120
    assert quality.score(empty).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_near_duplicates(docs, empty):
    classes = neardup.near_duplicate_classes(docs)
    assert classes.columns == ["doc_id", "class_id"]
    found = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert found[1] == found[2] == found[3] == 1
    assert found[4] == found[5] == 4 and found[7] == 7 and found[10] == 10 and None not in found
    assert neardup.near_duplicate_classes(empty).count() == 0


def test_edited_copies_are_grouped_like_by_brute_force(spark):
    """Copies with one to six changed words: some are similar only to the original."""
    texts = {}
    for i in range(40):
        words = STORY.split()
        for k in range(1 + i % 6):
            words[(i * 13 + k * 19) % len(words)] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    texts[40] = STORY
    bags = {i: collections.Counter(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts.items()}
    expected = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                old, new = sorted((expected[a], expected[b]), reverse=True)
                expected = {i: new if c == old else c for i, c in expected.items()}
    rows = neardup.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == expected
    assert 1 < len(set(expected.values())) < 40


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    other = " ".join(f"apart{i}" for i in range(40))
    rows = [(1, STORY), (2, STORY), (2, other), (3, other + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = neardup.near_duplicate_classes(docs)
    assert sorted(r["doc_id"] for r in classes.collect()) == [1, 2, 3]
    kept = [r["text"] for r in neardup.keep_one_of_each(docs).collect()]
    assert STORY in kept and any(t.startswith("apart0 ") for t in kept)


def test_columns_named_like_helpers_survive_the_removal_of_repeats(spark):
    docs = spark.createDataFrame([(1, STORY, "a", "b"), (2, STORY, "c", "d")], "doc_id long, text string, _id string, id string")
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r["_id"], r["id"], bytes(r["kept"]).decode()) for r in rows] == [("a", "b", STORY), ("c", "d", "")]


def test_repeated_strings_are_removed(docs, empty):
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs, whole_characters=False).collect()}
    seen, expected = set(), {}
    for i, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.where("doc_id IS NOT NULL").collect()}):
        data, gone, end = text.encode(), set(), 0
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(max(at, end), at + 100))
                end = at + 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {i: bytes(r["kept"]) for i, r in rows.items() if i is not None} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_shards_are_whole_and_gapless(docs, empty):
    rows = shards.shard_by_bytes(docs, 3).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_by_bytes(empty, 3).count() == 0


def test_pieces_equal_the_library(docs, empty):
    model = pieces.PieceModel(MODEL).model
    for r in pieces.encode_documents(docs, MODEL).collect():
        assert r["token_ids"] == (None if r["text"] is None else model.encode(r["text"])) and r["exact"]
    assert pieces.encode_documents(empty, MODEL).count() == 0


def test_long_texts_without_spaces_are_encoded_like_by_the_library(spark, monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY", 5)
    texts = ["中文字符和日本語のテキスト" * 40, "aaaa" * 300, "x" + "ab1" * 200 + "é😀" * 50, "thequickbrownfox" * 60] * 3
    model = pieces.PieceModel(MODEL)
    for r in pieces.encode_documents(spark.createDataFrame([(t,) for t in texts], "text string"), MODEL).collect():
        assert r["token_ids"] == model.model.encode(r["text"]) and r["exact"]


@pytest.mark.parametrize("wanted", [4, 8, 12, 16])
def test_suffixes_are_sorted_by_their_first_characters(wanted):
    text = [*np.random.default_rng(5).integers(0, 3, 3000).tolist(), *[1, 2] * 40, 0]
    key = np.array([int("".join(map(str, (text[i : i + 4] + [0] * 4)[:4]))) for i in range(len(text))])
    order = pieces.suffix_order(key, 4, wanted).tolist()
    starts = [(text[i : i + wanted] + [0] * wanted)[:wanted] for i in order]
    assert starts == sorted(starts) and sorted(order) == list(range(len(text)))


def test_token_counts_equal_greedy_matching():
    first, inner = {"un", "a", "able", "affa"}, {"a", "ff", "able", "b", "aff", "ab"}
    automaton = tokencount.Automaton(first, inner)

    def greedy(word):
        at, n = 0, 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in (inner if at else first)]
            if not ends:
                return 1
            at, n = ends[0], n + 1
        return n

    for word in ("unaffable", "unable", "a", "ab", "affab", "zz", "unz", "affabl", "unaab"):
        assert automaton.count(word) == greedy(word), word


def test_languages_are_learned(spark, empty):
    made_up = [(i, f"{'the and of' if i % 2 else 'der und die'} {i}", "en" if i % 2 else "de") for i in range(200)]
    df = spark.createDataFrame([*made_up, (900, None, "en"), (901, "123", "de")], "doc_id long, text string, lang string")
    model = language.learn(df, "text", "lang", "doc_id")
    found = {r["doc_id"]: r["p"]["lang"] for r in df.select("doc_id", language.identify(spark, model, F.col("text")).alias("p")).collect()}
    assert all(found[i] == lang for i, _, lang in made_up) and found[900] == found[901] == "und"
    assert language.learn(empty, "text", "lang", "doc_id").predict("text") == ("und", 0.0)
    assert model.predict("½ ² Ⅳ 12_")[0] == "und" and model.predict("½ a")[0] != "und"


def test_languages_with_very_many_rows_are_still_drawn():
    assert language.slots_drawn(500, 400) == language.SLOTS
    for n in (10**6, 6 * 10**8, 10**12):
        assert language.slots_drawn(500, n) / language.SLOTS == pytest.approx(500 / n, rel=1e-3)


def test_benchmark_items_are_found_reworded(spark, docs, empty):
    item = " ".join(f"quest{i}" for i in range(30))
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, "x")], "item_id long, text string")
    reworded = STORY + " " + item.replace("quest5 ", "").replace("quest11", "changed").upper() + " " + STORY
    more = docs.union(spark.createDataFrame([(50, reworded, "en", "x", "y")], SCHEMA))
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(more, benchmark).collect()}
    assert kept == {r["doc_id"] for r in docs.collect()}
    assert decontaminate.drop_contaminated(empty, benchmark).count() == 0


def test_benchmark_items_are_found_in_every_document(spark):
    """Neither an item's own frequency nor rare words around it hide a copy."""
    item = "how many legs do nine spiders have if two of them lost one"
    around = lambda i: " ".join(f"rare{i}x{k}" for k in range(40))
    texts = [(i, f"{around(i)} {item} {around(-i)}") for i in range(1, 30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, around(5))], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs.where("doc_id = 7"), benchmark).count() == 0


def test_every_passage_of_a_large_benchmark_is_kept_whole():
    """Common words make up the last item; hundreds of longer ones must not crowd it out."""
    weights = np.full(decontaminate.BUCKETS, 9000, np.float32)
    items = [" ".join(f"item{i}w{k}" for k in range(60)).encode() for i in range(200)] + [b"what is the name of this"]
    weights[decontaminate._bucket(hashing.words(items[-1:])[3])] = 1
    spaces = list(decontaminate.factorise(list(range(201)), items, weights))
    assert sum(len(s.passages) for s in spaces) == 601
    found = decontaminate.find_items(items, weights, spaces)
    assert [[hit["item_id"] for hit in hits] for hits in found] == [[i] for i in range(201)]
    assert all(hit["cosine"] > 0.99 for hits in found for hit in hits)


def test_benchmark_is_searched_one_block_at_a_time(spark, monkeypatch):
    items = [" ".join(f"item{i}w{k}" for k in range(20)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"{STORY} {t}") for i, t in enumerate(items)] + [(99, STORY)], "doc_id long, text string")
    held, search = [], decontaminate._search

    def watched(weights, spaces):
        assert not any(os.path.exists(earlier._path) for earlier in held)
        held.append(spaces)
        return search(weights, spaces)

    monkeypatch.setattr(decontaminate, "_search", watched)
    monkeypatch.setattr(decontaminate, "GROUP", 3)
    monkeypatch.setattr(decontaminate, "SEARCHED", 1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [99]
    assert len(held) > 1


def test_chat_text_reads_back(spark):
    # Texts made up to look like the template's own marks.
    tricky = r"\### assistant: </turn> #### \\ : <\/turn>"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, None, None)]
    found = {r["conv_id"]: r for r in chat.formatted_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    told = f"user\n{tricky}\nassistant\n{tricky}\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest()
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)


def test_chat_roles_of_any_length_read_back(spark):
    # A role made up to be far longer than any real one.
    role = "a\\:b" * 20_000
    rows = spark.createDataFrame([(1, 0, role, "hello")], "conv_id long, turn int, role string, text string")
    told = hashlib.sha256(f"{role}\nhello\n".encode()).hexdigest()
    assert chat.formatted_digests(rows).first()["turns_sha256"] == told


def test_archive_keeps_large_ids_and_repeated_rows(spark):
    big = 2**60
    rows = [(big + 1, "http://a.org/", "same"), (big + 3, "http://a.org/", "same"), (big + 3, "http://a.org/", "same"), (None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_records(warc.write_archive(pages, new_folder(spark, "warc"))).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found) == [
        (0, "response", None), (big + 1, "revisit", big + 3), (big + 3, "response", None), (big + 3, "response", None)
    ]


def test_archive_gives_records_back(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/x", "same"), (2, "http://b.a.org/", "same"), (3, None, None)], "page_id long, url string, html string"
    )
    archive = warc.write_archive(pages, new_folder(spark, "warc"))
    rows = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_records(archive).collect()}
    assert rows == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("response", None, 0)}
    assert warc.find(archive, "http://b.a.org/")[0][2] == b"same" and warc.find(archive, "http://c.org/") == []
    assert warc.read_records(warc.write_archive(pages.limit(0), new_folder(spark, "warc"))).count() == 0


def test_archive_with_a_changed_payload_is_refused(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "whole page")], "page_id long, url string, html string")
    archive = warc.write_archive(pages, new_folder(spark, "warc"))
    system, path = warc._open(archive.folder)
    file = next(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".warc.gz"))
    stored = system.open_input_file(file).read()
    # A well-formed record, made up for the test, whose payload is not the one its header describes.
    changed = zlib.compress(zlib.decompress(stored, wbits=31).replace(b"whole page", b"whale page"), 3, wbits=31)
    assert len(changed) <= len(stored)
    with system.open_output_stream(file, compression=None) as out:
        out.write(changed)
    with pytest.raises(Exception, match="Damaged record"):
        warc.read_records(archive).collect()
