"""All stages on small texts made up for the tests, odd rows included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _prose(seed: int, n_words: int) -> str:
    """Words of random letters: texts of different seeds have nothing in common."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(n_words))


def _store(spark, folder, rows, items) -> str:
    docs = [(i, t, "en", None, len(t or ""), "clashes") for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_acts_and_clean_documents_stay(spark, tmp_path):
    shared, item = _prose(1, 60), _prose(2, 40)
    clean = {i: _prose(100 + i, 150) for i in range(1, 9)}
    rows = [
        *clean.items(),
        (20, clean[1]),  # a copy
        (21, clean[2].replace(clean[2].split()[70], "changed")),  # an edited copy
        (30, f"{_prose(30, 80)} {shared}"),
        (31, f"{_prose(31, 80)} {shared}"),  # repeats a passage of the row above
        (40, f"{_prose(40, 60)} {item} {_prose(41, 60)}"),  # has a benchmark item
        (50, "# % & ! " * 60), (51, None), (52, ""), (53, "two words"),
        (3, clean[3]),  # a repeated row
        (None, _prose(60, 100)),
    ]
    folder = _store(spark, tmp_path, rows, [(1, item), (2, None), (3, "")])
    found = corpus_pipeline.run(spark, folder)
    ids = [r["doc_id"] for r in found.collect()]
    assert set(ids) == {*clean, 30, 31, None}


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    folder = _store(spark, tmp_path, [(i, _prose(i, 50)) for i in range(3)], [(1, _prose(9, 40))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.mark.parametrize("items", [[], [(1, "an item of the benchmark")]])
def test_empty_tables_pass_through(spark, tmp_path, items):
    assert corpus_pipeline.run(spark, _store(spark, tmp_path, [], items)).count() == 0
