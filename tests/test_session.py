import os

import pytest

from nimbus.session import passing_tables, write_and_read


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file:"))


def test_passing_tables_go_and_lasting_ones_stay(spark):
    before = write_and_read(spark.range(3), "before")
    with passing_tables():
        passing = write_and_read(spark.range(4), "passing")
        gone = _folder(passing)
        assert passing.count() == 4
        kept = write_and_read(passing.where("id > 1"), "kept", lasting=True)
    assert not os.path.exists(gone)
    assert kept.count() == 2
    assert before.count() == 3


def test_passing_tables_go_after_an_error(spark):
    with pytest.raises(ValueError):
        with passing_tables():
            gone = _folder(write_and_read(spark.range(1), "passing"))
            raise ValueError
    assert not os.path.exists(gone)
    assert write_and_read(spark.range(2), "after").count() == 2
