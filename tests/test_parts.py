"""Tables kept in parts, and what is built on them; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from bazaar.sources import parts
from bazaar.sources.parts import current, read_parts, replace_parts

SCHEMA = "p int, v int"
DAY = dt.datetime(2026, 11, 1, 12)


def test_only_named_parts_are_replaced(spark, scratch):
    assert read_parts(spark, scratch, SCHEMA).count() == 0
    replace_parts(spark.createDataFrame([(1, 1), (1, 2), (2, 3)], SCHEMA), scratch, "p", {"note": "a"})
    first = current(spark, scratch)
    replace_parts(spark.createDataFrame([(2, 4), (3, 5)], SCHEMA), scratch, "p")
    second = current(spark, scratch)
    assert sorted(map(tuple, read_parts(spark, scratch, SCHEMA).collect())) == [(1, 1), (1, 2), (2, 4), (3, 5)]
    assert second.parts["1"] == first.parts["1"] and second.notes == {"note": "a"}
    assert [r.v for r in read_parts(spark, scratch, SCHEMA, [2], first).collect()] == [3]


def test_interrupted_replacement_changes_nothing(spark, scratch, monkeypatch):
    replace_parts(spark.createDataFrame([(1, 1)], SCHEMA), scratch, "p")

    def dies(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(parts, "Version", dies)  # after the new folders are written, before the version is
        with pytest.raises(KeyboardInterrupt):
            replace_parts(spark.createDataFrame([(1, 2)], SCHEMA), scratch, "p")
    os.makedirs(os.path.join(scratch, parts.VERSIONS, "version=2"))  # a version begun and never completed
    assert [r.v for r in read_parts(spark, scratch, SCHEMA).collect()] == [1]
    replace_parts(spark.createDataFrame([(1, 3)], SCHEMA), scratch, "p")
    assert [r.v for r in read_parts(spark, scratch, SCHEMA).collect()] == [3]
