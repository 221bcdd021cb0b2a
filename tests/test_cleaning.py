"""Removing copies of stored lines: only lines that have copies may move between tasks."""

import pytest

from adpanel.operators import cleaning

ROWS = [("a", 1, 2.0), ("a", 1, 2.0), ("b", 1, 2.0), ("b", 2, None), (None, 2, None), (None, 2, None), ("c", 3, 0.0), ("c", 3, -0.0)]


@pytest.mark.parametrize("most", [1000, 0])
def test_copies_count_once(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MAX_REPEATED", most)
    lines = spark.createDataFrame(ROWS, "file string, n int, adp double").repartition(3)
    assert sorted(map(str, cleaning.distinct_lines(lines).collect())) == sorted(map(str, lines.distinct().collect()))
    kept = cleaning.distinct_content(lines, ["file"]).select("file", "n", "adp").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([("a", 1, 2.0), (None, 2, None), ("c", 3, 0.0)], key=str)


def test_lines_without_copies_are_not_shuffled(spark):
    lines = spark.createDataFrame(ROWS, "file string, n int, adp double")
    once, repeated = cleaning.split_repeated(lines, lines.columns)
    assert sorted(map(tuple, once.collect())) == [("b", 1, 2.0), ("b", 2, None)]
    assert repeated.count() == 6
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
