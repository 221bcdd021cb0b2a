"""Worked examples for the comparison, breakdown, split and listing operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpanel.functions import round_half_even
from adpanel.operators import analytics as an

D = dt.date(2025, 1, 6)


def test_peer_means_and_quadrants(spark):
    rows = [(10.0, 300.0), (50.0, 300.0), (10.0, 100.0), (50.0, 100.0), (30.0, 200.0), (None, 500.0)]
    df = spark.createDataFrame(
        [(f"C{i}", D, a, b) for i, (a, b) in enumerate(rows)],
        "detloc string, pull_date date, alos double, backward_adp double",
    )
    peers = an.peer_averages(df).collect()[0]
    assert (peers.na_count, peers.n_used, peers.mean_alos, peers.mean_adp) == (1, 5, 30.0, 200.0)
    q = {r.detloc: r.quadrant for r in an.quadrants(df, an.peer_averages(df)).collect()}
    assert q == {"C0": "Q1", "C1": "Q2", "C2": "Q3", "C3": "Q4", "C4": None}


def test_release_movers_keep_marked_rises(spark):
    pairs = [(100.0, 160.0), (2000.0, 2060.0), (100.0, 150.0), (0.0, 80.0), (300.0, 200.0)]
    pivot = spark.createDataFrame(
        [(f"C{i}", "X", a, b) for i, (a, b) in enumerate(pairs)],
        "detloc string, name string, prev_value double, latest_value double",
    )
    out = an.release_movers(pivot).collect()
    assert [(r.detloc, r.change, r.pct_change) for r in out] == [("C0", 60.0, 60.0)]


def test_release_pivot_drops_renamed_codes(spark):
    d1, d2 = dt.date(2025, 1, 6), dt.date(2025, 1, 20)
    rows = [("A", "Old", d1, 10.0), ("A", "New", d2, 12.0), ("B", "Bee", d1, 5.0), ("B", "Bee", d2, None)]
    df = spark.createDataFrame(rows, "detloc string, name string, pull_date date, backward_adp double")
    out = {(r.detloc, r.name): (r.prev_value, r.latest_value) for r in an.release_pivot(df).collect()}
    assert out == {("B", "Bee"): (5.0, 0.0)}


def test_levels_round_half_even_and_drop_zero(spark):
    df = spark.createDataFrame([("C", 2.5, 3.5, 0.4, 10.0)], "detloc string, a double, b double, c double, d double")
    labels = {"a": "A", "b": "B", "c": "C", "d": "D"}
    rounded = df.select("detloc", *[round_half_even(c, 0).alias(c) for c in labels])
    out = {r["level"]: r["count"] for r in an.unpivot_positive(rounded, ["detloc"], labels, "level").collect()}
    assert out == {"A": 2.0, "B": 4.0, "D": 10.0}


@pytest.mark.parametrize("peak,standard", [(200.0, 200.0), (201.0, 300.0), (300.0, 400.0)])
def test_scale_bounds(spark, peak, standard):
    df = spark.createDataFrame([("C", peak, None)], "detloc string, adp double, backward_adp double")
    r = an.scale_bounds(df).collect()[0]
    assert r.standard == standard
    assert r.mandatory == max(100.0, standard)
    assert r.special == max(300.0, float(round(1.2 * peak / 100) * 100))


def test_scale_bounds_without_data(spark):
    df = spark.createDataFrame([("C", None, None)], "detloc string, adp double, backward_adp double")
    r = an.scale_bounds(df).collect()[0]
    assert (r.standard, r.special, r.mandatory) == (200.0, 300.0, 200.0)


def test_mandatory_split_examples(spark):
    cases = [(100.0, 40.0), (100.0, 130.0), (100.0, None), (0.0, 5.0)]
    total = spark.createDataFrame([(f"C{i}", D, t) for i, (t, _) in enumerate(cases)], "detloc string, pull_date date, total double")
    part = spark.createDataFrame([(f"C{i}", D, p) for i, (_, p) in enumerate(cases)], "detloc string, pull_date date, part double")
    bounds = spark.createDataFrame([], "detloc string, pull_date date, last_date date, fy string")
    out = {r.detloc: (r.mandatory, r.discretionary, r.part_missing) for r in an.mandatory_split(total, part, bounds).collect()}
    assert out == {"C0": (40.0, 60.0, False), "C1": (100.0, 0.0, False), "C2": (100.0, 0.0, True)}


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([("B", 5.0), ("A", 5.0), ("C", 9.0), ("D", 1.0)], "detloc string, v double")
    out = an.top_k(df, 3, [F.desc("v"), F.asc("detloc")]).orderBy("rank").collect()
    assert [(r.rank, r.detloc) for r in out] == [(1, "C"), (2, "A"), (3, "B")]


def test_latest_rows_and_first_by_lineage(spark):
    d1, d2 = dt.date(2025, 1, 6), dt.date(2025, 1, 20)
    df = spark.createDataFrame(
        [("A", d1, "f", 2, 1.0), ("A", d2, "g", 9, 2.0), ("A", d2, "g", 3, 3.0), ("B", d1, "f", 1, 4.0)],
        "detloc string, pull_date date, source_file string, row_idx int, v double",
    )
    assert an.latest_rows(df).count() == 2
    first = {r.detloc: r.v for r in an.first_by_lineage(an.last_date_rows(df), ["detloc"]).collect()}
    assert first == {"A": 3.0, "B": 4.0}
