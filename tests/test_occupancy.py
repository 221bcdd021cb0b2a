"""Worked examples for population by month, unused beds, changes and reporting stretches."""

import datetime as dt

import pytest

from adpanel.plans import occupancy_queries as occupancy


def _series(spark, rows):
    """Made-up estimates ``(code, date, value)``."""
    return spark.createDataFrame([(c, dt.date.fromisoformat(d), "f", 1, v) for c, d, v in rows],
                                 "detloc string, pull_date date, source_file string, row_idx int, backward_adp double")


def test_months_share_the_days_of_an_interval(spark):
    series = _series(spark, [("A", "2025-01-20", 100.0), ("A", "2025-02-03", 130.0), ("A", "2025-02-10", None), ("B", "2024-02-29", 10.0)])
    found = {(r.detloc, r.month.isoformat()): (r.days, r.person_days, r.population, r.complete)
             for r in occupancy.by_month(occupancy.with_days(series)).collect()}
    assert found == {("A", "2025-01-01"): (25, 2830.0, 113.2, False), ("A", "2025-02-01"): (3, 390.0, 130.0, False),
                     ("B", "2024-02-01"): (14, 140.0, 10.0, False)}


def test_newest_change_against_earlier_ones(spark):
    days = ["2025-01-06", "2025-01-20", "2025-02-03", "2025-02-17"]
    series = _series(spark, [*(("A", d, v) for d, v in zip(days, (100.0, 104.0, 98.0, 128.0))), ("B", days[3], 5.0), ("C", days[0], 1.0),
                             ("D", days[2], 4.0), ("D", days[3], None)])
    found = {r.detloc: (r.population, r.previous, r.typical_change, r.ratio) for r in occupancy.newest_changes(series).collect()}
    assert found == {"A": (128.0, 98.0, 5.0, 6.0), "B": (5.0, None, None, None)}


def test_missing_one_release_ends_a_stretch(spark):
    days = ["2025-01-06", "2025-01-20", "2025-02-03", "2025-02-17"]
    lines = _series(spark, [("A", days[0], 1.0), ("A", days[0], 2.0), ("A", days[2], 1.0), ("A", days[3], 1.0), ("B", days[0], 1.0), (None, days[1], 1.0)])
    found = sorted((r.detloc, r.stretch, r.first_date.isoformat(), r.last_date.isoformat(), r.releases, r.closed_by and r.closed_by.isoformat(), r.away_days)
                   for r in occupancy.stretches(lines).collect())
    assert found == [("A", 1, days[0], days[0], 1, days[1], None), ("A", 2, days[2], days[3], 2, None, 28), ("B", 1, days[0], days[0], 1, days[1], None)]


@pytest.mark.parametrize("size", ["sf0.001"])
def test_unused_beds_never_exceed_the_guarantee(spark, data_root, size):
    for r in occupancy.unused_guaranteed_beds(spark, f"{data_root}/{size}").collect():
        assert 0 <= r.unused_days <= r.guaranteed_days and r.unused_share == r.unused_days / r.guaranteed_days
