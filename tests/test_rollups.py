"""Fiscal-year totals, facility counting and reports on worked examples."""

import datetime as dt

import pytest

from adpanel.operators.intervals import subpopulation_series
from adpanel.plans import lifecycle_queries
from adpanel.plans.rollup_queries import counted_facilities, year_totals
from adpanel.schema import SCHEMAS


def test_year_totals_take_the_last_release_of_each_year(spark):
    series = spark.createDataFrame([
        ("AAAAAA", dt.date(2024, 9, 2), "a", 1, 90.0),
        ("AAAAAA", dt.date(2024, 9, 16), "b", 1, 120.0),
        ("AAAAAA", dt.date(2024, 10, 14), "c", 1, 50.0),
        ("BBBBBB", dt.date(2024, 9, 2), "a", 2, 10.0),
        ("BBBBBB", dt.date(2024, 9, 16), "b", 2, None),
    ], "detloc string, pull_date date, source_file string, row_idx int, adp double")
    got = {(r.detloc, r.fy): (r.as_of, r.days, r.person_days, r.full_year, r.adp_change) for r in year_totals(series).collect()}
    assert got == {
        ("AAAAAA", "FY24"): (dt.date(2024, 9, 16), 352, 42240.0, True, None),
        ("AAAAAA", "FY25"): (dt.date(2024, 10, 14), 14, 700.0, True, -70.0),
        ("BBBBBB", "FY24"): (dt.date(2024, 9, 2), 338, 3380.0, False, None),
    }


def test_codes_that_share_a_line_count_once(spark):
    day = dt.date(2025, 1, 6)
    series = spark.createDataFrame(
        [("AAAAAA", day, "f", 1, 5.0), ("BBBBBB", day, "f", 1, 5.0), ("CCCCCC", day, "f", 2, 7.0)],
        "detloc string, pull_date date, source_file string, row_idx int, backward_adp double")
    operators = spark.createDataFrame([("BBBBBB", "B", "County", None, None)], SCHEMAS["operators"])
    got = sorted((r.detloc, r.owner, r.backward_adp) for r in counted_facilities(series, operators).collect())
    assert got == [("BBBBBB", "County", 5.0), ("CCCCCC", None, 7.0)]


def test_threat_level_interval(spark):
    rows = spark.createDataFrame(
        [("A", dt.date(2024, 10, 7), "a", 1, 20.0), ("A", dt.date(2024, 10, 21), "b", 1, 27.0)],
        "detloc string, pull_date date, source_file string, row_idx int, threat_1 double")
    got = [r.threat_1_back for r in subpopulation_series(rows, ["threat_1"]).orderBy("pull_date").collect()]
    assert got == pytest.approx([20.0, 30.5])


def _lines(spark, path, dates):
    rows = [(f"f{i}", 1, d, None, name, None, "X", "CA") + (None,) * 18 for i, (name, d) in enumerate(dates)]
    spark.createDataFrame(rows, SCHEMAS["facility_reports"]).write.parquet(f"{path}/facility_reports.parquet")
    for table in ("code_registry", "correction_rules", "operators", "locations", "prior_index"):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{path}/{table}.parquet")


def test_all_names_are_new_when_the_latest_release_precedes_the_cutoff(spark, scratch):
    _lines(spark, scratch, [("A JAIL", dt.date(2023, 8, 7)), ("A JAIL", dt.date(2023, 8, 21)), ("B JAIL", dt.date(2023, 8, 21))])
    assert sorted(r.name for r in lifecycle_queries.new_names(spark, scratch).collect()) == ["A JAIL", "B JAIL"]
