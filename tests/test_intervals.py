"""Interval estimation on a worked series of one facility.

The reported averages are invented; each row's three breakdowns sum to the
reported value and the mandatory figure equals it.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpanel.functions import fiscal_day
from adpanel.operators import intervals

D = dt.date
# (date, reported average); None is an all-blank row.
SERIES = [
    (D(2024, 9, 2), 100.0),
    (D(2024, 9, 16), 101.0),
    (D(2024, 10, 7), 120.0),
    (D(2024, 10, 21), 130.0),
    (D(2024, 11, 4), 78.0),
    (D(2024, 11, 18), None),
    (D(2024, 12, 2), 90.0),
    (D(2024, 12, 16), 92.0),
]


def _rows(spark, series=SERIES, code="AB"):
    data = [(code, d, "f.xlsx", i, v) for i, (d, v) in enumerate(series)]
    return spark.createDataFrame(data, "detloc string, pull_date date, source_file string, row_idx int, adp double")


def _by_date(df, col):
    return {r.pull_date: r[col] for r in df.collect()}


def test_total_backward_and_central(spark):
    out = intervals.total_series(_rows(spark), "adp")
    back = _by_date(out, "backward_adp")
    central = _by_date(out, "central_adp")
    assert back[D(2024, 9, 2)] == 100.0  # first row
    assert back[D(2024, 9, 16)] == pytest.approx(125.142857, abs=1e-6)
    assert back[D(2024, 10, 7)] == 120.0  # fiscal reset falls back
    assert back[D(2024, 10, 21)] == pytest.approx(135.0)  # day 21 at 130 after day 7 at 120
    assert back[D(2024, 11, 4)] == 78.0  # zero flow falls back
    assert back[D(2024, 11, 18)] is None  # blank row
    assert back[D(2024, 12, 2)] == 90.0  # previous cumulative missing
    assert back[D(2024, 12, 16)] == pytest.approx(101.0)
    assert central[D(2024, 9, 2)] is None
    assert central[D(2024, 9, 16)] == pytest.approx(-941.714286, abs=1e-6)
    assert central[D(2024, 10, 7)] == pytest.approx(-937.771429, abs=1e-6)
    assert central[D(2024, 10, 21)] == pytest.approx(67.5)
    assert central[D(2024, 11, 4)] is None
    assert central[D(2024, 12, 16)] is None


def test_missed_fiscal_reset_is_differenced(spark):
    series = [(D(2024, 9, 16), 1.0), (D(2024, 10, 7), 100.0)]
    out = intervals.total_series(_rows(spark, series), "adp", diagnostics=True)
    back = _by_date(out, "backward_adp")
    assert back[D(2024, 10, 7)] == pytest.approx(348 / 21)
    reasons = {r.pull_date: r.reason for r in out.withColumn("reason", intervals.fallback_reason(out)).collect()}
    assert reasons == {D(2024, 9, 16): "first_row", D(2024, 10, 7): None}


def test_fallback_reasons(spark):
    out = intervals.total_series(_rows(spark), "adp", diagnostics=True)
    reasons = {r.pull_date: r.reason for r in out.withColumn("reason", intervals.fallback_reason(out)).collect()}
    assert reasons[D(2024, 9, 2)] == "first_row"
    assert reasons[D(2024, 9, 16)] is None
    assert reasons[D(2024, 10, 7)] == "fiscal_reset"
    assert reasons[D(2024, 11, 4)] == "zero_flow"
    assert reasons[D(2024, 11, 18)] == "missing_value"
    assert reasons[D(2024, 12, 2)] == "missing_value"


def test_same_date_rows_fall_back(spark):
    series = [(D(2024, 10, 7), 120.0), (D(2024, 10, 21), 130.0), (D(2024, 10, 21), 140.0)]
    out = intervals.total_series(_rows(spark, series), "adp", diagnostics=True)
    rows = sorted(out.collect(), key=lambda r: r.row_idx)
    assert rows[2].backward_adp == 140.0
    assert rows[1].central_adp is None or rows[2].central_adp is None


def test_subpopulation_blank_counts_as_zero(spark):
    out = intervals.subpopulation_series(_rows(spark), ["adp"])
    back = _by_date(out, "adp_back")
    assert back[D(2024, 11, 18)] == 0.0
    assert back[D(2024, 12, 2)] == pytest.approx(405.0)  # 5670 / 14 after a blank row
    assert back[D(2024, 9, 16)] == pytest.approx(125.142857, abs=1e-6)


def test_mandatory_central_fallback(spark):
    rows = _rows(spark).withColumn("mandatory", F.col("adp"))
    out = intervals.mandatory_series(rows, ("adp", "mandatory"))
    mc = _by_date(out, "mandatory_central")
    ac = _by_date(out, "adp_central")
    assert mc[D(2024, 9, 2)] == 100.0  # first row takes its own value
    assert mc[D(2024, 9, 16)] == 101.0  # negative central takes its own value
    assert mc[D(2024, 10, 21)] == pytest.approx(67.5)
    assert ac[D(2024, 10, 21)] == pytest.approx(67.5)
    assert ac[D(2024, 9, 16)] is None


def test_rates_recover_true_interval_means(spark):
    """Build year-to-date averages from known daily counts; each backward
    rate must equal the true mean over its interval."""
    import random

    rnd = random.Random(7)
    start = D(2024, 10, 1)
    daily = [rnd.randint(1, 50) for _ in range(200)]
    dates = [start + dt.timedelta(days=13 + 14 * k) for k in range(13)]
    series = []
    for d in dates:
        n = (d - start).days + 1
        series.append((d, sum(daily[:n]) / n))
    out = intervals.total_series(_rows(spark, series), "adp")
    back = _by_date(out, "backward_adp")
    for prev, cur in zip(dates, dates[1:]):
        a, b = (prev - start).days + 1, (cur - start).days + 1
        truth = sum(daily[a:b]) / (b - a)
        assert back[cur] == pytest.approx(truth, rel=1e-9)


def test_one_window_for_all_measures(spark):
    out = intervals.subpopulation_series(_rows(spark).withColumn("level_a", F.col("adp")), ["adp", "level_a"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(detloc") == 1


def test_fiscal_day_matches_series(spark):
    out = intervals.total_series(_rows(spark), "adp")
    days = {r.pull_date: r.fiscal_year_day for r in out.select("pull_date", "fiscal_year_day").collect()}
    assert days[D(2024, 10, 21)] == 21 and days[D(2024, 9, 2)] == 338
    assert out.select(fiscal_day(F.lit(D(2024, 9, 30)))).first()[0] == 366


def test_first_row_of_each_date(spark):
    days = [dt.date(2025, 1, 6), dt.date(2025, 1, 6), dt.date(2025, 1, 20)]
    rows = spark.createDataFrame([("A", d, "f", i, 10.0) for i, d in enumerate(days)] + [("B", days[0], "f", 9, None)],
                                 "detloc string, pull_date date, source_file string, row_idx int, adp double")
    first = intervals.first_of_date(intervals.total_series(rows, diagnostics=True))
    assert sorted(r.row_idx for r in first.collect()) == [0, 2, 9]
