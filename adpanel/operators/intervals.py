"""Interval averages recovered from year-to-date averages.

A release reports, per facility, the average daily population since the
start of the fiscal year.  Multiplying by the fiscal day gives cumulative
person-days; differencing consecutive releases of one facility and dividing
by the days between them gives the average over that interval:

    cumulative(t) = average(t) * fiscal_day(t)
    backward(t)   = (cumulative(t) - cumulative(prev)) / (t - prev)
    central(t)    = (cumulative(next) - cumulative(prev)) / (next - prev)

A fiscal reset, a repeated date, a missing value or a zero or negative flow
makes the rate unusable; the backward estimate then falls back to the
reported average.  Three presets differ in how they treat blanks and
fallbacks (see ``total_series``, ``subpopulation_series`` and
``mandatory_series``).

All rates of one facility come from one window over
``partitionBy(code).orderBy(pull_date, source_file, row_idx)``: one shuffle
by code and one sort, however many measures are estimated.  A code has one
row per release (a few dozen a year), so window partitions stay small no
matter how many facilities there are; rows without a code are removed
before the window, so no catch-all null group forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import fiscal_day, fiscal_label, fiscal_start

# A rate at or below this is treated as no flow and falls back to the
# reported average (floating-point noise of a zero difference lands near 0).
ZERO_TOLERANCE = 1e-9

SERIES_ORDER = ["pull_date", "source_file", "row_idx"]


def series_window(key: str = "detloc", order: Sequence[str] = SERIES_ORDER):
    return Window.partitionBy(key).orderBy(*order)


def _backward(value: Column, cum: Column, prev_cum: Column, days: Column, first: Column,
              first_diff_zero: bool) -> tuple[Column, Column]:
    diff = cum - prev_cum
    if first_diff_zero:
        diff = F.when(first, F.lit(0.0)).otherwise(diff)
    rate = F.try_divide(diff, days)
    return rate, F.when(rate > ZERO_TOLERANCE, rate).otherwise(value)


def total_series(rows: DataFrame, adp_col: str = "adp", key: str = "detloc",
                 diagnostics: bool = False) -> DataFrame:
    """Backward and central interval averages of the total population.

    ``rows`` holds one row per kept line with ``key``, ``pull_date``,
    ``source_file``, ``row_idx`` and the reported average in ``adp_col``
    (null for a line without breakdowns).  Adds ``fiscal_year_day``,
    ``cumulative``, ``back_days``, ``diff_lag`` (0 on a code's first row),
    ``backward_adp`` and ``central_adp``.  The central estimate keeps
    negative values and is null at either end of a code's series, when a
    neighbour is null, or over a zero-day span.

    With ``diagnostics`` the previous row's date, cumulative and fiscal
    start and the raw ``rate`` are kept for findings."""
    w = series_window(key)
    df = rows.withColumn("fiscal_year_day", fiscal_day("pull_date"))
    df = df.withColumn("cumulative", F.col(adp_col) * F.col("fiscal_year_day"))
    prev_date = F.lag("pull_date").over(w)
    next_date = F.lead("pull_date").over(w)
    prev_cum = F.lag("cumulative").over(w)
    next_cum = F.lead("cumulative").over(w)
    df = df.withColumns(
        {
            "__prev_date": prev_date,
            "__next_date": next_date,
            "__prev_cum": prev_cum,
            "__next_cum": next_cum,
        }
    )
    first = F.col("__prev_date").isNull()
    df = df.withColumn("back_days", F.datediff("pull_date", "__prev_date"))
    df = df.withColumn(
        "diff_lag",
        F.when(first, F.lit(0.0)).otherwise(F.col("cumulative") - F.col("__prev_cum")),
    )
    rate = F.try_divide(F.col("diff_lag"), F.col("back_days"))
    df = df.withColumn("rate", rate)
    df = df.withColumn(
        "backward_adp",
        F.when(F.col("rate") > ZERO_TOLERANCE, F.col("rate")).otherwise(F.col(adp_col)),
    )
    df = df.withColumn(
        "central_adp",
        F.try_divide(
            F.col("__next_cum") - F.col("__prev_cum"),
            F.datediff("__next_date", "__prev_date"),
        ),
    )
    if diagnostics:
        df = df.withColumns(
            {
                "prev_date": F.col("__prev_date"),
                "prev_cumulative": F.col("__prev_cum"),
                "prev_fiscal_start": fiscal_start("__prev_date"),
            }
        )
        return df.drop("__prev_date", "__next_date", "__prev_cum", "__next_cum")
    return df.drop("__prev_date", "__next_date", "__prev_cum", "__next_cum", "rate")


def first_of_date(series: DataFrame) -> DataFrame:
    """The first row by lineage of each code and date of a series built with
    ``diagnostics=True``: the row before it has another date.  Nothing is shuffled."""
    return series.where(~F.col("prev_date").eqNullSafe(F.col("pull_date")))


def fallback_reason(series: DataFrame) -> Column:
    """Why a total-series row did not use its computed rate, or null.

    Needs a series built with ``diagnostics=True``."""
    return (
        F.when(F.col("rate") > ZERO_TOLERANCE, F.lit(None).cast("string"))
        .when(F.col("prev_date").isNull(), F.lit("first_row"))
        .when(F.col("prev_date") == F.col("pull_date"), F.lit("same_date"))
        .when(F.col("cumulative").isNull() | F.col("prev_cumulative").isNull(), F.lit("missing_value"))
        .when(fiscal_start("pull_date") != F.col("prev_fiscal_start"), F.lit("fiscal_reset"))
        .when(F.abs(F.col("rate")) <= ZERO_TOLERANCE, F.lit("zero_flow"))
        .otherwise(F.lit("negative_flow"))
    )


def subpopulation_series(rows: DataFrame, measures: Sequence[str], key: str = "detloc") -> DataFrame:
    """Backward interval averages for several measures at once.

    Each measure counts a null as 0.  ``<measure>_back`` is the rate over
    the interval when it is above the tolerance, else the row's own value
    (first row, repeated date, zero or negative flow).  All measures share
    one window, so Spark plans a single exchange and sort."""
    w = series_window(key)
    day = fiscal_day("pull_date")
    days = F.datediff(F.col("pull_date"), F.lag("pull_date").over(w))
    out = {}
    for m in measures:
        value = F.coalesce(F.col(m), F.lit(0.0))
        cum = value * day
        prev_cum = F.lag(cum).over(w)
        rate = F.try_divide(cum - prev_cum, days)
        out[f"{m}_back"] = F.when(rate > ZERO_TOLERANCE, rate).otherwise(value)
    return rows.withColumns(out)


def mandatory_series(rows: DataFrame, measures: Sequence[str] = ("adp", "mandatory"),
                     key: str = "detloc", reported_fallback: Sequence[str] = ("mandatory",)) -> DataFrame:
    """Backward and central interval averages for the mandatory series.

    Values count a null as 0 and are written back to their column.  Backward
    values as in ``subpopulation_series``.  The central value is
    ``(max(diff_back, 0 -> null if negative) + diff_forward) / (next - prev)``,
    null at either end.  Measures in ``reported_fallback`` take their own
    value when the central value is null or negative; the others are null
    then."""
    w = series_window(key)
    day = fiscal_day("pull_date")
    prev_date = F.lag("pull_date").over(w)
    next_date = F.lead("pull_date").over(w)
    days_back = F.datediff(F.col("pull_date"), prev_date)
    span = F.datediff(next_date, prev_date)
    out = {}
    for m in measures:
        value = F.coalesce(F.col(m), F.lit(0.0))
        cum = value * day
        prev_cum = F.lag(cum).over(w)
        next_cum = F.lead(cum).over(w)
        rate = F.try_divide(cum - prev_cum, days_back)
        back = F.when(rate > ZERO_TOLERANCE, rate).otherwise(value)
        diff_back = cum - prev_cum
        diff_back = F.when(diff_back >= 0, diff_back)
        central = F.try_divide(diff_back + (next_cum - cum), span)
        kept = F.when(central >= 0, central)
        if m in reported_fallback:
            kept = F.coalesce(kept, value)
        out[m] = value
        out[f"{m}_back"] = back
        out[f"{m}_central"] = kept
    return rows.withColumns(out)


def interval_bounds(series: DataFrame, latest: DataFrame, start_overrides: dict, end_overrides: dict,
                    key: str = "detloc", default_days: int = 14) -> DataFrame:
    """Start and end date of the interval each (code, date) stands for.

    Start: the code's previous distinct date, else 14 days before.  End: the
    code's next distinct date, else 14 days after ``latest`` (a one-row
    frame with the series' greatest date as ``max_date``).  Fixed per-date
    overrides win over both.  Adds the fiscal label ``fy``."""
    from adpanel.operators.joins import with_scalars

    # Dealt by code at once, the rows need not move again for the window.
    dates = series.select(key, "pull_date").repartition(key).distinct()
    w = Window.partitionBy(key).orderBy("pull_date")
    df = with_scalars(dates, latest)
    last = F.coalesce(F.lag("pull_date").over(w), F.date_sub("pull_date", default_days))
    nxt = F.coalesce(F.lead("pull_date").over(w), F.date_add("max_date", default_days))
    for d, start in start_overrides.items():
        last = F.when(F.col("pull_date") == F.lit(d).cast("date"), F.lit(start).cast("date")).otherwise(last)
    for d, end in end_overrides.items():
        nxt = F.when(F.col("pull_date") == F.lit(d).cast("date"), F.lit(end).cast("date")).otherwise(nxt)
    return df.select(
        key, "pull_date", last.alias("last_date"), nxt.alias("next_date"), fiscal_label("pull_date").alias("fy")
    )
