"""Comparisons and chart tables derived from the interval series.

Per-release figures (peer means) are aggregated by date and joined back
with a size-checked broadcast: their size is bounded by the release
calendar, not by the number of facilities.  Per-facility figures are
aggregations or small windows by code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import fiscal_label
from adpanel.functions.numbers import round_half_even
from adpanel.operators.joins import bounded_broadcast, with_scalars

QUADRANT_DESCRIPTIONS = {
    "Q1": "Short stay, large",
    "Q2": "Long stay, large",
    "Q3": "Short stay, small",
    "Q4": "Long stay, small",
}


def latest_rows(df: DataFrame, date_col: str = "pull_date") -> DataFrame:
    """Rows at the greatest date of ``df`` (a semi-join to a one-row aggregate)."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def first_by_lineage(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("source_file", "row_idx")) -> DataFrame:
    """The first row per key by lineage, as an aggregation (the struct minimum),
    which combines partially before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("__first"))
    return agg.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in list(order) + rest])


def last_date_rows(df: DataFrame, key: str = "detloc") -> DataFrame:
    """All rows of each code at that code's greatest date.  Ranking lets each task leave
    out its older rows before the shuffle."""
    newest = F.rank().over(Window.partitionBy(key).orderBy(F.desc("pull_date")))
    return df.where(F.col("pull_date").isNotNull()).withColumn("__rank", newest).where(F.col("__rank") == 1).drop("__rank")


def peer_averages(series: DataFrame) -> DataFrame:
    """Per release: rows lacking ALOS or interval ADP, and the unweighted means
    of both over the rest, rounded half to even to 2 places."""
    ok = F.col("alos").isNotNull() & F.col("backward_adp").isNotNull()
    return series.groupBy("pull_date").agg(
        F.count_if(~ok).cast("long").alias("na_count"),
        F.count_if(ok).cast("long").alias("n_used"),
        round_half_even(F.avg(F.when(ok, F.col("alos"))), 2).alias("mean_alos"),
        round_half_even(F.avg(F.when(ok, F.col("backward_adp"))), 2).alias("mean_adp"),
    )


def quadrant(alos: Column, adp: Column, mean_alos: Column, mean_adp: Column) -> Column:
    """Q1 short stay and large, Q2 long and large, Q3 short and small, Q4 long
    and small; a tie on either axis gives null."""
    return (
        F.when((alos < mean_alos) & (adp > mean_adp), F.lit("Q1"))
        .when((alos > mean_alos) & (adp > mean_adp), F.lit("Q2"))
        .when((alos < mean_alos) & (adp < mean_adp), F.lit("Q3"))
        .when((alos > mean_alos) & (adp < mean_adp), F.lit("Q4"))
    )


def quadrants(series: DataFrame, peers: DataFrame) -> DataFrame:
    rows = series.where(F.col("alos").isNotNull() & F.col("backward_adp").isNotNull())
    joined = rows.join(bounded_broadcast(peers.select("pull_date", "mean_alos", "mean_adp")), "pull_date", "left")
    return joined.withColumn(
        "quadrant", quadrant(F.col("alos"), F.col("backward_adp"), F.col("mean_alos"), F.col("mean_adp"))
    )


def last_n_dates(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` greatest distinct dates with position 1 for the newest.  The
    distinct dates are few (one per release), and only ``n`` reach the
    numbering window."""
    top = df.select("pull_date").distinct().orderBy(F.desc("pull_date")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("pull_date"))).alias("position"), "pull_date")


def release_pivot(series: DataFrame, keys: Sequence[str] = ("detloc", "name")) -> DataFrame:
    """Summed interval ADP (nulls as 0) of groups present on both of the last
    two release dates, side by side."""
    dates = last_n_dates(series, 2)
    slot = F.when(F.col("position") == 1, F.lit("latest")).otherwise(F.lit("prev"))
    on_dates = series.join(F.broadcast(dates), "pull_date", "inner").withColumn("slot", slot)
    pivoted = (
        on_dates.groupBy(*keys)
        .pivot("slot", ["prev", "latest"])
        .agg(F.sum(F.coalesce(F.col("backward_adp"), F.lit(0.0))))
    )
    return pivoted.where(F.col("prev").isNotNull() & F.col("latest").isNotNull()).select(
        *keys, F.col("prev").alias("prev_value"), F.col("latest").alias("latest_value")
    )


def release_movers(pivot: DataFrame, min_change: float = 50.0, min_pct: float = 5.0) -> DataFrame:
    """Groups whose value rose by more than ``min_change`` and ``min_pct``
    percent; the percentage is null when the previous value is 0."""
    change = F.col("latest_value") - F.col("prev_value")
    pct = F.try_divide(change, F.nullif(F.col("prev_value"), F.lit(0.0))) * 100
    out = pivot.withColumns({"change": change, "pct_change": pct})
    return out.where((F.col("change") > min_change) & (F.col("pct_change") > min_pct))


def unpivot_positive(df: DataFrame, keys: Sequence[str], columns: dict, label: str, value: str = "count") -> DataFrame:
    """One row per (key, labelled column) holding a value above 0."""
    stacked = df.select(
        *keys,
        F.inline(
            F.array(*[F.struct(F.lit(lbl).alias(label), F.col(c).cast("double").alias(value)) for c, lbl in columns.items()])
        ),
    )
    return stacked.where(F.col(value) > 0)


def scale_bounds(series: DataFrame, key: str = "detloc") -> DataFrame:
    """Per code, the chart axis tops from the peak of reported and interval
    ADP: standard ``round(m + 50, -2)`` (200 with no data), special
    ``max(300, round(1.2 m, -2))`` and mandatory ``max(100, standard)``."""
    peak = series.groupBy(key).agg(F.max(F.greatest("adp", "backward_adp")).alias("peak"))
    standard = F.coalesce(round_half_even(F.col("peak") + 50, -2), F.lit(200.0))
    special = F.greatest(F.lit(300.0), round_half_even(F.col("peak") * 1.2, -2))
    return peak.select(
        key,
        "peak",
        standard.alias("standard"),
        special.alias("special"),
        F.greatest(F.lit(100.0), standard).alias("mandatory"),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.  The limit
    runs as a per-partition top-k; only ``k`` rows reach the numbering."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def mandatory_split(total_first: DataFrame, mandatory_first: DataFrame, bounds: DataFrame) -> DataFrame:
    """Mandatory and discretionary parts of each (code, date) interval ADP.

    ``total_first`` has (detloc, pull_date, total) and ``mandatory_first``
    (detloc, pull_date, part).  Rows need total above 0.  ``mandatory`` is
    the smaller of part and total, ignoring a null part."""
    j = total_first.join(mandatory_first, ["detloc", "pull_date"], "inner").where(F.col("total") > 0)
    mand = F.least(F.col("part"), F.col("total"))
    j = j.select(
        "detloc",
        "pull_date",
        "total",
        mand.alias("mandatory"),
        (F.col("total") - mand).alias("discretionary"),
        F.col("part").isNull().alias("part_missing"),
    )
    return j.join(bounds.select("detloc", "pull_date", F.col("last_date").alias("start_date"), "fy"),
                  ["detloc", "pull_date"], "left")


def share_label(pct: Column) -> Column:
    """Percent text with one decimal and a '%' sign."""
    return F.concat(F.format_string("%.1f", round_half_even(pct, 1)), F.lit("%"))


__all__ = [
    "QUADRANT_DESCRIPTIONS",
    "fiscal_label",
    "first_by_lineage",
    "last_date_rows",
    "last_n_dates",
    "latest_rows",
    "mandatory_split",
    "peer_averages",
    "quadrant",
    "quadrants",
    "release_movers",
    "release_pivot",
    "scale_bounds",
    "share_label",
    "top_k",
    "unpivot_positive",
    "with_scalars",
]
