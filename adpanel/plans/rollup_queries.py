"""Totals over fiscal years, owners, operators and the nation, and the interval
series of the threat levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import fiscal_day, fiscal_label, fiscal_start
from adpanel.operators import analytics as an
from adpanel.operators import cleaning, intervals
from adpanel.plans.lifecycle_queries import best_operator_rows
from adpanel.plans.panel import Panel
from adpanel.schema import THREAT, conform


def threat_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval averages between releases for the four threat levels."""
    rows = Panel.of(spark, data_dir).sub_rows
    columns = ", ".join(f"{m}_back double" for m in THREAT)
    return conform(intervals.subpopulation_series(rows, THREAT), f"detloc string, pull_date date, {columns}")


def year_totals(series: DataFrame) -> DataFrame:
    """Per code and fiscal year: the average of the year's last release, its
    person-days, and the change from the year before.

    The year-to-date average of the last release covers the whole year, so no
    figure is differenced across a fiscal reset."""
    series = series.withColumn("year_start", fiscal_start("pull_date"))
    ends = series.groupBy("year_start").agg(F.max("pull_date").alias("year_end"))
    last_first = F.struct((-F.unix_date("pull_date")).alias("age"), "source_file", "row_idx", "pull_date", "adp")
    last = series.where(F.col("adp").isNotNull()).groupBy("detloc", "year_start").agg(F.min(last_first).alias("r"))
    last = last.join(ends, "year_start").select("detloc", "year_start", "year_end", F.col("r.pull_date").alias("as_of"), F.col("r.adp").alias("adp"))
    years = Window.partitionBy("detloc").orderBy("year_start")
    follows = F.add_months(F.lag("year_start").over(years), 12) == F.col("year_start")
    return last.select(
        "detloc", fiscal_label("as_of").alias("fy"), "as_of", fiscal_day("as_of").alias("days"), "adp",
        (F.col("adp") * fiscal_day("as_of")).alias("person_days"), (F.col("as_of") == F.col("year_end")).alias("full_year"),
        F.when(follows, F.col("adp") - F.lag("adp").over(years)).alias("adp_change"))


def fiscal_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days and average daily population per facility and fiscal year."""
    return conform(
        year_totals(Panel.of(spark, data_dir).total),
        "detloc string, fy string, as_of date, days int, adp double, person_days double, full_year boolean, adp_change double")


def counted_facilities(series: DataFrame, operators: DataFrame) -> DataFrame:
    """One row per stored line and release, with owner and operator: where codes
    share a line, only one counts, at best one with operator data."""
    rows = an.first_by_lineage(series.select("detloc", "pull_date", "source_file", "row_idx", "backward_adp"), ["detloc", "pull_date"])
    rows = rows.join(best_operator_rows(operators).withColumn("known", F.lit(True)), "detloc", "left")
    choice = F.struct(F.col("known").isNull().alias("unknown"), "detloc", "backward_adp", "owner", "operator")
    rows = rows.groupBy("pull_date", "source_file", "row_idx").agg(F.min(choice).alias("r"))
    return rows.select("pull_date", "r.detloc", "r.backward_adp", "r.owner", "r.operator")


def operator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval population per owner and per operator on each release."""
    p = Panel.of(spark, data_dir)
    rows = counted_facilities(p.total, p.tables.operators)
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("party")) for k in ("owner", "operator"))))
    rows = rows.withColumn("by", kinds).groupBy("pull_date", "by.kind", "by.party").agg(
        F.count("*").alias("facilities"), F.sum(F.coalesce("backward_adp", F.lit(0.0))).alias("population"))
    return conform(rows, "pull_date date, kind string, party string, facilities bigint, population double")


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationwide interval population on each release, its parts, and the reported
    population of lines without a code."""
    p = Panel.of(spark, data_dir)
    parts = ["male_crim_back", "female_crim_back", "male_non_crim_back", "female_non_crim_back"]
    key, line = ["detloc", "pull_date"], ["source_file", "row_idx"]
    sub = an.first_by_lineage(p.subpopulation.select(*key, *line, *parts), key).drop(*line)
    mandatory = an.first_by_lineage(p.mandatory.select(*key, *line, "mandatory_back"), key).drop(*line)
    rows = counted_facilities(p.total, p.tables.operators).join(sub, key, "left").join(mandatory, key, "left")

    def total(*columns):
        return F.sum(sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0)))

    days = rows.groupBy("pull_date").agg(
        F.count("*").alias("facilities"), total("backward_adp").alias("population"), total(*parts[:2]).alias("criminal"),
        total(*parts[2:]).alias("non_criminal"), total("mandatory_back").alias("mandatory"))
    uncoded = cleaning.with_category_totals(p.resolved.where(F.col("detloc").isNull()))
    uncoded = uncoded.groupBy("pull_date").agg(total("adp_any").alias("uncoded_reported"))
    return conform(
        days.join(uncoded, "pull_date", "left").fillna(0.0, ["uncoded_reported"]),
        "pull_date date, facilities bigint, population double, criminal double, non_criminal double, mandatory double, uncoded_reported double")
