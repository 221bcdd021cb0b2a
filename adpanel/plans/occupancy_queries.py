"""What the total interval series says about each facility over time: population by
month, beds paid for but not used, stretches of reporting, and estimates to check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import fiscal_label
from adpanel.operators.analytics import first_by_lineage
from adpanel.operators.joins import with_scalars
from adpanel.plans.panel import Panel
from adpanel.schema import conform

#: Days that a code's first estimate stands for.
FIRST_DAYS = 14


def _by_date():
    return Window.partitionBy("detloc").orderBy("pull_date")


def with_days(series: DataFrame) -> DataFrame:
    """One row per code and date with ``days``, the days since the code's date before."""
    rows = first_by_lineage(series, ["detloc", "pull_date"])
    return rows.withColumn("days", F.coalesce(F.datediff("pull_date", F.lag("pull_date").over(_by_date())), F.lit(FIRST_DAYS)))


def by_month(intervals: DataFrame) -> DataFrame:
    """Person-days and average population per code and calendar month.  An estimate holds
    for the ``days`` that end on its date."""
    known = intervals.where("backward_adp is not null").withColumn("first_day", F.date_sub("pull_date", F.col("days") - 1))
    month = F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("pull_date", "month"), F.expr("interval 1 month")))
    parts = known.select("detloc", "pull_date", "first_day", "backward_adp", month.alias("month"))
    days = F.datediff(F.least("pull_date", F.last_day("month")), F.greatest("first_day", "month")) + 1
    sums = parts.groupBy("detloc", "month").agg(F.sum(days).cast("int").alias("days"), F.sum(F.col("backward_adp") * days).alias("person_days"))
    return sums.withColumns({"population": F.col("person_days") / F.col("days"), "complete": F.col("days") == F.day(F.last_day("month"))})


def monthly_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily population per facility and calendar month."""
    total = Panel.of(spark, data_dir).total.select("detloc", "pull_date", "source_file", "row_idx", "backward_adp")
    return conform(by_month(with_days(total)), "detloc string, month date, days int, person_days double, population double, complete boolean")


def unused_guaranteed_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days below the guaranteed minimum, per facility and fiscal year.  Intervals
    above it do not make up for others."""
    total = Panel.of(spark, data_dir).total.select("detloc", "pull_date", "source_file", "row_idx", "backward_adp", "guaranteed_minimum")
    rows = with_days(total).where("backward_adp is not null and guaranteed_minimum is not null")
    sums = rows.groupBy("detloc", fiscal_label("pull_date").alias("fy")).agg(
        F.sum(F.col("guaranteed_minimum") * F.col("days")).alias("guaranteed_days"),
        F.sum(F.greatest(F.col("guaranteed_minimum") - F.col("backward_adp"), F.lit(0.0)) * F.col("days")).alias("unused_days"))
    return conform(sums.withColumn("unused_share", F.try_divide("unused_days", "guaranteed_days")),
                   "detloc string, fy string, guaranteed_days double, unused_days double, unused_share double")


def newest_changes(series: DataFrame) -> DataFrame:
    """The newest estimate of every code that still reports, with the size of its change
    as a multiple of the median size of the code's earlier changes."""
    rows = first_by_lineage(series, ["detloc", "pull_date"]).where("backward_adp is not null")
    before = [F.lag(c).over(_by_date()) for c in ("pull_date", "backward_adp")]
    rows = rows.withColumns({"prev_date": before[0], "previous": before[1]}).withColumn("size", F.abs(F.col("backward_adp") - F.col("previous")))
    rows = with_scalars(rows, series.agg(F.max("pull_date").alias("max_date")))
    newest = F.col("pull_date") == F.col("max_date")
    codes = rows.groupBy("detloc").agg(
        F.median(F.when(~newest, F.col("size"))).alias("typical_change"),
        F.max(F.when(newest, F.struct(F.col("backward_adp").alias("population"), "prev_date", "previous", "size"))).alias("r"))
    ratio = F.when(F.col("typical_change") > 1e-6, F.col("r.size") / F.col("typical_change"))
    return codes.where("r is not null").select("detloc", "r.population", "r.prev_date", "r.previous", "typical_change", ratio.alias("ratio"))


def unusual_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest estimates against each facility's own past changes."""
    total = Panel.of(spark, data_dir).total.select("detloc", "pull_date", "source_file", "row_idx", "backward_adp")
    return conform(newest_changes(total), "detloc string, population double, prev_date date, previous double, typical_change double, ratio double")


def stretches(lines: DataFrame) -> DataFrame:
    """Unbroken stretches of reporting per code, over the release dates of all lines."""
    dated = lines.where("pull_date is not null")
    # Release dates are few: one every two weeks.
    dates = dated.select("pull_date").distinct()
    order = Window.orderBy("pull_date")
    numbered = dates.select("pull_date", F.row_number().over(order).alias("number"), F.lead("pull_date").over(order).alias("following"))
    present = dated.where("detloc is not null").select("detloc", "pull_date").distinct().join(F.broadcast(numbered), "pull_date")
    run = F.col("number") - F.row_number().over(_by_date())
    found = present.withColumn("run", run).groupBy("detloc", "run").agg(
        F.min("pull_date").alias("first_date"), F.max("pull_date").alias("last_date"), F.count(F.lit(1)).alias("releases"),
        F.max_by("following", "pull_date").alias("closed_by"))
    in_order = Window.partitionBy("detloc").orderBy("first_date")
    return found.withColumns({
        "stretch": F.row_number().over(in_order), "away_days": F.datediff("first_date", F.lag("last_date").over(in_order))})


def openings_and_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each facility came into the releases, dropped out and came back."""
    return conform(stretches(Panel.of(spark, data_dir).resolved),
                   "detloc string, stretch int, first_date date, last_date date, releases bigint, closed_by date, away_days int")
