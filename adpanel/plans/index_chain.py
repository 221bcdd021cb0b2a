"""Publishing the facility index run by run, each on top of what the last run wrote."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.plans.lifecycle_queries import INDEX_COLUMNS, NOTES_CODE, build_index
from adpanel.plans.panel import Panel
from adpanel.schema import SCHEMAS, conform
from adpanel.session import new_run_dir
from adpanel.sources.sinks import current_version, write_json_records


def read_index(spark: SparkSession, root: str) -> DataFrame | None:
    """The index that the last run published under ``root``, or None before the first."""
    version = current_version(spark, root)
    return spark.read.schema(SCHEMAS["prior_index"]).json(version) if version else None


def publish_index(p: Panel, as_of, root: str) -> DataFrame:
    """Publish the index as of a release date as JSON records and return it, with ``added``
    for codes that the index before it lacks.

    The last published index, or the panel's own previous index before the first run,
    decides which codes stay though they no longer report."""
    last = read_index(p.spark, root)
    previous = last if last is not None else p.tables.prior_index
    run = Panel(p.spark, p.tables.data_dir, p.settings)
    run.total, run.tables.prior_index = p.total.where(F.col("pull_date") <= F.lit(as_of)), previous
    published = p.spark.read.schema(INDEX_COLUMNS).json(write_json_records(build_index(run), root))
    known = previous.select("detloc").distinct().withColumn("__known", F.lit(True))
    added = F.col("__known").isNull() & (F.col("detloc") != NOTES_CODE)
    return published.join(known, "detloc", "left").withColumns({"added": added, "as_of": F.lit(as_of)})


def chain_index_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The index of every release after the last published one, in order."""
    p, root = Panel.of(spark, data_dir), root or new_run_dir(spark, "index")
    previous = read_index(spark, root)
    previous = previous if previous is not None else p.tables.prior_index
    text = F.col("latest_update")
    latest = previous.agg(F.max(F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")))).first()[0]
    dates = p.total.select("pull_date").distinct()
    dates = dates.where(F.col("pull_date") > F.lit(latest)) if latest else dates
    runs = [publish_index(p, r.pull_date, root) for r in dates.orderBy("pull_date").collect()]  # one per release
    columns = "as_of date, position int, detloc string, name string, filename string, latest_update string, current_interval_adp bigint, added boolean"
    return conform(reduce(DataFrame.unionByName, runs), columns) if runs else spark.createDataFrame([], columns)
