"""Facility lifecycle: the published index, new and stale codes, release
bookkeeping and owner/operator enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import iso_date
from adpanel.functions.numbers import round_half_even
from adpanel.functions.text import clean_title, key_upper, slug_filename
from adpanel.operators import analytics as an
from adpanel.operators.joins import bounded_broadcast, with_scalars
from adpanel.plans.panel import Panel
from adpanel.plans.series_queries import _latest_per_entity
from adpanel.schema import conform
from adpanel.sources.documents import parse_contract_files

NOTES_CODE = "NOTES"
# The fixed first entry of the published index, which links to the notes on
# how the data were processed.
NOTES_ENTRY = {
    "name": "1 - NOTES ON DATA PROCESSING",
    "city": "Notes",
    "state": "US",
    "zip": "00000",
    "detloc": NOTES_CODE,
    "filename": "notes.html",
}
INDEX_COLUMNS = (
    "position int, name string, city string, state string, zip string, detloc string, "
    "filename string, latest_update string, current_interval_adp bigint"
)


# ---------------------------------------------------------------- releases


def stored_release_summary(spark: SparkSession, data_dir: str, late_days: int = 14) -> DataFrame:
    """Rows, files, names and load times per stored release date."""
    s = Panel.of(spark, data_dir).stored
    agg = s.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct(key_upper("name")).alias("name_count"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    lag_secs = F.unix_seconds("first_loaded") - F.unix_date("pull_date").cast("long") * 86400
    out = agg.withColumn("late", F.when(F.col("pull_date").isNotNull(), lag_secs > late_days * 86400))
    return conform(
        out,
        "pull_date date, row_count bigint, file_count bigint, name_count bigint, "
        "first_loaded timestamp, last_loaded timestamp, late boolean",
    )


def late_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases loaded after some later release was loaded.

    The per-release table has one row per release date (bounded by the
    release calendar), so the comparison of releases with each other runs
    on a broadcast copy of that small table."""
    s = Panel.of(spark, data_dir).stored
    per = s.where(F.col("pull_date").isNotNull()).groupBy("pull_date").agg(F.min("loaded_at").alias("loaded"))
    later = bounded_broadcast(per.select(F.col("pull_date").alias("l_date"), F.col("loaded").alias("l_loaded")))
    pairs = per.join(later, (later["l_date"] > per["pull_date"]) & (later["l_loaded"] < per["loaded"]), "inner")
    out = pairs.groupBy("pull_date", "loaded").agg(F.count(F.lit(1)).alias("later_count"))
    secs = F.unix_seconds("loaded") - F.unix_date("pull_date").cast("long") * 86400
    out = out.withColumn("lag_days", F.floor(secs / 86400).cast("int"))
    return conform(out, "pull_date date, loaded timestamp, later_count bigint, lag_days int")


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release of each facility name, and whether it is new in
    the latest release.  Names are cleaned once per distinct raw name."""
    s = Panel.of(spark, data_dir).stored.where(F.col("pull_date").isNotNull())
    pairs = s.select("name", "pull_date").distinct()
    names = pairs.select("name").distinct().withColumn("clean", clean_title("name"))
    titled = pairs.join(names, "name", "inner")
    agg = titled.groupBy("clean").agg(
        F.min("pull_date").alias("first_date"),
        F.max("pull_date").alias("last_date"),
        F.count_distinct("pull_date").alias("releases"),
    )
    latest = s.agg(F.max("pull_date").alias("__latest"))
    out = with_scalars(agg, latest).withColumn("new_in_latest", F.col("first_date") == F.col("__latest"))
    return conform(
        out.withColumnRenamed("clean", "name"),
        "name string, first_date date, last_date date, releases bigint, new_in_latest boolean",
    )


def new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the latest release seen in no earlier release after the cutoff."""
    p = Panel.of(spark, data_dir)
    latest = p.stored.agg(F.max("pull_date").alias("__latest"))
    keyed = with_scalars(p.stored.select(key_upper("name").alias("name"), "pull_date"), latest)
    agg = keyed.groupBy("name").agg(
        F.bool_or(F.col("pull_date") == F.col("__latest")).alias("__now"),
        F.bool_or((F.col("pull_date") < F.col("__latest")) & (F.col("pull_date") > F.lit(p.settings.cutoff).cast("date"))).alias("__before"),
    )
    return conform(agg.where(F.col("__now") & ~F.col("__before")), "name string")


# ---------------------------------------------------------------- activity


def _active_entities(p: Panel) -> DataFrame:
    now = an.latest_rows(p.total).where(F.col("adp").isNotNull())
    pairs = now.select("name", "detloc", "pull_date").distinct()
    mand = p.mandatory.where(F.col("mandatory") > 0).select("detloc", "pull_date").distinct().withColumn(
        "has_mandatory", F.lit(True)
    )
    out = pairs.join(mand, ["detloc", "pull_date"], "left")
    return out.select("name", "detloc", F.coalesce("has_mandatory", F.lit(False)).alias("has_mandatory"))


def active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, code) pairs reporting in the latest release, with a mandatory flag."""
    return conform(_active_entities(Panel.of(spark, data_dir)), "name string, detloc string, has_mandatory boolean")


def single_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active (name, code) pairs that appear on only one release date."""
    p = Panel.of(spark, data_dir)
    once = (
        p.total.groupBy("name", "detloc")
        .agg(F.count_distinct("pull_date").alias("__n"))
        .where(F.col("__n") == 1)
    )
    out = once.join(_active_entities(p), ["name", "detloc"], "left_semi")
    return conform(out, "name string, detloc string")


# ---------------------------------------------------------------- index


def _index_entries(p: Panel) -> DataFrame:
    """Index entries (without the notes entry and without positions)."""
    prior = p.tables.prior_index
    lpe = _latest_per_entity(p).where(F.col("backward_adp").isNotNull())
    entries = lpe.select(
        F.upper("name").alias("name"),
        "city",
        "state",
        "zip",
        "detloc",
        slug_filename(F.upper("name")).alias("filename"),
        iso_date("pull_date").alias("latest_update"),
        round_half_even("backward_adp", 0).cast("long").alias("current_interval_adp"),
        "pull_date",
    )
    known = prior.where(F.col("detloc") != NOTES_CODE).select("detloc").distinct().withColumn("__known", F.lit(True))
    entries = entries.join(known, "detloc", "left")
    entries = with_scalars(entries, p.latest_date)
    return entries.where(F.coalesce("__known", F.lit(False)) | (F.col("pull_date") == F.col("max_date")))


def _notes_entry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(NOTES_ENTRY["name"], NOTES_ENTRY["city"], NOTES_ENTRY["state"], NOTES_ENTRY["zip"],
          NOTES_ENTRY["detloc"], NOTES_ENTRY["filename"], None, None)],
        "name string, city string, state string, zip string, detloc string, filename string, "
        "latest_update string, current_interval_adp bigint",
    )


def _in_ranges(p: Panel) -> DataFrame:
    """Index entries in ranges of their order.  The number of a range is stored with its
    entries, since a second run of the same plan may cut the ranges elsewhere."""
    entries = _index_entries(p).select(
        "name", "city", "state", "zip", "detloc", "filename", "latest_update", "current_interval_adp"
    )
    return entries.repartitionByRange("name", "detloc").withColumn("__range", F.spark_partition_id())


def build_index(p: Panel) -> DataFrame:
    """The published index: the notes entry at position 0, then entries by name and code.
    Ranges are numbered side by side, each from the number of entries before it."""
    entries = p.once("index_ranges", _in_ranges)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = entries.groupBy("__range").count().select(
        "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")
    )
    place = F.row_number().over(Window.partitionBy("__range").orderBy("name", "detloc"))
    numbered = entries.join(starts, "__range").withColumn("position", F.col("__start") + place)
    notes = _notes_entry(p.spark).withColumn("position", F.lit(0))
    return conform(numbered.drop("__range", "__start").unionByName(notes), INDEX_COLUMNS)


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published facility index, after the fixed notes entry."""
    p = Panel.of(spark, data_dir)
    return build_index(p)


def index_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current index entries that the previous index did not hold."""
    p = Panel.of(spark, data_dir)
    prior = p.tables.prior_index
    idx = build_index(p).where(F.col("detloc") != NOTES_CODE)
    idx = idx.join(prior.select("detloc").distinct(), "detloc", "left_anti")
    idx = with_scalars(idx, p.latest_date).where(F.col("latest_update") == iso_date("max_date"))
    return conform(
        idx,
        "detloc string, name string, city string, state string, latest_update string, "
        "current_interval_adp bigint",
    )


def _stale_entities(p: Panel) -> DataFrame:
    return p.once("stale_entities", _build_stale_entities)


def _build_stale_entities(p: Panel) -> DataFrame:
    prior = p.tables.prior_index.where(F.col("detloc") != NOTES_CODE)
    codes = prior.groupBy("detloc").agg(F.min("name").alias("name"))
    current = an.latest_rows(p.total).select("detloc").distinct()
    stale = codes.join(current, "detloc", "left_anti")
    hist = p.total.groupBy("detloc").agg(F.max("pull_date").alias("last_date"))
    out = stale.join(hist, "detloc", "left")
    return out.select("detloc", "name", F.col("last_date").isNotNull().alias("has_history"), "last_date")


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previously indexed codes absent from the latest release."""
    return conform(
        _stale_entities(Panel.of(spark, data_dir)),
        "detloc string, name string, has_history boolean, last_date date",
    )


def best_operator_rows(operators: DataFrame) -> DataFrame:
    """One owner/operator row per code: fewest nulls among the three fields,
    then the least (owner, operator, institutional_type), nulls last."""
    fields = ["owner", "operator", "institutional_type"]
    n_null = sum(F.col(f).isNull().cast("int") for f in fields)
    key = F.struct(
        n_null.alias("n"),
        *[x for f in fields for x in (F.col(f).isNull().alias(f"{f}_null"), F.col(f).alias(f))],
    )
    best = operators.groupBy("detloc").agg(F.min(key).alias("__b"))
    return best.select("detloc", *[F.col(f"__b.{f}").alias(f) for f in fields])


def _enrich(entries: DataFrame, operators: DataFrame) -> DataFrame:
    return entries.join(best_operator_rows(operators), "detloc", "left")


def enrich_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index entries with owner, operator and institutional type."""
    p = Panel.of(spark, data_dir)
    out = _enrich(build_index(p), p.tables.operators)
    return conform(
        out, "detloc string, name string, owner string, operator string, institutional_type string"
    )


def missing_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index entries without any owner, operator or institutional type."""
    p = Panel.of(spark, data_dir)
    out = _enrich(build_index(p), p.tables.operators).where(
        (F.col("detloc") != NOTES_CODE)
        & F.col("owner").isNull()
        & F.col("operator").isNull()
        & F.col("institutional_type").isNull()
    )
    return conform(out, "detloc string, name string")


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index entries whose name is shared with another entry."""
    p = Panel.of(spark, data_dir)
    idx = build_index(p)
    counts = idx.groupBy("name").agg(F.count(F.lit(1)).alias("n_occurrences")).where(F.col("n_occurrences") > 1)
    return conform(idx.join(counts, "name", "inner"), "detloc string, name string, city string, n_occurrences bigint")


STALE_SNAPSHOT_COLUMNS = (
    "detloc string, pull_date date, adp_back double, level_a_back double, male_crim_back double, "
    "owner string, operator string, institutional_type string"
)


def stale_snapshot_of(p: Panel) -> DataFrame:
    """Each stale code's first subpopulation row at its own last date, with
    owner and operator data."""
    stale = _stale_entities(p).where(F.col("has_history")).select("detloc")
    sub = p.subpopulation.join(stale, "detloc", "left_semi")
    first = an.first_by_lineage(
        an.last_date_rows(sub).select(
            "detloc", "pull_date", "source_file", "row_idx", "adp_back", "level_a_back", "male_crim_back"
        ),
        ["detloc"],
    )
    out = first.join(best_operator_rows(p.tables.operators), "detloc", "left")
    return conform(out, STALE_SNAPSHOT_COLUMNS)


def stale_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stale code's subpopulation interval row at its own last date, with operator data."""
    return stale_snapshot_of(Panel.of(spark, data_dir))


def requested_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with contract documents, split into stale and current."""
    p = Panel.of(spark, data_dir)
    requested = parse_contract_files(p.tables.contract_files).select("detloc").distinct()
    stale = _stale_entities(p).select("detloc").withColumn("stale", F.lit(True))
    seen = p.total.select("detloc").distinct().withColumn("in_series", F.lit(True))
    out = requested.join(stale, "detloc", "left").join(seen, "detloc", "left")
    return conform(
        out.select(
            "detloc",
            F.coalesce("stale", F.lit(False)).alias("stale"),
            F.coalesce("in_series", F.lit(False)).alias("in_series"),
        ),
        "detloc string, stale boolean, in_series boolean",
    )
