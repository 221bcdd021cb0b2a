"""Queries over stored lines, code resolution and the interval series.

Each function takes ``(spark, data_dir)``, reads the input tables of that
folder and returns a lazy DataFrame with a fixed column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpanel.functions.calendar import fiscal_day, fiscal_label, fiscal_start
from adpanel.functions.numbers import round_half_even
from adpanel.operators import analytics as an
from adpanel.operators import cleaning, resolve
from adpanel.operators.intervals import first_of_date
from adpanel.plans.panel import Panel
from adpanel.schema import LEVELS, conform

# ---------------------------------------------------------------- cleaning


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored line: the three breakdown totals and both consensus averages."""
    p = Panel.of(spark, data_dir)
    return conform(
        cleaning.with_category_totals(p.lines),
        "source_file string, row_idx int, pull_date date, adp_sec double, adp_gen double, "
        "adp_threat double, adp_any double, adp_total double",
    )


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal start, fiscal day and fiscal label of every release date."""
    p = Panel.of(spark, data_dir)
    dates = p.stored.select("pull_date").where(F.col("pull_date").isNotNull()).distinct()
    return conform(
        dates.select(
            "pull_date",
            fiscal_start("pull_date").alias("fiscal_start"),
            fiscal_day("pull_date").alias("fiscal_year_day"),
            fiscal_label("pull_date").alias("fy"),
        ),
        "pull_date date, fiscal_start date, fiscal_year_day int, fy string",
    )


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines with repeated observations counted once, with copy counts."""
    p = Panel.of(spark, data_dir)
    return conform(
        cleaning.distinct_observations(p.stored),
        "source_file string, row_idx int, pull_date date, name string, city string, copies bigint",
    )


def exclude_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines that exclusion rules remove before interval estimation."""
    p = Panel.of(spark, data_dir)
    m = cleaning.exclusion_matches(cleaning.with_category_totals(p.lines), p.rules.exclusions)
    return conform(
        m.withColumn("adp", F.col("adp_total")),
        "source_file string, row_idx int, pull_date date, name string, rule_id bigint, adp double",
    )


def patch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value patches applied to stored lines, with old and new values."""
    p = Panel.of(spark, data_dir)
    rep = cleaning.patch_report(p.lines, p.rules.patches)
    first = rep.groupBy("source_file", "row_idx", "measure").agg(
        F.min(F.struct("rule_id", "pull_date", "name", "old_value", "new_value")).alias("r")
    )
    return conform(
        first.select("source_file", "row_idx", "measure", "r.*"),
        "source_file string, row_idx int, pull_date date, name string, measure string, "
        "old_value double, new_value double",
    )


# ---------------------------------------------------------------- resolution


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed identity -> candidate codes, after override and deny rules."""
    p = Panel.of(spark, data_dir)
    return conform(
        p.crosswalk,
        "name string, address string, city string, state string, detloc string, "
        "registry_name string, overridden boolean",
    )


RESOLVED_COLUMNS = (
    "source_file string, row_idx int, pull_date date, name string, city string, "
    "state string, detloc string, codes_for_row int"
)


def resolve_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored line with the code(s) of its identity."""
    return conform(Panel.of(spark, data_dir).resolved, RESOLVED_COLUMNS)


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The override rule that sets the code of each identity it touches."""
    p = Panel.of(spark, data_dir)
    return conform(
        resolve.override_winners(p.identities, p.rules.overrides),
        "name string, address string, city string, state string, rule_id bigint, "
        "code string, stage int, priority int",
    )


def apply_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk rows removed by deny rules, with the removing rule."""
    p = Panel.of(spark, data_dir)
    m = resolve.deny_matches(p.crosswalk_before_deny, p.rules.denials)
    return conform(
        m.select(*resolve.IDENTITY, "detloc", "rule_id", "field").distinct(),
        "name string, address string, city string, state string, detloc string, "
        "rule_id bigint, field string",
    )


def _identity_counts(p: Panel) -> DataFrame:
    per_raw = p.stored.groupBy(
        *[F.col(c).alias(f"raw_{c}") for c in resolve.IDENTITY], "pull_date"
    ).agg(F.count(F.lit(1)).alias("n"))
    titled = resolve.join_null_safe(per_raw, p.id_map, resolve.RAW_IDENTITY, "inner")
    rows = titled.groupBy(*resolve.IDENTITY).agg(
        F.sum("n").alias("row_count"), F.count_distinct("pull_date").alias("release_count")
    )
    codes = p.crosswalk.groupBy(*resolve.IDENTITY).agg(F.count_distinct("detloc").alias("code_count"))
    return resolve.join_null_safe(rows, codes, resolve.IDENTITY, "left").withColumn("code_count", F.coalesce("code_count", F.lit(0)))


def identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes, stored rows and releases per observed identity."""
    return conform(
        _identity_counts(Panel.of(spark, data_dir)),
        "name string, address string, city string, state string, code_count bigint, "
        "row_count bigint, release_count bigint",
    )


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identities carry each number of codes."""
    ic = _identity_counts(Panel.of(spark, data_dir))
    return conform(
        ic.groupBy("code_count").agg(F.count(F.lit(1)).alias("identities")),
        "code_count bigint, identities bigint",
    )


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines left without a code, grouped by identity."""
    p = Panel.of(spark, data_dir)
    rows = p.resolved.where(F.col("detloc").isNull())
    out = rows.groupBy(*resolve.IDENTITY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("pull_date").alias("first_date"),
        F.max("pull_date").alias("last_date"),
    )
    return conform(
        out,
        "name string, address string, city string, state string, row_count bigint, "
        "first_date date, last_date date",
    )


# ---------------------------------------------------------------- series

TOTAL_COLUMNS = (
    "detloc string, pull_date date, source_file string, row_idx int, name string, "
    "adp double, cumulative double, backward_adp double, central_adp double"
)


def total_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward and central interval ADP of every coded line in the window."""
    return conform(Panel.of(spark, data_dir).total, TOTAL_COLUMNS)


def latest_snapshot(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows of the total series at ``as_of`` (default: its latest date)."""
    t = Panel.of(spark, data_dir).total
    rows = an.latest_rows(t) if as_of is None else t.where(F.col("pull_date") == F.lit(as_of).cast("date"))
    return conform(
        rows,
        "detloc string, pull_date date, source_file string, row_idx int, name string, "
        "adp double, backward_adp double, central_adp double",
    )


def _reporting_gap(total: DataFrame) -> DataFrame:
    diff_back = F.col("backward_adp") - F.col("adp")
    return total.withColumns(
        {
            "diff_back": diff_back,
            "diff_central": F.col("central_adp") - F.col("adp"),
            "pct_diff_back": F.try_divide(diff_back, F.nullif(F.col("adp"), F.lit(0.0))),
        }
    )


def reporting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval estimates minus the reported average, absolute and as a ratio."""
    return conform(
        _reporting_gap(Panel.of(spark, data_dir).total),
        "detloc string, pull_date date, source_file string, row_idx int, diff_back double, "
        "diff_central double, pct_diff_back double",
    )


def interval_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart interval start and end of every (code, release)."""
    return conform(
        Panel.of(spark, data_dir).bounds,
        "detloc string, pull_date date, last_date date, next_date date, fy string",
    )


SUB_COLUMNS = (
    "detloc string, pull_date date, adp_back double, level_a_back double, level_b_back double, "
    "level_c_back double, level_d_back double, male_crim_back double, male_non_crim_back double, "
    "female_crim_back double, female_non_crim_back double"
)


def subpopulation_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward interval ADP of the total, four levels and four status groups."""
    return conform(Panel.of(spark, data_dir).subpopulation, SUB_COLUMNS)


def mandatory_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward and central interval ADP of mandatory detention and the total."""
    return conform(
        Panel.of(spark, data_dir).mandatory,
        "detloc string, pull_date date, adp double, adp_back double, adp_central double, "
        "mandatory double, mandatory_back double, mandatory_central double",
    )


def _mandatory_split(p: Panel) -> DataFrame:
    return p.once("mandatory_split", _build_mandatory_split)


def _build_mandatory_split(p: Panel) -> DataFrame:
    total_first = first_of_date(p.total).select("detloc", "pull_date", F.col("backward_adp").alias("total"))
    mand_first = an.first_by_lineage(
        p.mandatory.select("detloc", "pull_date", "source_file", "row_idx", F.col("mandatory_back").alias("part")),
        ["detloc", "pull_date"],
    )
    return an.mandatory_split(total_first, mand_first.drop("source_file", "row_idx"), p.bounds)


def mandatory_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory and discretionary parts of each facility's interval ADP."""
    return conform(
        _mandatory_split(Panel.of(spark, data_dir)),
        "detloc string, pull_date date, total double, mandatory double, discretionary double, "
        "part_missing boolean, start_date date, fy string",
    )


# ---------------------------------------------------------------- peers


def peer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, peer means of ALOS and interval ADP."""
    return conform(
        an.peer_averages(Panel.of(spark, data_dir).total),
        "pull_date date, na_count bigint, n_used bigint, mean_alos double, mean_adp double",
    )


def quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's quadrant of stay length against size, per release."""
    t = Panel.of(spark, data_dir).total
    return conform(
        an.quadrants(t, an.peer_averages(t)),
        "detloc string, pull_date date, source_file string, row_idx int, alos double, "
        "backward_adp double, quadrant string",
    )


def release_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval ADP on the last two releases side by side."""
    return conform(
        an.release_pivot(Panel.of(spark, data_dir).total),
        "detloc string, name string, prev_value double, latest_value double",
    )


def release_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose interval ADP rose markedly between the last two releases."""
    return conform(
        an.release_movers(an.release_pivot(Panel.of(spark, data_dir).total)),
        "detloc string, name string, prev_value double, latest_value double, change double, "
        "pct_change double",
    )


# ---------------------------------------------------------------- breakdowns

LEVEL_LABELS = {"level_a_back": "A", "level_b_back": "B", "level_c_back": "C", "level_d_back": "D"}
STATUS_GROUPS = ["male_crim", "male_non_crim", "female_crim", "female_non_crim"]


def _latest_sub_first(p: Panel) -> DataFrame:
    return p.once("latest_sub_first", _build_latest_sub_first)


def _build_latest_sub_first(p: Panel) -> DataFrame:
    """Each code's first subpopulation row (by lineage) at its last date."""
    last = an.last_date_rows(p.subpopulation)
    measures = ["adp"] + LEVELS + STATUS_GROUPS
    cols = ["detloc", "pull_date", "source_file", "row_idx"] + [f"{m}_back" for m in measures]
    return an.first_by_lineage(last.select(*cols), ["detloc"])


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest interval ADP by security level, rounded, zero levels left out."""
    first = _latest_sub_first(Panel.of(spark, data_dir))
    rounded = first.select(
        "detloc", "pull_date", *[round_half_even(c, 0).alias(c) for c in LEVEL_LABELS]
    )
    out = an.unpivot_positive(rounded, ["detloc", "pull_date"], LEVEL_LABELS, "level")
    out = out.withColumn("ordinal", (F.ascii("level") - F.ascii(F.lit("A")) + 1).cast("int"))
    return conform(out, "detloc string, pull_date date, level string, ordinal int, count double")


def _status_breakdown(p: Panel) -> DataFrame:
    last = an.last_date_rows(p.subpopulation)
    sums = last.groupBy("detloc").agg(
        *[round_half_even(F.sum(f"{g}_back"), 0).alias(g) for g in STATUS_GROUPS]
    )
    return an.unpivot_positive(sums, ["detloc"], {g: g for g in STATUS_GROUPS}, "group")


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest interval ADP by sex and criminal record, rounded, zeros left out."""
    return conform(_status_breakdown(Panel.of(spark, data_dir)), "detloc string, group string, count double")


def _marginal_totals(p: Panel) -> DataFrame:
    first = _latest_sub_first(p)

    def z(c):
        return F.coalesce(F.col(f"{c}_back"), F.lit(0.0))

    return first.select(
        "detloc",
        round_half_even(z("male_crim") + z("male_non_crim"), 0).alias("male"),
        round_half_even(z("female_crim") + z("female_non_crim"), 0).alias("female"),
        round_half_even(z("male_crim") + z("female_crim"), 0).alias("criminal"),
        round_half_even(z("male_non_crim") + z("female_non_crim"), 0).alias("non_criminal"),
    )


def marginal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest male, female, criminal and non-criminal totals, summed then rounded."""
    return conform(
        _marginal_totals(Panel.of(spark, data_dir)),
        "detloc string, male double, female double, criminal double, non_criminal double",
    )


def composition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status group as a share of the facility's rounded total."""
    sb = _status_breakdown(Panel.of(spark, data_dir))
    by_code = Window.partitionBy("detloc")
    pct = F.col("count") / F.sum("count").over(by_code) * 100
    out = sb.withColumn("percent", pct)
    out = out.withColumns(
        {
            "position": F.when(F.col("percent") > 10, F.lit("inside")).otherwise(F.lit("outside")),
            "label": an.share_label(F.col("percent")),
            "rank": F.row_number().over(by_code.orderBy(F.desc("count"), "group")),
        }
    )
    return conform(
        out,
        "detloc string, group string, count double, percent double, position string, "
        "label string, rank int",
    )


def suppress_small_cells(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    """Latest subgroup figures, blanked for facilities below ``threshold``."""
    first = _latest_sub_first(Panel.of(spark, data_dir))
    keep = F.col("adp_back") >= threshold
    subgroup = [f"{m}_back" for m in LEVELS + STATUS_GROUPS]
    out = first.select("detloc", "adp_back", *[F.when(keep, F.col(c)).alias(c) for c in subgroup])
    return conform(
        out,
        "detloc string, adp_back double, level_a_back double, level_b_back double, "
        "level_c_back double, level_d_back double, male_crim_back double, "
        "male_non_crim_back double, female_crim_back double, female_non_crim_back double",
    )


# ---------------------------------------------------------------- per facility


def _latest_per_entity(p: Panel) -> DataFrame:
    return p.once("latest_per_entity", _build_latest_per_entity)


def _build_latest_per_entity(p: Panel) -> DataFrame:
    w = Window.partitionBy("detloc").orderBy(
        F.desc("pull_date"), F.desc_nulls_last("backward_adp"), "source_file", "row_idx"
    )
    ranked = p.total.withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn")


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's last row of the total series."""
    return conform(
        _latest_per_entity(Panel.of(spark, data_dir)),
        "detloc string, pull_date date, source_file string, row_idx int, name string, "
        "state string, zip string, adp double, backward_adp double",
    )


def scale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis tops of each facility's standard, special and mandatory charts."""
    return conform(
        an.scale_bounds(Panel.of(spark, data_dir).total),
        "detloc string, peak double, standard double, special double, mandatory double",
    )


def _headline_figures(p: Panel) -> DataFrame:
    lpe = _latest_per_entity(p).select(
        "detloc",
        "pull_date",
        round_half_even("adp", 0).alias("reported"),
        round_half_even("backward_adp", 0).alias("interval"),
    )
    ms = an.last_date_rows(_mandatory_split(p)).select(
        "detloc",
        F.col("pull_date").alias("mandatory_date"),
        round_half_even("mandatory", 0).alias("mandatory"),
        round_half_even(F.col("mandatory") / F.col("total") * 100, 1).alias("mandatory_share"),
    )
    return lpe.join(ms, "detloc", "left")


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded reported and interval ADP at each facility's last date, with its
    latest mandatory count and share."""
    return conform(
        _headline_figures(Panel.of(spark, data_dir)),
        "detloc string, pull_date date, reported double, interval double, "
        "mandatory_date date, mandatory double, mandatory_share double",
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean interval ADP, latest date, row and code counts of the total series."""
    t = Panel.of(spark, data_dir).total
    return conform(
        t.agg(
            F.avg("backward_adp").alias("mean_backward_adp"),
            F.max("pull_date").alias("latest_date"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("detloc").alias("code_count"),
        ),
        "mean_backward_adp double, latest_date date, row_count bigint, code_count bigint",
    )


def last_n_releases(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` most recent release dates of the total series, newest first."""
    return conform(an.last_n_dates(Panel.of(spark, data_dir).total, n), "position int, pull_date date")


def balanced_panel(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Codes present on every one of the last ``n`` release dates."""
    t = Panel.of(spark, data_dir).total
    dates = an.last_n_dates(t, n)
    n_dates = dates.agg(F.count(F.lit(1)).alias("__n"))
    present = t.join(F.broadcast(dates), "pull_date", "inner").groupBy("detloc").agg(
        F.count_distinct("pull_date").alias("__k")
    )
    return conform(
        an.with_scalars(present, n_dates).where(F.col("__k") == F.col("__n")), "detloc string"
    )


def top_bed_days(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` largest cumulative person-day totals in the latest release."""
    rows = an.latest_rows(Panel.of(spark, data_dir).total).where(F.col("cumulative").isNotNull())
    top = an.top_k(rows, k, [F.desc("cumulative"), F.asc("detloc"), F.asc("source_file"), F.asc("row_idx")])
    return conform(top, "rank int, detloc string, name string, cumulative double")


def top_reporting_gap(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` rows, any date, with the largest backward-to-reported gap ratio."""
    rows = _reporting_gap(Panel.of(spark, data_dir).total).where(F.col("pct_diff_back").isNotNull())
    top = an.top_k(
        rows,
        k,
        [F.desc("pct_diff_back"), F.asc("detloc"), F.asc("pull_date"), F.asc("source_file"), F.asc("row_idx")],
    )
    return conform(top, "rank int, detloc string, pull_date date, pct_diff_back double")


def _interval_chart_data(p: Panel) -> DataFrame:
    first = _reporting_gap(first_of_date(p.total)).select(
        "detloc", "pull_date", "adp", "backward_adp", "pct_diff_back"
    ).where(F.col("adp").isNotNull())
    out = first.join(p.bounds, ["detloc", "pull_date"], "inner")
    return out.select(
        "detloc",
        "pull_date",
        "last_date",
        "next_date",
        F.coalesce("backward_adp", F.lit(0.0)).alias("height"),
        F.coalesce("adp", F.lit(0.0)).alias("reported"),
        "fy",
        "pct_diff_back",
    )


def interval_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per facility and release: bounds, height, label and gap ratio."""
    return conform(
        _interval_chart_data(Panel.of(spark, data_dir)),
        "detloc string, pull_date date, last_date date, next_date date, height double, "
        "reported double, fy string, pct_diff_back double",
    )


def _ever_positive(p: Panel) -> DataFrame:
    return (
        p.mandatory.where(F.col("mandatory") > 0)
        .groupBy("detloc")
        .agg(F.min("pull_date").alias("first_date"))
    )


def ever_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that ever reported a positive mandatory figure, with the first date."""
    return conform(_ever_positive(Panel.of(spark, data_dir)), "detloc string, first_date date")


def stacked_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory and discretionary bar segments per facility and release."""
    p = Panel.of(spark, data_dir)
    ever = p.mandatory.where(F.col("mandatory_back") > 0).select("detloc").distinct()
    ms = _mandatory_split(p).join(ever, "detloc", "left_semi")
    segs = ms.select(
        "detloc",
        "pull_date",
        "start_date",
        "fy",
        F.inline(
            F.array(
                F.struct(F.lit("mandatory").alias("segment"), F.lit(0.0).alias("y_low"), F.col("mandatory").alias("y_high")),
                F.struct(F.lit("discretionary").alias("segment"), F.col("mandatory").alias("y_low"), F.col("total").alias("y_high")),
            )
        ),
    )
    return conform(
        segs,
        "detloc string, pull_date date, segment string, y_low double, y_high double, "
        "start_date date, fy string",
    )


def _peer_position(p: Panel) -> DataFrame:
    lpe = _latest_per_entity(p)
    peers = an.peer_averages(p.total)
    joined = lpe.join(
        F.broadcast(peers.select("pull_date", "mean_alos", "mean_adp")), "pull_date", "left"
    )
    q = an.quadrant(F.col("alos"), F.col("backward_adp"), F.col("mean_alos"), F.col("mean_adp"))
    both = F.col("alos").isNotNull() & F.col("backward_adp").isNotNull()
    q = F.when(both, q)
    desc = F.create_map(*[x for k, v in an.QUADRANT_DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    out = joined.withColumn("quadrant", q)
    return out.select(
        "detloc",
        "pull_date",
        "quadrant",
        F.element_at(desc, F.col("quadrant")).alias("description"),
        "mean_alos",
        "mean_adp",
        F.when(F.col("quadrant").isNotNull(), F.lit("ok"))
        .when(both, F.lit("tie"))
        .otherwise(F.lit("no_data"))
        .alias("status"),
    )


def peer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's quadrant and peer means at its own last release."""
    return conform(
        _peer_position(Panel.of(spark, data_dir)),
        "detloc string, pull_date date, quadrant string, description string, "
        "mean_alos double, mean_adp double, status string",
    )


def chart_metadata(spark: SparkSession, data_dir: str, legend: DataFrame | None = None,
                   default_legend: tuple[float, float] = (0.1, 0.9)) -> DataFrame:
    """Per facility: chart title and subtitle with headline figures, axis tops
    and legend placement (from an optional ``legend`` table of detloc,
    x_pos, y_pos; first row per code, else the default)."""
    p = Panel.of(spark, data_dir)
    head = _headline_figures(p)
    lpe = _latest_per_entity(p).select("detloc", "name")
    bounds = an.scale_bounds(p.total).select("detloc", "standard", "special")
    out = lpe.join(head, "detloc", "left").join(bounds, "detloc", "left")
    if legend is not None:
        leg = legend.groupBy("detloc").agg(F.first("x_pos").alias("x_pos"), F.first("y_pos").alias("y_pos"))
        out = out.join(leg, "detloc", "left")
    else:
        out = out.withColumns({"x_pos": F.lit(None).cast("double"), "y_pos": F.lit(None).cast("double")})
    as_of = F.date_format("pull_date", "MMMM dd, yyyy")
    subtitle = F.format_string(
        "Reported ADP %s, interval ADP %s as of %s",
        F.coalesce(F.col("reported").cast("long").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("interval").cast("long").cast("string"), F.lit("n/a")),
        as_of,
    )
    mand_sub = F.when(
        F.col("mandatory").isNotNull(),
        F.format_string("Mandatory %s (%s%%) as of %s", F.col("mandatory").cast("long").cast("string"),
                        F.col("mandatory_share").cast("string"), F.date_format("mandatory_date", "MMMM dd, yyyy")),
    )
    return conform(
        out.select(
            "detloc",
            F.upper("name").alias("title"),
            subtitle.alias("subtitle"),
            mand_sub.alias("mandatory_subtitle"),
            "standard",
            "special",
            F.col("mandatory").alias("mandatory_count"),
            F.greatest(F.lit(100.0), F.col("standard")).alias("mandatory_axis"),
            F.coalesce("x_pos", F.lit(default_legend[0])).alias("legend_x"),
            F.coalesce("y_pos", F.lit(default_legend[1])).alias("legend_y"),
        ),
        "detloc string, title string, subtitle string, mandatory_subtitle string, standard double, "
        "special double, mandatory_count double, mandatory_axis double, legend_x double, legend_y double",
    )
