"""The shared plan of one data folder: from stored lines to interval series.

``Panel`` builds each intermediate DataFrame once per instance and hands
the same object to every query that needs it, so one query plan never
rebuilds the same branch by hand.  Nothing is collected: every property is
a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.operators import cleaning, intervals, resolve
from adpanel.operators.rules import Rules
from adpanel.schema import BREAKDOWNS, LEVELS, STATUS, THREAT
from adpanel.session import stored_once
from adpanel.sources.sinks import files_signature
from adpanel.sources.tables import Tables, table_path

SUBPOPULATION_MEASURES = ["adp"] + LEVELS + STATUS
#: Columns that the subpopulation and mandatory series keep beside their estimates.
SERIES_KEY = ["detloc", "pull_date", "source_file", "row_idx"]


def total_input(rows: DataFrame) -> DataFrame:
    """What the total series takes from its lines.  Breakdowns stay behind: ``adp`` is all
    that the estimates need of them.  So does what follows from other columns: cleaned
    identities are made when they are read."""
    return rows.drop(*BREAKDOWNS, "mandatory", "adp_sec", "adp_gen", "adp_threat", "adp_any", "adp_total",
                     "loaded_at", "codes_for_row", *resolve.IDENTITY)


def breakdown_input(rows: DataFrame) -> DataFrame:
    """What the subpopulation, mandatory and threat series take from their lines."""
    return rows.select(*SERIES_KEY, *SUBPOPULATION_MEASURES, "mandatory", *THREAT)


def total_estimates(rows: DataFrame) -> DataFrame:
    """The total interval series with diagnostics columns."""
    return intervals.total_series(total_input(rows), "adp", diagnostics=True)


def subpopulation_estimates(rows: DataFrame, measures: list[str] = SUBPOPULATION_MEASURES) -> DataFrame:
    """Backward estimates of several measures."""
    return intervals.subpopulation_series(rows, measures).select(*SERIES_KEY, *[f"{m}_back" for m in measures])


def mandatory_estimates(rows: DataFrame) -> DataFrame:
    """Values, backward and central estimates of mandatory detention and the total."""
    measures = ("adp", "mandatory")
    return intervals.mandatory_series(rows, measures).select(*SERIES_KEY, *[f"{m}{kind}" for m in measures for kind in ("", "_back", "_central")])


@dataclass(frozen=True)
class Settings:
    """Release-calendar settings of a deployment.

    ``cutoff``: only releases after this date enter the interval series.
    ``bad_releases``: releases dropped from the total series only.
    ``start_overrides`` / ``end_overrides``: fixed chart interval bounds by
    release date.  ``bound_days``: default half-width of an end interval."""

    cutoff: str = "2023-09-30"
    bad_releases: tuple[str, ...] = ("2025-07-07",)
    start_overrides: dict = field(default_factory=lambda: {"2023-10-10": "2023-10-01"})
    end_overrides: dict = field(default_factory=lambda: {"2025-07-21": "2025-08-05"})
    bound_days: int = 14


#: Tables that a panel reads.
_INPUTS = ("facility_reports", "code_registry", "correction_rules", "operators", "locations", "prior_index")


def _folder_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Number, total size and latest modification of the files of each input
    table, on any file system, so a shared panel is rebuilt when one changes."""
    return tuple(files_signature(spark, table_path(data_dir, name)) for name in _INPUTS)


# Shared panels by (application, folder, folder signature).
_SHARED: dict[tuple, "Panel"] = {}


class Panel:
    """Lazy, shared intermediate tables of one data folder."""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Panel":
        """The shared panel of ``data_dir`` in this Spark application.

        Every query over the same folder reads the same resolved lines and
        interval series, stored once in the checkpoint folder, the way a
        scheduled run builds its series once and derives every report from
        it.  A changed local input table or a new Spark application gets a
        fresh panel."""
        key = (spark.sparkContext.applicationId, data_dir, _folder_signature(spark, data_dir))
        panel = _SHARED.get(key)
        if panel is None:
            for old in [k for k in _SHARED if k[:2] == key[:2]]:
                del _SHARED[old]
            panel = _SHARED[key] = cls(spark, data_dir)
        return panel

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings | None = None,
                 lines: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.settings = settings or Settings()
        self._lines = lines
        self._derived: dict[str, DataFrame] = {}

    def once(self, name: str, build) -> DataFrame:
        """A derived table that several queries read, built by
        ``build(panel)`` on first use and stored once per panel.  Meant for
        tables with about one row per code (or per code and release), which
        are cheap to store and expensive to rebuild inside every plan."""
        if name not in self._derived:
            self._derived[name] = stored_once(build(self), "panel")
        return self._derived[name]

    # ---- stored lines -------------------------------------------------
    @cached_property
    def stored(self) -> DataFrame:
        """Stored lines as read (or as given), copies included."""
        return self._lines if self._lines is not None else self.tables.facility_reports

    @cached_property
    def lines(self) -> DataFrame:
        """One row per distinct stored line: the clean layer every other
        table starts from.  It is read from the stored history each time, as
        only lines with copies take part in a shuffle."""
        return cleaning.distinct_lines(self.stored)

    @cached_property
    def rules(self) -> Rules:
        return Rules(self.tables.correction_rules)

    # ---- code resolution ----------------------------------------------
    @cached_property
    def id_map(self) -> DataFrame:
        """Distinct raw identities with their cleaned form.  Four branches of
        the crosswalk and the code map read it, so it is stored once instead
        of re-aggregating the stored lines for each."""
        return stored_once(resolve.identity_map(self.stored), "panel")

    @cached_property
    def identities(self) -> DataFrame:
        return resolve.identities(self.id_map)

    @cached_property
    def crosswalk_before_deny(self) -> DataFrame:
        return resolve.crosswalk_before_deny(
            self.identities, self.tables.code_registry, self.rules.overrides
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        return stored_once(resolve.build_crosswalk(self.crosswalk_before_deny, self.rules.denials), "panel")

    @cached_property
    def codes(self) -> DataFrame:
        """Raw identity -> code map; small next to the lines, stored once."""
        return stored_once(resolve.code_map(self.id_map, self.crosswalk), "panel")

    @cached_property
    def resolved(self) -> DataFrame:
        """Distinct stored lines, one row per (line, code), cleaned identity.

        The total, subpopulation and mandatory series all start here, so the
        code join runs once and the three series read the stored result.  Of the
        cleaned identity only the name, which all rules compare, is written; the
        rest is made from the stored identity when it is read."""
        rows = resolve.with_clean_identity(resolve.attach_codes(self.lines, self.codes)).drop("address", "city", "state")
        return resolve.with_clean_identity(stored_once(rows, "panel"))

    # ---- series inputs ------------------------------------------------
    def _in_window(self, df: DataFrame, drop_bad: bool) -> DataFrame:
        s = self.settings
        cond = F.col("detloc").isNotNull() & (F.col("pull_date") > F.lit(s.cutoff).cast("date"))
        if drop_bad and s.bad_releases:
            cond = cond & ~F.col("pull_date").isin(*[F.lit(d).cast("date") for d in s.bad_releases])
        return df.where(cond)

    @cached_property
    def total_rows(self) -> DataFrame:
        """Lines entering the total series: coded, in the release window,
        not excluded, patched, and with repeated lines (equal in everything
        but lineage) kept once at their least lineage."""
        rows = cleaning.with_category_totals(self.resolved)
        rows = self._in_window(rows, drop_bad=True)
        rows = cleaning.drop_excluded(rows, self.rules.exclusion_tests)
        # Peer figures and reports show these two as stored; no average depends on them.
        stored = {f"stored_{c}": F.col(c) for c in ("alos", "guaranteed_minimum")}
        rows = cleaning.apply_patches(rows.withColumns(stored), self.rules.patch_columns)
        rows = rows.drop("alos", "guaranteed_minimum").withColumnsRenamed({c: c.removeprefix("stored_") for c in stored})
        # Totals and cleaned names are functions of the stored content, so they need not be compared.
        rows = rows.drop("adp_sec", "adp_gen", "adp_threat", "adp_any", "adp_total", *resolve.IDENTITY)
        kept = cleaning.distinct_content(rows, ["source_file", "row_idx", "loaded_at"])
        return cleaning.with_category_totals(resolve.with_clean_identity(kept)).withColumn("adp", F.col("adp_total"))

    @cached_property
    def total(self) -> DataFrame:
        """The total interval series with diagnostics columns, stored once."""
        return resolve.with_clean_identity(stored_once(total_estimates(self.total_rows), "panel"))

    @cached_property
    def sub_rows(self) -> DataFrame:
        """Lines entering the subpopulation and mandatory series: coded, in the
        release window (the bad release kept), not excluded; repeats kept."""
        rows = cleaning.with_category_totals(self.resolved)
        rows = self._in_window(rows, drop_bad=False)
        rows = cleaning.drop_excluded(rows, self.rules.exclusion_tests)
        return rows.withColumn("adp", F.col("adp_any"))

    @cached_property
    def subpopulation(self) -> DataFrame:
        return stored_once(subpopulation_estimates(self.sub_rows), "panel")

    @cached_property
    def mandatory(self) -> DataFrame:
        return stored_once(mandatory_estimates(self.sub_rows), "panel")

    # ---- derived anchors ----------------------------------------------
    @cached_property
    def latest_date(self) -> DataFrame:
        """One row: the greatest pull_date of the total series as max_date."""
        return self.total.agg(F.max("pull_date").alias("max_date"))

    @cached_property
    def bounds(self) -> DataFrame:
        s = self.settings
        return intervals.interval_bounds(
            self.total, self.latest_date, s.start_overrides, s.end_overrides, default_days=s.bound_days
        )
