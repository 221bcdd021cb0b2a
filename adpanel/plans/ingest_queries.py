"""Queries over arrived workbooks (cell grids) and the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.schema import INGESTED_DDL, conform
from adpanel.session import new_run_dir, stored_once
from adpanel.sources import workbooks, xlsx
from adpanel.sources.tables import Tables


def ingest_release_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed facility lines from the cell grids of arrived workbooks."""
    t = Tables(spark, data_dir)
    return conform(workbooks.ingest(t.sheet_rows), INGESTED_DDL)


def release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook -> release date; undated workbooks are left out."""
    t = Tables(spark, data_dir)
    return conform(workbooks.release_catalog(t.sheet_rows), "file_name string, pull_date date")


def latest_file(spark: SparkSession, data_dir: str, include: str = r"\.xlsx$",
                exclude: str | None = "draft") -> DataFrame:
    """The newest matching workbook by modification time."""
    t = Tables(spark, data_dir)
    return conform(workbooks.latest_file(t.release_files, include, exclude), "file_name string, modified_at timestamp")


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and normalised column names of every workbook."""
    t = Tables(spark, data_dir)
    return conform(
        workbooks.promoted_headers(t.sheet_rows),
        "file_name string, header_row int, position int, raw_header string, column_name string",
    )


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks that cannot be ingested, with the reason."""
    t = Tables(spark, data_dir)
    return conform(workbooks.quarantine(t.sheet_rows, t.release_files), "file_name string, reason string")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, text and numeric cell counts per release and measure."""
    t = Tables(spark, data_dir)
    return conform(
        workbooks.column_profile(t.sheet_rows),
        "pull_date date, measure string, blank_count bigint, text_count bigint, value_count bigint, "
        "all_whole boolean",
    )


def load_archive(files: DataFrame, out_dir: str) -> DataFrame:
    """Load ``.xlsx`` files ``(file_name, content)`` and return their typed lines.

    The lines are written to ``out_dir/lines`` by release date, the files that give none to
    ``out_dir/quarantine`` with the reason.  Every file is parsed once."""
    grid = stored_once(xlsx.grids(files), "workbook-grid")
    facts = stored_once(workbooks.file_facts(grid), "workbook-facts")
    lines = conform(workbooks.typed_rows(workbooks.data_rows(grid, facts)), INGESTED_DDL)
    lines.write.partitionBy("pull_date").parquet(f"{out_dir}/lines")
    lines = files.sparkSession.read.schema(INGESTED_DDL).parquet(f"{out_dir}/lines")
    empty = files.select("file_name").join(lines, "file_name", "left_anti")
    reasons = workbooks.quarantine(grid, files, facts)
    empty.join(reasons, "file_name", "left").select(
        "file_name", F.coalesce("reason", F.lit("no_data_rows")).alias("reason")
    ).write.parquet(f"{out_dir}/quarantine")
    return lines


def load_workbook_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed facility lines from archived workbooks as they were published."""
    files = Tables(spark, data_dir).workbook_files
    return conform(load_archive(files, out_dir or new_run_dir(spark, "workbook-archive")), INGESTED_DDL)
