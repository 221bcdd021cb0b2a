"""Taking in ``.xlsx`` releases as they are dropped into a folder.

Each file is read once: its typed lines go to ``lines``, by release date, and what became
of it to ``files``: stored or quarantined, with the reason.  Both are kept per batch, the
outcomes last; a batch that was cut short is written again in full, and the stream's
checkpoint leaves out files that are done.  A bad file never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.schema import INGESTED_DDL, SCHEMAS, conform
from adpanel.session import new_run_dir, stored_once
from adpanel.sources import workbooks, xlsx
from adpanel.sources.sinks import empty_files
from adpanel.sources.tables import table_path
from adpanel.streaming.refresh import parquet_stream

OUTCOMES = "file_name string, status string, reason string, pull_date date, rows bigint"


def take_in_batch(files: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store the lines and outcomes of some files ``(file_name, content)``."""
    batch = f"batch={batch_id:09d}"
    grid = stored_once(xlsx.grids(files), "workbook-grid")
    facts = stored_once(workbooks.file_facts(grid), "workbook-facts")
    lines = stored_once(conform(workbooks.typed_rows(workbooks.data_rows(grid, facts)), INGESTED_DDL), "workbook-lines")
    lines.write.mode("overwrite").partitionBy("pull_date").parquet(f"{out_dir}/lines/{batch}")
    names = files.select("file_name").distinct()
    found = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.max("pull_date").alias("pull_date"))
    reasons = workbooks.quarantine(grid, names, facts).replace("no_rows", "unreadable", "reason")
    stored = F.col("rows").isNotNull()
    outcomes = names.join(found, "file_name", "left").join(reasons, "file_name", "left").select(
        "file_name", F.when(stored, "stored").otherwise("quarantined").alias("status"),
        F.when(~stored, F.coalesce("reason", F.lit("no_data_rows"))).alias("reason"), "pull_date", F.coalesce("rows", F.lit(0)).alias("rows"))
    conform(outcomes, OUTCOMES).write.mode("overwrite").parquet(f"{out_dir}/files/{batch}")


def take_in(files: DataFrame, out_dir: str) -> None:
    """Take in every file of a stream ``(file_name, content)`` that is not done yet, and stop."""
    query = (
        files.writeStream.foreachBatch(lambda batch, batch_id: take_in_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", f"{out_dir}/_checkpoints")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def take_in_folder(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Take in the ``.xlsx`` files of a folder, of any depth, and return what became of
    every file so far.  Drop files into the folder under their final name, by a rename."""
    source = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    files = source.options(pathGlobFilter="*.xlsx", recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch).load(folder)
    take_in(files.select(F.regexp_extract("path", "[^/]+$", 0).alias("file_name"), "content"), out_dir)
    empty = [(name, "quarantined", "unreadable", None, 0) for name in empty_files(spark, folder, ".xlsx")]
    return read_outcomes(spark, out_dir).unionByName(spark.createDataFrame(empty, OUTCOMES))


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(OUTCOMES).parquet(f"{out_dir}/files/batch=*")


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed lines of all files taken in."""
    return conform(spark.read.schema(f"{INGESTED_DDL}, batch string").option("basePath", f"{out_dir}/lines").parquet(f"{out_dir}/lines"), INGESTED_DDL)


def take_in_release_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in archived workbooks as a stream of arriving files, and return what became of each."""
    out_dir = out_dir or new_run_dir(spark, "release-intake")
    take_in(parquet_stream(spark, table_path(data_dir, "workbook_files"), SCHEMAS["workbook_files"]), out_dir)
    return read_outcomes(spark, out_dir)
