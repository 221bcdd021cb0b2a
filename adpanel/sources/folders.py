"""Files of a folder as a table, made from their names, sizes and times alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpanel.functions.text import slug_filename


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``file_name``, ``modified_at`` and ``n_bytes`` of the files under ``folder``, of any
    depth, whose names match ``pattern``.  Files without content are left out.

    ``workbooks.latest_file`` finds the newest release in such a listing."""
    files = spark.read.format("binaryFile").options(pathGlobFilter=pattern, recursiveFileLookup=True).load(folder)
    # Spark opens no file unless its content is selected.
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("file_name"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("n_bytes"))


def missing_reports(reports: DataFrame, listing: DataFrame, name_col: str = "name") -> DataFrame:
    """The rows of ``reports`` whose report file is not in the listing, with its ``report_file``.

    Rows without a name have no file and count as missing."""
    files = listing.select(F.col("file_name").alias("report_file")).distinct()
    return reports.withColumn("report_file", slug_filename(name_col)).join(files, "report_file", "left_anti")
