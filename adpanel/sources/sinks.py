"""Table outputs: versioned tables that are replaced atomically, JSON record
exports with explicit nulls, and dated slices.

A versioned table lives under ``<root>/v-<sortable stamp>``.  A version
counts once Spark's commit has written its ``_SUCCESS`` marker, so readers
never see a half-written table, and a new version replaces the previous one
for readers in a single step.  Older versions are left in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from adpanel.session import shuffles_freed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def empty_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Names of the files without content under ``path``, which Spark's readers pass over."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        if not status.getLen() and status.getPath().getName().endswith(suffix):
            found.append(status.getPath().getName())
    return found


def files_signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, total size and latest modification time of the files at ``path``;
    zeros when there is nothing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0, 0, 0
    files, n, size, latest = fs.listFiles(p, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        n, size, latest = n + 1, size + status.getLen(), max(latest, status.getModificationTime())
    return n, size, latest


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/v-*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    versions = sorted(str(s.getPath().getParent().toString()) for s in found)
    return versions[-1]


def version_stamp() -> str:
    """A unique name that sorts after those made before."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = root.rstrip("/") + "/" + version_stamp()
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    with shuffles_freed(df.sparkSession):
        w.save(path)
    return path


def read_version(spark: SparkSession, root: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    r = spark.read.format(fmt)
    if schema:
        r = r.schema(schema)
    return r.load(path)


def write_json_records(df: DataFrame, root: str) -> str:
    """JSON Lines export that writes null fields explicitly."""
    return write_version(df, root, fmt="json", options={"ignoreNullFields": "false"})
