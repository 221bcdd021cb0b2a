"""Session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, adaptive
    execution on).  On a cluster, use the session the platform provides."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("adpanel")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``); on a
    cluster this is shared storage that every executor can reach, and a
    cluster session without one is an error.  Only a local session without
    one, as in tests, gets a fresh local folder."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; name a folder on shared storage that every "
                    "executor can reach"
                )
            d = tempfile.mkdtemp(prefix="adpanel-ckpt-")
            spark.conf.set("spark.checkpoint.dir", d)
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each query that runs inside as soon as it ends.

    Otherwise they stay on the executors' disks until the driver collects its garbage, so
    jobs that write one table after another fill the disks with files nobody reads again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: How intermediate tables are packed: a third smaller than with the default.
PACKED = {"compression": "zstd"}


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several plans read to the shared folder and read it back.

    It is computed once, later plans start from its files, and Spark knows its true size
    when it chooses a join.  Parquet lets each reader take only the columns and row groups
    it needs, and survives the loss of executors."""
    path = new_run_dir(df.sparkSession, label)
    with shuffles_freed(df.sparkSession):
        df.write.options(**PACKED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunTable:
    """A table that this run writes to a new folder and removes when it is done with it."""

    def __init__(self, df: DataFrame, label: str, partition_by: str | None = None):
        spark = df.sparkSession
        self._path = new_run_dir(spark, label)
        with shuffles_freed(spark):
            df.write.options(**PACKED).parquet(self._path, partitionBy=partition_by)
        self.df = spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Remove the table; no plan may read it after this."""
        sc = self.df.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
