"""Tables that a run stores for itself."""

import os
import time

from pyspark.sql import functions as F

from adpanel.session import RunTable, stored_once


def test_stored_tables_leave_no_shuffle_files(spark):
    def files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        found = disk.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().endswith(".data")}

    before = files()
    assert stored_once(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test").count() == 7
    stop = time.time() + 10
    while len(files() - before) > 1 and time.time() < stop:  # counting the rows leaves one
        time.sleep(0.2)
    assert len(files() - before) <= 1


def test_stored_tables_are_packed(spark):
    for df in (stored_once(spark.range(10), "test"), RunTable(spark.range(10), "test").df):
        assert all(os.path.basename(f).endswith(".zstd.parquet") for f in df.inputFiles())
