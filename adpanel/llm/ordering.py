"""Neighbours in a global order without sorting everything in one task."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: the value of the following row
    in ascending order of ``id_col``, and for the last row that of the first.

    Rows are dealt to ranges of ids of about equal size; the first row of each
    range is also sent to the range before it.  Only the bounds of the ranges reach
    the driver.  Rows with equal ids follow each other in the order of ``columns``,
    null ids come first; a single row follows itself."""
    parts = max(1, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / parts for i in range(1, parts)]
    ids = rows.select(id_col)
    bounds = sorted(set(ids.agg(F.percentile_approx(id_col, shares or [0.5], 10 * parts)).first()[0] or []))
    # Binary search for the number of bounds below the id.
    steps = [1 << k for k in reversed(range(ceil(log2(len(bounds) + 1)) if bounds else 0))]
    if steps:
        limits = F.array(*map(F.lit, bounds))
        part = F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when(F.get(limits, at + step - 1) < F.col(id_col), at + step).otherwise(at))
    else:
        part = F.lit(0)
    dealt = rows.withColumn("__part", part).withColumn("__guest", F.lit(False))

    # The first id of each range; ranges without rows are skipped.
    firsts = ids.withColumn("__part", part).groupBy("__part").agg(F.min(id_col).alias("id"), F.count_if(F.col(id_col).isNull()).alias("nulls")).collect()
    firsts.sort(key=lambda r: r["__part"])
    if not firsts:
        return rows.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    order = [F.col("__guest"), F.col(id_col).asc_nulls_first(), *(F.col(c) for c in columns)]
    homes = [(r["__part"], None if r["nulls"] else r["id"], firsts[i - 1]["__part"]) for i, r in enumerate(firsts)]
    first = rows.sparkSession.createDataFrame(
        homes, f"__home int, __first {rows.schema[id_col].dataType.simpleString()}, __to int")
    guests = rows.join(F.broadcast(first), F.col(id_col).eqNullSafe(F.col("__first")))
    guests = guests.select(*rows.columns, F.col("__to").alias("__part"), F.lit(True).alias("__guest"))
    window = Window.partitionBy("__part").orderBy(*order)
    following = [F.lead(c).over(window).alias(f"next_{c}") for c in columns]
    return dealt.union(guests).select("*", *following).where(~F.col("__guest")).drop("__part", "__guest")
