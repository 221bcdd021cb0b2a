"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.session import new_run_dir


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every
    node of an edge.  Nodes are integers.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of a component's diameter; minima are combined
    before the shuffle, so a node with very many edges is no burden."""
    spark = edges.sparkSession
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before = None
    while True:
        path = new_run_dir(spark, "components")
        pairs.write.parquet(path)
        pairs = spark.read.schema("u long, v long").parquet(path)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(pairs.select("v", "v").distinct())
        before = state
        # Larger neighbours of every node move to its least neighbour, or to the node itself.
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Then each node and its smaller neighbours move to the least of them.
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = moved.union(least.select("u", "m")).where("u > v").distinct()
