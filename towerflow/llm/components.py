"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerflow.session import new_work_dir


def component_ids(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node that it knows.  Both
    shrink trees to stars, in about as many rounds as the logarithm of their depth.  Neighbours are only
    ever aggregated to a minimum, so a node with very many links fits anywhere, and each round is
    written to the shared work folder, which also cuts the lineage.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        return stored, stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def linked_to_least(edges: DataFrame) -> DataFrame:
        """``a``'s neighbours ``b`` and itself, linked to the least of them."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    larger_first = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, state = written(larger_first, "0")
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        large = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = linked_to_least(large)
        small = known.select(F.col("b").alias("a"), F.col("least").alias("b")).union(known.select("a", "least")).where("a > b").distinct()
        edges, now = written(small, str(turn))
        if now == state:
            break
        state = now
    # Every edge now goes from a node to its component's smallest.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
