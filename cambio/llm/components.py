"""Connected components of links between documents, by repeated joins over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Every step points each node's neighbours to the smallest one among them, first the larger
    neighbours and then the smaller ones, until only stars around the smallest node of each
    component are left. That takes a number of steps that grows with the logarithm of the
    size. A node with very many neighbours is never gathered: only minima are.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, state = materialize(edges, "links"), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = materialize(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
