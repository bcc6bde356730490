"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour.  Rounds grow
    with the logarithm of the longest path; each one is stored.  Edges from a
    node to itself are ignored; no edges give no rows.
    """
    now, before = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum("b")).first()
        if digest == before:
            break
        before = digest
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        linked = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(linked.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
    children = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return children.unionByName(roots)
