"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored


def _hooked(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, hooked to the least node next to it; then every node's smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that both sides of the join are plain shuffles and Spark can split a node with very many edges.
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "component-least")
    up = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
          .distinct())
    down = up.groupBy("a").agg(F.min("b").alias("least"))
    return (up.join(down, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(down.withColumnRenamed("least", "b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``: long); components carry their least node.

    Alternates two hooking steps until each component is a star around its least node.  Each works on
    rows of edges, never on a node's whole neighbourhood, so a node may have any number of neighbours.
    Loops and repeated edges do no harm; an empty table gives an empty one.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        edges = stored(_hooked(edges), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
