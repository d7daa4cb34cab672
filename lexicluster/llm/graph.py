"""Connected components of a large graph, as repeated joins of its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.session import materialize


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest neighbour."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionAll(turned) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(smallest.select("a", F.col("m").alias("b"))))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (a, b): the smallest id that can be reached.

    Alternates the large-star and small-star steps until each node is linked to
    its component's smallest one, in a number of rounds that grows with the
    logarithm of the graph's size.  Each round is written to the shared folder.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    state = None
    while True:
        checksum = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == state or checksum[0] == 0:
            return edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        state = checksum
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "edges")
