"""Connected components of a large graph by alternating star contraction.

Each round joins every node's neighbours to the smallest one (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), first the larger
neighbours, then the smaller ones, until every component is a star around its
smallest node. A node's neighbours are never gathered: a map-side aggregation finds
the smallest, and a join, which Spark can split where it is skewed, hands it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node among a node and its neighbours: the larger ones or all the smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    linked = both.join(lowest, "a")
    if larger:
        new = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        new = (linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
               .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return new.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, 64-bit); the component is its smallest node.

    Lineage is cut at the session's checkpoint folder after each round.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        ordered = _stars(_stars(ordered, larger=True), larger=False).checkpoint()
        seen = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (ordered.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
