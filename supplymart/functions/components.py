"""Connected components of a graph of any size and shape.

Alternating star contraction: each step links every node's larger neighbours
(then its smaller ones) to the smallest node it knows. Long chains fold up, so
the number of steps grows with the logarithm of a chain's length. Every step
is a grouped minimum, combined before the shuffle, and an equi-join on the node.
The links of one node meet in one task of that join as pairs of ids, which are
streamed and can spill; they are never held as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.lineage import Scratch


def _to_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and the node: those
    larger than the node, or else all of them and the node itself."""
    smallest = (pairs.groupBy("node").agg(F.min("other").alias("smallest"))
                .withColumn("smallest", F.least("node", "smallest")))
    links = pairs.join(smallest, "node")
    if only_larger:
        links = links.filter(F.col("other") > F.col("node"))
    links = links.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    if not only_larger:
        links = links.unionByName(smallest.select("node", F.col("smallest").alias("other")))
    return links.filter(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: (``node``, ``component``).

    ``edges`` has two columns of one type. Direction and repeats don't matter;
    edges with a null end or from a node to itself are left out.
    """
    scratch = Scratch(edges.sparkSession)
    links = scratch.write(edges.toDF("a", "b").filter("a <> b")
                          .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars = scratch.write(_to_smallest(both, only_larger=True))
        scratch.release(links)
        links = scratch.write(_to_smallest(stars, only_larger=False))
        scratch.release(stars)
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("other", "component")
