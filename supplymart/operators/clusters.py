"""Likely duplicate customers: connected components of outlets sharing identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.components import connected_components

def identifier_links(active: DataFrame) -> DataFrame:
    """(outlet_id, key) for every non-null tax number and phone of an active outlet."""
    gst = active.filter(F.col("gst_number").isNotNull()).select(
        "outlet_id", F.concat(F.lit("gst:"), F.col("gst_number")).alias("key"))
    phone = active.filter(F.col("phone").isNotNull()).select(
        "outlet_id", F.concat(F.lit("phone:"), F.col("phone")).alias("key"))
    return gst.unionByName(phone).distinct()


def outlet_duplicate_clusters(active: DataFrame) -> DataFrame:
    """Outlets in clusters of two or more linked by a shared tax number or phone.

    Each identifier links its outlets to the smallest of them, so an identifier
    shared by many outlets adds one link per outlet.
    """
    links = identifier_links(active)
    first = links.groupBy("key").agg(F.min("outlet_id").alias("first"))
    labels = connected_components(links.join(first, "key").select("outlet_id", "first"))
    # The smallest outlet of a cluster has no label of its own.
    members = labels.toDF("outlet_id", "cluster_id")
    members = members.unionByName(members.select(F.col("cluster_id").alias("outlet_id"), "cluster_id").distinct())
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("outlet_id", "cluster_id", "cluster_size")
