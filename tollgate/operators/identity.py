"""Linking records that describe the same physical vehicle (connected components).

Vehicles and their identifying values (VIN, plate) form a bipartite graph. Each
round propagates the smallest vehicle id across one vehicle-value-vehicle hop with
two ``groupBy(...).min`` aggregates, which combine map-side, so a value shared by a
third of all vehicles is reduced per executor before it is shuffled. Labels are
checkpointed every round (lineage stays flat and a lost executor only repeats one
round). Each round also takes the label of the label, so the number of rounds grows with
the logarithm of the longest chain; the loop ends when no label changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import cut_lineage


def normalized_identifier(c: Column) -> Column:
    """Trimmed, upper-cased identifier; NULL when nothing is left."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)


def vehicle_links(vehicles: DataFrame) -> DataFrame:
    """Edges (vehicle_id, value) for each non-empty VIN and plate, kept apart by prefix."""
    vin = vehicles.select("vehicle_id", F.concat(F.lit("vin:"), normalized_identifier(F.col("vin"))).alias("value"))
    plate = vehicles.select(
        "vehicle_id", F.concat(F.lit("plate:"), normalized_identifier(F.col("plate_number"))).alias("value")
    )
    return (
        vin.unionByName(plate)
        .where(F.col("vehicle_id").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame, node: str = "vehicle_id", value: str = "value") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node."""
    edges = cut_lineage(edges.select(node, value).distinct())
    labels = cut_lineage(edges.groupBy(node).agg(F.col(node).alias("label")).select(node, "label"))
    while True:
        by_value = edges.join(labels, node).groupBy(value).agg(F.min("label").alias("_vl"))
        by_node = edges.join(by_value, value).groupBy(node).agg(F.min("_vl").alias("_nl"))
        # A label is itself a node, whose own label may be smaller still.
        further = labels.select(F.col(node).alias("_nl"), F.col("label").alias("_further"))
        new = cut_lineage(
            labels.join(by_node, node).join(further, "_nl")
            .select(node, F.least("label", "_further").alias("label"), (F.col("_further") < F.col("label")).alias("_moved"))
        )
        labels = new.select(node, "label")
        if new.where("_moved").isEmpty():
            return labels.withColumnRenamed("label", "component")


def vehicle_clusters(vehicles: DataFrame) -> DataFrame:
    """Vehicle ids sharing a VIN or plate, transitively: cluster_id (smallest id) and size,
    for clusters of two or more ids."""
    comps = connected_components(vehicle_links(vehicles))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("size") >= 2)
        .select("vehicle_id", F.col("component").alias("cluster_id"), F.col("size").cast("bigint").alias("size"))
    )
