"""Skew-safe neighbour search and vehicle identity resolution against brute force."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tollgate.jobs.common import stored
from tollgate.operators.identity import vehicle_clusters
from tollgate.operators.sequences import with_neighbour


def test_neighbour_matches_plain_window(spark, sf001):
    orders = stored(spark, sf001, "service_orders").where(
        F.col("order_date").isNotNull() & F.col("order_id").isNotNull()
    ).select("vehicle_id", "order_date", "order_id", "mileage_in")
    orders = orders.dropDuplicates(["order_id"])
    w = Window.partitionBy("vehicle_id").orderBy("order_date", "order_id")
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        want = orders.select("order_id", fn("order_id").over(w).alias("nb")).collect()
        got = with_neighbour(orders, ["vehicle_id"], "order_date", "order_id", ["mileage_in"], direction)
        got = got.select("order_id", F.col("_nb.order_id").alias("nb")).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for vid, vin, plate in rows:
        find(vid)
        for kind, val in (("vin", vin), ("plate", plate)):
            if val is None or not val.strip():
                continue
            key = (kind, val.strip().upper())
            if key in owner:
                a, b = find(owner[key]), find(vid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = vid
    groups = {}
    for vid in parent:
        groups.setdefault(find(vid), []).append(vid)
    return {v: (min(g), len(g)) for g in groups.values() if len(g) > 1 for v in g}


def test_clusters_match_union_find(spark, sf001):
    vehicles = stored(spark, sf001, "vehicles")
    # Made-up vehicles forming a chain A-B (shared VIN, cased and padded) and B-C (shared plate).
    extra = spark.createDataFrame(
        [("VH-T-A-2020-1", "ZZZZZZZZZZZZZZZZ1", "Q 1 AAA"), ("VH-T-B-2020-2", " zzzzzzzzzzzzzzzz1", "Q 2 BBB"),
         ("VH-T-C-2020-3", None, "q 2 bbb "), ("VH-T-D-2020-4", "", None)],
        "vehicle_id string, vin string, plate_number string",
    )
    both = vehicles.select("vehicle_id", "vin", "plate_number").unionByName(extra)
    want = _brute_force_clusters([tuple(r) for r in both.collect()])
    got = {r["vehicle_id"]: (r["cluster_id"], r["size"]) for r in vehicle_clusters(both).collect()}
    assert got == want
    assert got["VH-T-C-2020-3"] == ("VH-T-A-2020-1", 3)
