"""Linking warranty claims to the workshop orders behind them.

The data never records which order a claim pays for. Claims and orders of one vehicle that
lie close in time may belong together, and the closest ones are paired first. A pair that is
the best one left for both its claim and its order can be formed whatever happens elsewhere,
so all such pairs are formed at once, and again among the rest until no pair is left. No
vehicle's rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.operators.versions import dedupe_table
from tollgate.session import cut_lineage

MATCH_DAYS = 30


def _possible_pairs(claims: DataFrame, orders: DataFrame, within_days: int) -> DataFrame:
    """``claim_id``, ``order_id`` and what ranks a pair; the smallest rank is the best pair.

    Dates are cut into stretches, and a claim meets the orders of its own and both
    neighbouring ones, so a busy vehicle's whole history is not compared with itself.
    """
    stretch = lambda c: F.floor(F.unix_date(c) / (within_days + 1))
    at = stretch(F.col("claim_date"))
    c = claims.select("vehicle_id", "claim_id", "claim_date", F.col("component").alias("claimed"), F.explode(F.array(at - 1, at, at + 1)).alias("stretch"))
    o = orders.select("vehicle_id", "order_id", "order_date", "component", stretch(F.col("order_date")).alias("stretch"))
    apart = F.abs(F.date_diff("order_date", "claim_date"))
    other = ~F.coalesce(F.col("component") == F.col("claimed"), F.lit(False))
    return c.join(o, ["vehicle_id", "stretch"]).where(apart <= within_days).select(apart.alias("apart"), other.alias("other"), "claim_id", "order_id")


def match_claims_to_orders(claims: DataFrame, orders: DataFrame, within_days: int = MATCH_DAYS) -> DataFrame:
    """Every claim with the completed warranty order it is linked to, if any.

    Repeated rows are reduced to their latest version first. A claim and an order of the same
    vehicle, at most ``within_days`` apart, can pair, and each joins one pair at most. The
    fewest days apart come first, then equal components, then the smaller ids. ``excess`` is
    what was claimed beyond the order's cost. The number of passes grows with how many claims
    and orders one vehicle has on the same day, not with the tables.
    """
    c = cut_lineage(dedupe_table(claims, K.WARRANTY_CLAIMS, ["vehicle_id", "claim_date", "claim_amount", "component"]))
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["vehicle_id", "order_date", "component", "status", "is_warranty", "total_cost"])
    o = cut_lineage(o.where(F.col("is_warranty") & (F.col("status") == "Completed")))
    left = cut_lineage(_possible_pairs(c, o, within_days))
    rank = F.min(F.struct(*left.columns)).alias("best")
    formed = left.select("claim_id", "order_id").limit(0)
    while not left.isEmpty():
        ids = ("best.claim_id", "best.order_id")
        now = cut_lineage(left.groupBy("claim_id").agg(rank).select(*ids).join(
            left.groupBy("order_id").agg(rank).select(*ids), ["claim_id", "order_id"]))
        formed = formed.unionByName(now)
        left = cut_lineage(left.join(now.select("claim_id"), "claim_id", "left_anti").join(now.select("order_id"), "order_id", "left_anti").select(*left.columns))
    linked = formed.join(o.select("order_id", "order_date", F.col("total_cost").alias("order_cost")), "order_id")
    return c.join(linked, "claim_id", "left").select(
        "claim_id", "vehicle_id", "claim_date", "claim_amount", "order_id",
        F.date_diff("order_date", "claim_date").alias("days_between"), "order_cost",
        (F.col("claim_amount") - F.col("order_cost")).alias("excess"))
