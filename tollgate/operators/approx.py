"""Approximate dashboard aggregates: distinct counts, quantiles and heavy hitters.

All three are single grouped aggregates with bounded per-group state (an HLL++
sketch, a quantile summary, a counter), so they merge map-side and scale with the
data without gathering any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.operators.versions import dedupe_table

# Relative standard deviation of the HLL++ sketches (1%; a 5% error is five sigmas).
DISTINCT_RSD = 0.01
# Below this estimate the distinct count is recomputed exactly: small groups get exact
# answers, and the recount touches only their (bounded) rows.
EXACT_BELOW = 200
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per ``group``: exact row count and an estimate of distinct non-null ``value``s.

    Groups whose estimate is under EXACT_BELOW are recounted exactly, so they are exact.
    """
    est = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("_est"),
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select(group)
    exact = (
        df.where(F.col(value).isNotNull())
        .join(small, group, "left_semi")
        .select(group, value)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    j = est.join(exact, group, "left")
    return j.select(
        group,
        "rows",
        F.when(F.col("_est") < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0)))
        .otherwise(F.col("_est"))
        .cast("double")
        .alias("distinct_values"),
    )


def approx_distinct_vehicles_per_dealer(orders: DataFrame) -> DataFrame:
    """Orders and an estimate of distinct vehicles served, per dealer, over all rows."""
    out = approx_distinct_per_group(orders, "dealer_id", "vehicle_id")
    return out.select("dealer_id", F.col("rows").alias("orders"), F.col("distinct_values").alias("vehicles"))


def approx_cost_quantiles(orders: DataFrame) -> DataFrame:
    """Per service type: count of non-null costs and approximate p50, p90, p99."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["service_type", "total_cost"])
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = o.groupBy("service_type").agg(F.count("total_cost").alias("n"), q.alias("_q"))
    return agg.select(
        "service_type",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Heavy-hitter threshold: a part number on at least this share of all item lines.
HEAVY_HITTER_SHARE = 0.01


def frequent_parts(items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Part numbers on at least ``share`` of all non-null item lines, with line counts.

    Counting per part number is a partial aggregate whose state is one counter per
    distinct part, so the counts are exact at no extra cost; the total is a second
    counter over the same scan.
    """
    parts = items.where(F.col("part_number").isNotNull())
    counts = parts.groupBy("part_number").agg(F.count(F.lit(1)).alias("lines"))
    # The total is a scalar subquery over the (small) per-part counts.
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= F.lit(share) * total).select(
        "part_number", F.col("lines").cast("double").alias("lines")
    )
