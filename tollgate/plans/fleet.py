"""Reports that need more than one grouping: parts fitted together, claims by vehicle age, dealers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.operators.versions import dedupe_table


def parts_fitted_together(items: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Pairs of parts that at least ``least_share`` of all orders with a part hold together.

    Parts rarer than that are dropped before any pair is made, so an order is left with few
    parts however many lines it has, and the lines are never joined with themselves.
    Labour lines, null part numbers, quantities and repeated lines don't count.
    """
    fitted = items.where(
        F.col("order_id").isNotNull() & F.col("part_number").isNotNull() & (F.col("part_number") != K.LABOUR_PART_NUMBER)
    ).select("order_id", "part_number").distinct()
    total = fitted.agg(F.count_distinct("order_id").alias("n"))  # one row
    parts = fitted.groupBy("part_number").agg(F.count(F.lit(1)).alias("held")).crossJoin(F.broadcast(total))
    # At most the mean number of parts on an order divided by the share are left.
    common = parts.where(F.col("held") / F.col("n") >= least_share)
    orders = fitted.join(common.select("part_number", "held", "n"), "part_number").groupBy("order_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("part_number", "held"))).alias("parts"))
    pairs = orders.select("n", "parts", F.posexplode("parts").alias("i", "a")).select(
        "n", "a", F.explode(F.slice("parts", F.col("i") + 2, F.size("parts"))).alias("b"))
    n, a, b = F.col("n"), F.col("a.held"), F.col("b.held")
    return (
        pairs.groupBy("n", "a", "b").agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("support", F.col("orders") / n).where(F.col("support") >= least_share)
        .select(
            F.col("a.part_number").alias("part_a"), F.col("b.part_number").alias("part_b"), "orders", "support",
            (F.col("orders") / a).alias("confidence_ab"), (F.col("orders") / b).alias("confidence_ba"),
            (F.col("support") / ((a / n) * (b / n))).alias("lift"))
    )


def _birthday(purchase: Column, years: Column) -> Column:
    """The day on which a vehicle is ``years`` old; bought on 29 February, that is the 28th in other years."""
    return F.add_months(purchase, years * 12)


def _age(purchase: Column, day: Column) -> Column:
    """Whole years from ``purchase`` to ``day``."""
    years = F.year(day) - F.year(purchase)
    return years - F.when(_birthday(purchase, years) > day, 1).otherwise(0)


def claim_rate_by_age(vehicles: DataFrame, claims: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Claims per vehicle-year for each model and age, over the days [first, last].

    Each vehicle's days in the range are cut at its birthdays and counted for the age it had,
    whether or not it had a claim. Claims count once, as last loaded, if their vehicle is known
    and was bought by then.
    """
    bought = F.col("purchase_date")
    fleet = vehicles.select("vehicle_id", "brand", "model", "purchase_date").where(bought.isNotNull())
    start, end = F.greatest(bought, F.lit(first)), F.lit(last)
    ages = fleet.where(bought <= end).select("brand", "model", "purchase_date", F.explode(F.sequence(_age(bought, start), _age(bought, end))).alias("age_years"))
    age = F.col("age_years")
    until = F.least(F.date_sub(_birthday(bought, age + 1), 1), end)
    since = F.greatest(_birthday(bought, age), F.lit(first))
    exposure = ages.select("brand", "model", "age_years", (F.datediff(until, since) + 1).alias("days"), F.lit(0).alias("claim"))
    day = F.col("claim_date")
    latest = dedupe_table(claims, K.WARRANTY_CLAIMS, ["vehicle_id", "claim_date"]).where(day.between(F.lit(first), end))
    dated = latest.join(fleet, "vehicle_id").where(day >= bought).select(
        "brand", "model", _age(bought, day).alias("age_years"), F.lit(0).alias("days"), F.lit(1).alias("claim"))
    return (
        exposure.unionByName(dated).groupBy("brand", "model", "age_years")
        .agg(F.sum("days").alias("vehicle_days"), F.sum("claim").alias("claims")).where("vehicle_days > 0")
        .withColumn("claims_per_vehicle_year", F.col("claims") * F.lit(365.25) / F.col("vehicle_days"))
    )


def dealers(vehicles: DataFrame, orders: DataFrame, sales: DataFrame, claims: DataFrame) -> DataFrame:
    """One row for each dealer id in the four tables, with the city and region most of its orders name.

    An order counts once for each value its rows name, so repeated rows carry no weight; ties go
    to the first value in byte order. A conflict is flagged where the rows name several values.
    """
    copies = orders.select("dealer_id", F.lit("order").alias("kind"), F.col("order_id").alias("id"), "dealer_city", "dealer_region").unionByName(
        sales.select("dealer_id", F.lit("sale").alias("kind"), F.col("sale_id").alias("id"), "dealer_city", "dealer_region"))
    out = vehicles.select("dealer_id").unionByName(claims.select("dealer_id")).unionByName(copies.select("dealer_id"))
    out = out.where("dealer_id is not null").distinct()
    for column, flag in (("dealer_city", "city_conflict"), ("dealer_region", "region_conflict")):
        named = copies.where(F.col(column).isNotNull()).select("dealer_id", "kind", "id", column).distinct()
        votes = named.groupBy("dealer_id", column).agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("dealer_id").agg(F.min(F.struct(-F.col("n"), column))[column].alias(column), (F.count(F.lit(1)) > 1).alias(flag))
        out = out.join(best, "dealer_id", "left")
    return out.select("dealer_id", "dealer_city", "dealer_region", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("city_conflict", "region_conflict")])
