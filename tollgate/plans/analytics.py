"""Workshop, sales and warranty analytics over the stored tables.

Inputs are first reduced to the latest version of each business key (reruns and
repeated loads otherwise double count). Aggregations use map-side partial
aggregation; joins of two large tables are sort-merge joins on their keys, with
aggregation pushed below the join wherever the result allows, so hot keys (a
busy dealer, a fleet vehicle) are collapsed before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.operators.sequences import with_neighbour
from tollgate.operators.versions import dedupe_table

COMPLETED = "Completed"
CANCELLED = "Cancelled"


def _sum_or_zero(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def dealer_daily_service_summary(orders: DataFrame) -> DataFrame:
    """Per (dealer_id, order_date): orders, completed, warranty and completed revenue."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["dealer_id", "order_date", "status", "is_warranty", "total_cost"])
    done = F.col("status") == COMPLETED
    return o.groupBy("dealer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("is_warranty")).alias("warranty"),
        F.coalesce(F.sum(F.when(done, F.col("total_cost"))), F.lit(0.0)).alias("revenue"),
    )


def parts_consumption(items: DataFrame) -> DataFrame:
    """Monthly quantity, lines and revenue per part number, labour lines left out."""
    i = dedupe_table(items, K.SERVICE_ORDER_ITEMS, ["part_number", "order_date", "quantity", "total_price"]).where(
        F.col("part_number").isNotNull() & (F.col("part_number") != K.LABOUR_PART_NUMBER)
    )
    month = F.trunc("order_date", "month").alias("month")
    return i.groupBy("part_number", month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total_price").alias("revenue"),
    )


def technician_utilization(orders: DataFrame) -> DataFrame:
    """Estimated against actual hours of each technician's completed orders."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["status", "technician_id", "estimated_hours", "actual_hours"]).where(
        (F.col("status") == COMPLETED)
        & F.col("technician_id").isNotNull()
        & F.col("estimated_hours").isNotNull()
        & F.col("actual_hours").isNotNull()
    )
    agg = o.groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("estimated_hours").alias("estimated"),
        F.sum("actual_hours").alias("actual"),
    )
    return agg.withColumn(
        "efficiency", F.when(F.col("actual") != 0, F.col("estimated") / F.col("actual"))
    )


def warranty_claim_summary(claims: DataFrame) -> DataFrame:
    """Claim counts, approval rate and amounts per (brand, model, component)."""
    c = dedupe_table(claims, K.WARRANTY_CLAIMS, ["brand", "model", "component", "claim_status", "claim_amount",
                                                 "approved_amount"])
    approved = F.col("claim_status").isin("Approved", "Paid")
    rejected = F.col("claim_status") == "Rejected"
    agg = c.groupBy("brand", "model", "component").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(approved).alias("approved"),
        F.count_if(rejected).alias("rejected"),
        F.sum("claim_amount").alias("claimed"),
        F.sum("approved_amount").alias("granted"),
    )
    decided = F.col("approved") + F.col("rejected")
    return agg.select(
        "brand", "model", "component", "claims", "approved", "rejected",
        F.when(decided > 0, F.col("approved") / decided).alias("approval_rate"),
        "claimed", "granted",
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Monthly units, revenue and discount share per region and payment type."""
    s = dedupe_table(sales, K.SALES_ORDERS, ["dealer_region", "sale_date", "sale_type", "final_price", "discount",
                                             "otr_price"])
    both = F.col("discount").isNotNull() & F.col("otr_price").isNotNull()
    agg = s.groupBy("dealer_region", F.trunc("sale_date", "month").alias("month"), "sale_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("final_price").alias("revenue"),
        F.sum(F.when(both, F.col("discount"))).alias("_d"),
        F.sum(F.when(both, F.col("otr_price"))).alias("_o"),
    )
    return agg.select(
        "dealer_region", "month", "sale_type", "units", "revenue",
        F.when(F.col("_o") != 0, F.col("_d") / F.col("_o")).alias("discount_share"),
    )


def warranty_eligibility(claims: DataFrame, vehicles: DataFrame, term_years: int) -> DataFrame:
    """Each claim judged against a warranty of ``term_years`` from the purchase date.

    Eligible when the claim date is on or before the purchase date plus the term
    (same month and day; 29 February rolls to 28 February).
    """
    c = dedupe_table(claims, K.WARRANTY_CLAIMS, ["vehicle_id", "purchase_date", "claim_date"])
    v = vehicles.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.max("purchase_date").alias("vehicle_purchase_date"), F.count(F.lit(1)).alias("_n")
    )
    # A vehicle id listed twice gives no single purchase date to compare with.
    v = v.select("vehicle_id", F.when(F.col("_n") == 1, F.col("vehicle_purchase_date")).alias("vehicle_purchase_date"))
    j = c.join(v, "vehicle_id", "left")
    end = F.add_months(F.col("purchase_date"), 12 * term_years)
    return j.select(
        "claim_id",
        "vehicle_id",
        "purchase_date",
        "vehicle_purchase_date",
        F.datediff("claim_date", "purchase_date").cast("int").alias("age_days"),
        (F.col("claim_date") <= end).alias("eligible"),
        F.col("purchase_date").eqNullSafe(F.col("vehicle_purchase_date")).alias("dates_agree"),
    )


def vehicle_service_history(orders: DataFrame) -> DataFrame:
    """Visits, first and last visit, completed spend and highest odometer per vehicle."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["vehicle_id", "status", "order_date", "total_cost", "mileage_in"])
    visit = F.coalesce(F.col("status") != CANCELLED, F.lit(True))
    return o.groupBy("vehicle_id").agg(
        F.count_if(visit).alias("visits"),
        F.min(F.when(visit, F.col("order_date"))).alias("first_visit"),
        F.max(F.when(visit, F.col("order_date"))).alias("last_visit"),
        F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, F.col("total_cost"))), F.lit(0.0)).alias("spend"),
        F.max("mileage_in").alias("max_mileage"),
    )


# A comeback is a repeat repair of the same component within this many days.
COMEBACK_DAYS = 30


def repeat_repairs(orders: DataFrame, within_days: int = COMEBACK_DAYS) -> DataFrame:
    """Repairs followed by another repair of the same component on the same vehicle
    at most ``within_days`` later."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["service_type", "status", "component", "order_date", "vehicle_id"]).where(
        (F.col("service_type") == "Repair")
        & F.coalesce(F.col("status") != CANCELLED, F.lit(True))
        & F.col("component").isNotNull()
        & F.col("order_date").isNotNull()
    ).select("vehicle_id", "component", "order_date", "order_id")
    nb = with_neighbour(o, ["vehicle_id", "component"], "order_date", "order_id", [], "next")
    gap = F.datediff(F.col("_nb.order_date"), F.col("order_date"))
    return nb.where(F.col("_nb").isNotNull() & (gap <= within_days)).select(
        "vehicle_id", "component", "order_id", F.col("_nb.order_id").alias("next_order_id"),
        gap.cast("int").alias("days_between"),
    )


def odometer_rollbacks(orders: DataFrame) -> DataFrame:
    """Visits whose odometer reading is below the vehicle's previous visit."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["vehicle_id", "order_date", "mileage_in"]).where(
        F.col("mileage_in").isNotNull() & F.col("order_date").isNotNull()
    ).select("vehicle_id", "order_date", "order_id", "mileage_in")
    nb = with_neighbour(o, ["vehicle_id"], "order_date", "order_id", ["mileage_in"], "previous")
    return nb.where(F.col("mileage_in") < F.col("_nb.mileage_in")).select(
        "vehicle_id", "order_id", "order_date", "mileage_in",
        F.col("_nb.order_id").alias("previous_order_id"), F.col("_nb.mileage_in").alias("previous_mileage"),
    )


def top_parts_per_dealer(items: DataFrame, orders: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` parts of each dealer by quantity fitted, labour excluded.

    Quantities are summed per (order, part) before the join and per (dealer, part)
    after it, so the ranking window sees one row per part of a dealer.
    """
    i = dedupe_table(items, K.SERVICE_ORDER_ITEMS, ["order_id", "part_number", "quantity"]).where(
        F.col("part_number").isNotNull()
        & (F.col("part_number") != K.LABOUR_PART_NUMBER)
        & F.col("quantity").isNotNull()
    )
    per_order = i.groupBy("order_id", "part_number").agg(F.sum("quantity").alias("q"))
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["dealer_id"]).select("order_id", "dealer_id")
    per_dealer = per_order.join(o, "order_id").groupBy("dealer_id", "part_number").agg(
        F.sum("q").cast("bigint").alias("quantity")
    )
    w = Window.partitionBy("dealer_id").orderBy(F.col("quantity").desc(), F.col("part_number").asc())
    return per_dealer.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "dealer_id", "rank", "part_number", "quantity"
    )


def leasing_company_share(sales: DataFrame) -> DataFrame:
    """Share of leasing sales per company within each dealer region."""
    s = dedupe_table(sales, K.SALES_ORDERS, ["sale_type", "dealer_region", "leasing_company"]).where(
        F.col("sale_type") == "Leasing"
    )
    per = s.groupBy("dealer_region", "leasing_company").agg(F.count(F.lit(1)).alias("sales"))
    region_total = F.sum("sales").over(Window.partitionBy("dealer_region"))
    return per.withColumn("share", F.col("sales") / region_total)


def open_orders_aging(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Open or in-progress orders dated on or before ``as_of``, with their age in days."""
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["dealer_id", "status", "order_date"]).where(
        F.col("status").isin("Open", "In Progress") & (F.col("order_date") <= F.lit(as_of))
    )
    return o.select(
        "order_id", "dealer_id", "status", "order_date",
        F.datediff(F.lit(as_of), F.col("order_date")).cast("int").alias("age_days"),
    )


def sale_to_service_retention(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Vehicles each dealer sold, and those later serviced anywhere or at that dealer.

    Service orders are reduced to the latest visit per vehicle and per (vehicle,
    dealer) before joining, so no vehicle's history is joined row by row.
    """
    s = dedupe_table(sales, K.SALES_ORDERS, ["dealer_id", "vehicle_id", "sale_date"]).where(
        F.col("sale_date").isNotNull()
    )
    sold = s.groupBy("dealer_id", "vehicle_id").agg(F.min("sale_date").alias("first_sale"))
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["vehicle_id", "dealer_id", "status", "order_date"]).where(
        F.coalesce(F.col("status") != CANCELLED, F.lit(True)) & F.col("order_date").isNotNull()
    )
    last_any = o.groupBy("vehicle_id").agg(F.max("order_date").alias("last_any"))
    last_same = o.groupBy("vehicle_id", "dealer_id").agg(F.max("order_date").alias("last_same"))
    j = sold.join(last_any, "vehicle_id", "left").join(last_same, ["vehicle_id", "dealer_id"], "left")
    return j.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("vehicles_sold"),
        F.count_if(F.col("last_any") >= F.col("first_sale")).alias("returned_any"),
        F.count_if(F.col("last_same") >= F.col("first_sale")).alias("returned_same"),
    )


# A warranty order should have a claim for its vehicle within this many days either side.
CLAIM_WINDOW_DAYS = 30


def warranty_orders_without_claim(orders: DataFrame, claims: DataFrame, window_days: int = CLAIM_WINDOW_DAYS) -> DataFrame:
    """Completed warranty orders with no claim for the vehicle within ``window_days``.

    The nearest claim date before and after each order day comes from a window over
    distinct (vehicle, day) rows, bounded per vehicle by the calendar; orders are
    never paired with claims one by one.
    """
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["is_warranty", "status", "order_date", "vehicle_id", "dealer_id",
                                               "total_cost"]).where(
        F.coalesce(F.col("is_warranty"), F.lit(False)) & (F.col("status") == COMPLETED) & F.col("order_date").isNotNull()
    )
    c = dedupe_table(claims, K.WARRANTY_CLAIMS, ["claim_date", "vehicle_id"]).where(
        F.col("claim_date").isNotNull() & F.col("vehicle_id").isNotNull()
    )
    claim_days = c.select("vehicle_id", F.col("claim_date").alias("day"), F.lit(True).alias("_claim")).distinct()
    order_days = o.select("vehicle_id", F.col("order_date").alias("day"), F.lit(False).alias("_claim")).distinct()
    days = claim_days.unionByName(order_days).groupBy("vehicle_id", "day").agg(F.bool_or("_claim").alias("_claim"))
    w = Window.partitionBy("vehicle_id").orderBy("day")
    claim_day = F.when(F.col("_claim"), F.col("day"))
    near = days.select(
        "vehicle_id", "day",
        F.last(claim_day, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
        F.first(claim_day, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("_after"),
    )
    j = o.join(near, (o["vehicle_id"] == near["vehicle_id"]) & (o["order_date"] == near["day"]), "left")
    covered = F.coalesce(
        (F.datediff(F.col("order_date"), F.col("_before")) <= window_days)
        | (F.datediff(F.col("_after"), F.col("order_date")) <= window_days),
        F.lit(False),
    )
    return j.where(~covered).select(
        o["order_id"], o["vehicle_id"], o["dealer_id"], o["order_date"], o["total_cost"]
    )


def dealer_attribute_conflicts(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Dealers whose copied city or region takes more than one value across both tables.

    Values are made distinct per dealer before they are gathered, so each list is
    bounded by the number of distinct cities or regions.
    """
    both = orders.select("dealer_id", "dealer_city", "dealer_region").unionByName(
        sales.select("dealer_id", "dealer_city", "dealer_region")
    )
    cities = both.select("dealer_id", F.col("dealer_city").alias("v")).where(F.col("v").isNotNull()).distinct()
    regions = both.select("dealer_id", F.col("dealer_region").alias("v")).where(F.col("v").isNotNull()).distinct()
    c = cities.groupBy("dealer_id").agg(F.sort_array(F.collect_list("v")).alias("cities"))
    r = regions.groupBy("dealer_id").agg(F.sort_array(F.collect_list("v")).alias("regions"))
    j = c.join(r, "dealer_id", "full")
    cities_col = F.coalesce(F.col("cities"), F.array().cast("array<string>"))
    regions_col = F.coalesce(F.col("regions"), F.array().cast("array<string>"))
    return j.select("dealer_id", cities_col.alias("cities"), regions_col.alias("regions")).where(
        (F.size("cities") > 1) | (F.size("regions") > 1)
    )


# Largest difference, in rupiah, at which an order's totals match its item lines.
RECONCILE_TOLERANCE = 1.0


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's parts and labour totals against the sums of its item lines."""
    i = dedupe_table(items, K.SERVICE_ORDER_ITEMS, ["order_id", "part_number", "total_price"])
    labour = F.coalesce(F.col("part_number") == K.LABOUR_PART_NUMBER, F.lit(False))
    per_order = i.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(~labour, F.col("total_price"))), F.lit(0.0)).alias("items_parts"),
        F.coalesce(F.sum(F.when(labour, F.col("total_price"))), F.lit(0.0)).alias("items_labor"),
    )
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["total_parts_cost", "total_labor_cost"]).select(
        "order_id", F.col("total_parts_cost").alias("order_parts"), F.col("total_labor_cost").alias("order_labor"),
        F.lit(True).alias("_has_order"),
    )
    j = per_order.join(o, "order_id", "full")
    close = (F.abs(F.col("items_parts") - F.col("order_parts")) <= RECONCILE_TOLERANCE) & (
        F.abs(F.col("items_labor") - F.col("order_labor")) <= RECONCILE_TOLERANCE
    )
    status = (
        F.when(F.col("_has_order").isNull(), F.lit("missing_order"))
        .when(F.col("lines").isNull(), F.lit("no_items"))
        .when(F.coalesce(close, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "order_id",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("items_parts"), F.lit(0.0)).alias("items_parts"),
        F.coalesce(F.col("items_labor"), F.lit(0.0)).alias("items_labor"),
        "order_parts", "order_labor", status.alias("status"),
    )
