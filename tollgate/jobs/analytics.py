"""Entry points of the analytics layer over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.jobs.common import CHECK_DATE, HISTORY_FIRST_DATE, scratch_store, stored
from tollgate.operators import approx as A
from tollgate.plans import analytics as P
from tollgate.plans import claim_orders, fleet

# Warranty term, in whole years, used by the eligibility entry point.
WARRANTY_TERM_YEARS = 3


def dealer_daily_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, completed and warranty orders and completed revenue per dealer and day."""
    return P.dealer_daily_service_summary(stored(spark, data_dir, "service_orders"))


def parts_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly workshop usage per part number, labour excluded."""
    return P.parts_consumption(stored(spark, data_dir, "service_order_items"))


def technician_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated against actual labour hours per technician on completed orders."""
    return P.technician_utilization(stored(spark, data_dir, "service_orders"))


def warranty_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim outcomes and amounts per brand, model and component."""
    return P.warranty_claim_summary(stored(spark, data_dir, "warranty_claims"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units, revenue and discount share per region and payment type."""
    return P.sales_summary(stored(spark, data_dir, "sales_orders"))


def warranty_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim judged against a warranty term counted from the purchase date."""
    return P.warranty_eligibility(
        stored(spark, data_dir, "warranty_claims"), stored(spark, data_dir, "vehicles"), WARRANTY_TERM_YEARS
    )


def vehicle_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, first and last visit, spend and highest odometer per vehicle."""
    return P.vehicle_service_history(stored(spark, data_dir, "service_orders"))


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs of the same component on the same vehicle within 30 days of each other."""
    return P.repeat_repairs(stored(spark, data_dir, "service_orders"))


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose odometer reading is lower than at the vehicle's previous visit."""
    return P.odometer_rollbacks(stored(spark, data_dir, "service_orders"))


def top_parts_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five parts each dealer's workshop fitted most, labour excluded."""
    return P.top_parts_per_dealer(stored(spark, data_dir, "service_order_items"), stored(spark, data_dir, "service_orders"))


def leasing_company_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leasing sales per leasing company within each region."""
    return P.leasing_company_share(stored(spark, data_dir, "sales_orders"))


def open_orders_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and in-progress orders at the end of the stored history, with their age."""
    return P.open_orders_aging(stored(spark, data_dir, "service_orders"), CHECK_DATE)


def sale_to_service_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles each dealer sold that came back for service, anywhere and at that dealer."""
    return P.sale_to_service_retention(stored(spark, data_dir, "sales_orders"), stored(spark, data_dir, "service_orders"))


def warranty_orders_without_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed warranty orders with no claim for the vehicle within 30 days."""
    return P.warranty_orders_without_claim(
        stored(spark, data_dir, "service_orders"), stored(spark, data_dir, "warranty_claims")
    )


def match_claims_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warranty claim with the workshop order behind it, and what was claimed beyond its cost."""
    return claim_orders.match_claims_to_orders(stored(spark, data_dir, "warranty_claims"), stored(spark, data_dir, "service_orders"))


def dealer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers whose copied city or region disagrees across rows and tables."""
    return P.dealer_attribute_conflicts(stored(spark, data_dir, "service_orders"), stored(spark, data_dir, "sales_orders"))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's parts and labour totals against the sums of its item lines."""
    return P.order_item_reconciliation(stored(spark, data_dir, "service_orders"), stored(spark, data_dir, "service_order_items"))


def approx_distinct_vehicles_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated distinct vehicles per dealer over the whole history."""
    return A.approx_distinct_vehicles_per_dealer(stored(spark, data_dir, "service_orders"))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order cost per service type."""
    return A.approx_cost_quantiles(stored(spark, data_dir, "service_orders"))


def frequent_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part numbers on at least 1% of all item lines, with their line counts."""
    return A.frequent_parts(stored(spark, data_dir, "service_order_items"))


def parts_fitted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parts that at least 1% of all orders with parts hold together."""
    return fleet.parts_fitted_together(stored(spark, data_dir, "service_order_items"))


def claim_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per vehicle-year by model and age over the stored history."""
    return fleet.claim_rate_by_age(
        stored(spark, data_dir, "vehicles"), stored(spark, data_dir, "warranty_claims"), HISTORY_FIRST_DATE, CHECK_DATE
    )


def dealer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dealer table built from copied attributes, written and read back."""
    store = scratch_store(spark, "dealers")
    tables = [stored(spark, data_dir, name) for name in ("vehicles", "service_orders", "sales_orders", "warranty_claims")]
    store.write(fleet.dealers(*tables), "dealers", "TRUNCATE")
    return store.read("dealers")
