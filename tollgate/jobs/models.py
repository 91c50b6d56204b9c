"""Entry points of the learned and statistical models, and of vehicle identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.jobs.common import stored
from tollgate.operators.identity import vehicle_clusters
from tollgate.plans import models as M


def warranty_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability of every claim still awaiting a decision."""
    run = M.warranty_approval(stored(spark, data_dir, "warranty_claims"), stored(spark, data_dir, "vehicles"))
    return run.scores


def repair_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted labour hours of every open or in-progress order."""
    return M.repair_hours(stored(spark, data_dir, "service_orders")).scores


def cost_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's cost scored against its peers, with billing-check reasons."""
    return M.cost_anomaly_scores(stored(spark, data_dir, "service_orders"), stored(spark, data_dir, "service_order_items"))


def parts_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly demand per dealer and part for the next four weeks."""
    return M.parts_demand_forecast(stored(spark, data_dir, "service_order_items"), stored(spark, data_dir, "service_orders"))


def defect_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's dominant defect theme, with the theme's top terms."""
    per_claim, topics = M.defect_topics(stored(spark, data_dir, "warranty_claims"))
    return per_claim.join(topics, "topic", "left").select("claim_id", "topic", "topic_weight", "top_terms")


def vehicle_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids that share a VIN or plate, transitively, grouped into clusters."""
    return vehicle_clusters(stored(spark, data_dir, "vehicles"))
