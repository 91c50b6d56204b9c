"""Model quality bars on key-hash holdouts, and score ranges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tollgate.jobs.common import stored
from tollgate.plans import models as M


def test_approval_model(spark, sf001):
    run = M.warranty_approval(stored(spark, sf001, "warranty_claims"), stored(spark, sf001, "vehicles"))
    assert run.holdout_metric >= 0.70
    p = run.scores.agg(F.min("p_approve"), F.max("p_approve"), F.count("*")).first()
    assert p[2] > 0 and 0.0 <= p[0] <= p[1] <= 1.0


def test_hours_model_beats_planned_hours(spark, data_root):
    run = M.repair_hours(stored(spark, os.path.join(data_root, "sf0.1"), "service_orders"))
    assert run.holdout_metric <= run.baseline_metric
    assert run.scores.where(F.col("predicted_hours") < 0).count() == 0


def test_every_order_with_a_cost_is_scored(spark, sf001):
    orders = stored(spark, sf001, "service_orders")
    scores = M.cost_anomaly_scores(orders, stored(spark, sf001, "service_order_items")).cache()
    assert scores.count() == orders.where("order_id IS NOT NULL").select("order_id").distinct().count()
    assert scores.where("total_cost IS NOT NULL AND robust_z IS NULL").count() == 0
    assert scores.where("total_cost IS NOT NULL AND (brand IS NULL OR model IS NULL)").count() > 0


def test_defect_topics_join_languages(spark):
    # Made-up claims: two components, each described in two languages.
    texts = [("AC", "AC blows warm air"), ("AC", "AC tidak dingin"), ("Brakes", "pedal feels soft"), ("Brakes", "rem berbunyi keras")]
    rows = [(f"C{n}", c, t) for n, (c, t) in enumerate(texts * 10)]
    claims = spark.createDataFrame(rows, "claim_id string, component string, defect_description string")
    claims = claims.withColumn("ingested_at", F.current_timestamp())
    topics = {r["claim_id"]: r["topic"] for r in M.defect_topics(claims, k=2)[0].collect()}
    assert topics["C0"] == topics["C1"] != topics["C2"] == topics["C3"]


def test_smoothed_demand_counts_weeks_without_orders(spark):
    # Made-up demand of one part: six weeks, of which three have orders.
    quantities = [4.0, 0.0, 0.0, 7.0, 1.0, 0.0]
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=n) for n in range(6)]
    rows = [("D1", "P1", w, q) for w, q in zip(weeks, quantities) if q]
    weekly = spark.createDataFrame(rows, "dealer_id string, part_number string, week_start date, quantity double")
    level = quantities[0]
    for q in quantities[1:]:
        level += 0.3 * (q - level)
    got = M.smoothed_demand(weekly, F.lit(weeks[-1]), 0.3).first()
    assert abs(got["level"] - level) < 1e-9
    assert (got["history_weeks"], got["recent_4wk_mean"]) == (6, 2.0)
