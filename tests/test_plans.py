"""Physical plans: one scan per suite, pushed filters, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tollgate import contracts as K
from tollgate.jobs import analytics, quality
from tollgate.jobs.common import landed_calls
from tollgate.operators.suite import run_suite
from tollgate.sources import landing as L


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_suite_scans_its_table_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/service_orders.parquet")
    plan = plan_text(run_suite(df, "service_orders", K.SERVICE_ORDERS.checks("2024-06-30")))
    scans = [ln for ln in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", ln)]
    assert len(scans) == 1


def test_date_scoped_extract_pushes_filters(spark, sf001):
    calls = landed_calls(spark, sf001)
    plan = plan_text(L.request_outcomes(calls.where("endpoint = '/sales-orders' AND logical_date = DATE'2024-07-03'")))
    assert "PushedFilters" in plan and "logical_date" in plan.split("PushedFilters")[1][:400]


@pytest.mark.parametrize("job", [quality.check_suite, quality.daily_quality_report, quality.check_id_formats,
                                 analytics.top_parts_per_dealer, analytics.odometer_rollbacks,
                                 analytics.warranty_orders_without_claim])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_is_pruned(spark, sf001):
    plan = plan_text(analytics.technician_utilization(spark, sf001))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "defect" not in read_schema and "dealer_city" not in read_schema
