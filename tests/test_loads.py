"""Daily loads: append, repeatable reload, and the quality gate between stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.jobs import ingestion
from tollgate.jobs.common import landed_calls, run_instant, scratch_store, seeded_store, stored
from tollgate.plans import loads

DAY = dt.date(2024, 7, 3)


def test_ingest_appends_valid_records_and_quarantines_the_rest(spark, sf001):
    store = seeded_store(spark, sf001, "t_ingest", ["service_orders"])
    before = store.read("service_orders").count()
    res = loads.ingest(store, landed_calls(spark, sf001), K.SERVICE_ORDERS, DAY, run_instant(DAY))
    assert res.rows_loaded + res.rows_rejected == res.rows_fetched
    after = store.read("service_orders")
    assert after.count() == before + res.rows_loaded
    assert after.where(F.col("ingested_at") == F.lit(run_instant(DAY))).count() == res.rows_loaded


def test_reload_is_repeatable(spark, sf001):
    store = seeded_store(spark, sf001, "t_reload", ["service_orders"])
    calls = landed_calls(spark, sf001)
    day = dt.date(2024, 6, 30)
    other = store.read("service_orders").where(F.col("order_date").isNull() | (F.col("order_date") != day))
    other_rows = sorted(map(tuple, other.collect()), key=str)
    loads.ingest(store, calls, K.SERVICE_ORDERS, day, run_instant(day), outside_day=True)
    once = sorted(map(tuple, store.read("service_orders").collect()), key=str)
    loads.ingest(store, calls, K.SERVICE_ORDERS, day, run_instant(day), outside_day=True)
    twice = sorted(map(tuple, store.read("service_orders").collect()), key=str)
    assert once == twice
    kept = store.read("service_orders").where(F.col("order_date").isNull() | (F.col("order_date") != day))
    assert sorted(map(tuple, kept.collect()), key=str) == other_rows


def test_failed_masters_block_transactions(spark, sf001):
    store = seeded_store(spark, sf001, "t_gate", [t.name for t in K.ALL_TABLES])
    verdicts = {v.table_name: v for v in loads.gated_daily_load(store, landed_calls(spark, sf001), DAY, run_instant(DAY))}
    assert verdicts["vehicles"].status == "failed" and verdicts["vehicles"].failed_checks
    assert {verdicts[t].status for t in ("service_orders", "sales_orders", "warranty_claims", "service_order_items")} == {
        "skipped"
    }


def test_passing_masters_open_the_next_stages(spark, sf001):
    names = [t.name for t in K.ALL_TABLES]
    store = seeded_store(spark, sf001, "t_gate_ok", [n for n in names if n not in ("vehicles", "spare_parts")])
    # Masters reduced to rows that pass their suites, made for the test.
    vehicles = stored(spark, sf001, "vehicles").where(
        F.col("year").between(2018, 2024) & F.col("plate_number").isNotNull()
    )
    parts = stored(spark, sf001, "spare_parts").where(F.col("unit_price") >= 0)
    store.seed("vehicles", vehicles)
    store.seed("spare_parts", parts)
    before = store.read("service_orders").count()
    verdicts = {v.table_name: v for v in loads.gated_daily_load(store, landed_calls(spark, sf001), DAY, run_instant(DAY))}
    assert verdicts["vehicles"].status == "passed" and verdicts["spare_parts"].status == "passed"
    for t in ("service_orders", "sales_orders", "warranty_claims"):
        assert verdicts[t].status in ("passed", "failed")
    assert store.read("service_orders").count() == before + verdicts["service_orders"].rows_loaded
    expected_items = "skipped" if verdicts["service_orders"].status == "failed" else ("passed", "failed")
    assert verdicts["service_order_items"].status in expected_items


def test_loading_a_day_again_does_not_double_its_quarantine(spark, sf001):
    store = scratch_store(spark, "twice")
    day, calls = dt.date(2024, 7, 3), landed_calls(spark, sf001)
    rejected = [loads.ingest(store, calls, K.SERVICE_ORDERS, day, run_instant(day)).rows_rejected for _ in range(2)]
    assert rejected[0] == rejected[1] == store.row_count("service_orders_quarantine") > 0


def test_store_runs_sql_over_its_tables(spark, sf001):
    got = ingestion.sql_query(spark, sf001, "SELECT count(*) AS n FROM {vehicles} JOIN {spare_parts} ON false")
    assert got.first()["n"] == 0
