"""Clean tables, removal of faulty rows, replay of quarantined records and loads of many days."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.jobs.common import landed_calls
from tollgate.operators import cleaning
from tollgate.operators import records as R
from tollgate.operators.sinks import TableStore
from tollgate.plans import loads, replay
from tollgate.session import fresh_dir

RUN_AT = dt.datetime(2024, 7, 12, 18, tzinfo=dt.UTC)


@pytest.fixture()
def store(spark):
    return TableStore(spark, fresh_dir(spark, "clean"), f"t_{uuid.uuid4().hex[:8]}")


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def _faults(row) -> list[str]:
    """Checks that a service order breaks, told one by one."""
    out = [f"no_null_{c}" for c in ("order_id", "order_date", "dealer_id", "vehicle_id", "service_type") if row[c] is None]
    out += ["no_negative_total_cost"] if row["total_cost"] is not None and row["total_cost"] < 0 else []
    out += ["valid_status"] if row["status"] is not None and row["status"] not in K.ORDER_STATUSES else []
    return out + (["valid_service_type"] if row["service_type"] is not None and row["service_type"] not in K.SERVICE_TYPES else [])


def _orders(spark, odd):
    return spark.read.parquet(f"{odd}/service_orders.parquet").select(*K.SERVICE_ORDERS.column_names)


def test_clean_orders(spark, odd):
    rows = _orders(spark, odd)
    cleaned = cleaning.clean(rows, K.SERVICE_ORDERS)
    ids = {r["order_id"] for r in rows.collect() if r["order_id"] is not None}
    right = {v.lower(): v for v in (*K.ORDER_STATUSES, *K.SERVICE_TYPES)}
    newest = {r["order_id"]: r["at"] for r in rows.groupBy("order_id").agg(F.max("ingested_at").alias("at")).collect()}
    found = cleaned.collect()
    assert sorted(r["order_id"] for r in found) == sorted(ids)
    for r in found:
        assert r["ingested_at"] == newest[r["order_id"]] and r["failed_checks"] == _faults(r)
        assert all(r[c] is None or r[c] in right.values() or r[c].strip(" ").lower() not in right for c in ("status", "service_type"))
    assert _rows(cleaning.clean(cleaned, K.SERVICE_ORDERS)) == _rows(cleaned)


def test_faulty_rows_are_moved_once(spark, store, odd, monkeypatch):
    rows = _orders(spark, odd)
    # Made up: rows with a bad status and no date, and a master table without a sound row.
    rows = rows.unionByName(rows.limit(3).withColumns({"order_date": F.lit(None).cast("date"), "status": F.lit("lost")}))
    parts = spark.read.parquet(f"{odd}/spare_parts.parquet").withColumn("unit_price", F.lit(-1.0))
    store.seed("service_orders", rows)
    store.seed("spare_parts", parts)
    before = [r for r in rows.collect()]
    tables = (K.SERVICE_ORDERS, K.SPARE_PARTS)

    switch, calls = TableStore.replace_partitions, []

    def stops_second_time(self, *args, **kwargs):
        calls.append(args[1])
        if len(calls) == 2:
            raise OSError("stopped")
        return switch(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "replace_partitions", stops_second_time)
    with pytest.raises(OSError):
        cleaning.remove_faulty_rows(store, tables)
    assert calls == ["service_orders_removed", "service_orders"]
    assert _rows(store.read("service_orders")) == Counter(map(str, before))
    monkeypatch.undo()

    removed = cleaning.remove_faulty_rows(store, tables)
    bad = [r for r in before if _faults(r)]
    assert Counter((r["key_value"], tuple(r["failed_checks"])) for r in removed.where("table_name = 'service_orders'").collect()) == Counter(
        (r["order_id"], tuple(_faults(r))) for r in bad)
    assert removed.where("table_name = 'spare_parts'").count() == parts.count() and store.read("spare_parts").count() == 0
    assert _rows(store.read("service_orders")) == Counter(str(r) for r in before if not _faults(r))
    kept = store.spark.table(store.qualified("service_orders_removed")).select(*K.SERVICE_ORDERS.column_names)
    assert _rows(kept) == Counter(map(str, bad))
    assert cleaning.remove_faulty_rows(store, tables).count() == 0


def _claim(i, **more):
    return {"claim_id": f"C{i}", "claim_date": f"2024-07-0{1 + i % 3}", "vehicle_id": "V1"} | more


def test_replay_moves_records_once(spark, store, monkeypatch):
    # Made-up records: fields that no one declared, one that stays unknown, one body that could not be read.
    texts = [json.dumps(_claim(i, promo_code="P")) for i in range(6)] + [json.dumps(_claim(6, promo_code="P", other=1)), "7"]
    landed = [("/warranty-claims", dt.date(2024, 7, 1 + i % 2), 9, i, t, False) for i, t in enumerate(texts)]
    landed.append(("/warranty-claims", dt.date(2024, 7, 1), 10, None, None, True))
    spec = K.WARRANTY_CLAIMS
    elements = spark.createDataFrame(landed, "endpoint string, logical_date date, request_id long, position int, record string, bad_envelope boolean")
    old = spark.createDataFrame([json.dumps(_claim(9))], "string").select(F.col("value").alias("record"), F.lit(1).alias("request_id"), F.lit(0).alias("position"))
    store.seed(spec.name, R.stamp(R.conform(old, spec), spec, dt.datetime(2024, 7, 1, tzinfo=dt.UTC)))
    assert loads.quarantine(store, R.conform(elements, spec), spec) == 9
    changed = replay.with_column(spec, K.ColumnSpec("promo_code", K.STRING, False, "A campaign's code."))

    switch = TableStore.replace_partitions

    def stops_at_quarantine(self, batch, name, *args, **kwargs):
        if name.endswith("_quarantine"):
            raise OSError("stopped")
        return switch(self, batch, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "replace_partitions", stops_at_quarantine)
    with pytest.raises(OSError):
        replay.replay_quarantine(store, changed, RUN_AT)
    monkeypatch.undo()

    first = {r["position"]: (r["moved"], r["errors"]) for r in replay.replay_quarantine(store, changed, RUN_AT).collect()}
    assert first == {**{i: (True, []) for i in range(6)}, 6: (False, ["undeclared:other"]), 7: (False, ["not_object"])}
    table = {r["claim_id"]: (r["promo_code"], r["ingested_at"]) for r in spark.table(store.qualified(spec.name)).collect()}
    assert spark.table(store.qualified(spec.name)).count() == 7 and table["C9"][0] is None and table["C0"][0] == "P"
    left = spark.table(store.qualified(spec.name + "_quarantine")).collect()
    assert sorted(map(str, (r["errors"] for r in left))) == ["['bad_envelope']", "['not_object']", "['undeclared:other']"]
    again = replay.replay_quarantine(store, changed, RUN_AT + dt.timedelta(days=1)).collect()
    assert len(again) == 2 and not any(r["moved"] for r in again) and spark.table(store.qualified(spec.name)).count() == 7


def test_replay_replaces_master_rows(spark, store):
    spec = K.SPARE_PARTS
    # Made-up parts; the second has an undeclared field at first.
    part = {"part_number": "A", "part_name": "a", "category": "Brakes", "unit_price": 1.0}
    texts = [json.dumps(part), json.dumps(part | {"part_number": "B", "unit_price": 5.0, "promo_code": "P"})]
    rows = spark.createDataFrame([("/spare-parts", RUN_AT.date(), 1, i, t) for i, t in enumerate(texts)],
                                 "endpoint string, logical_date date, request_id long, position int, record string")
    conformed = R.conform(rows, spec)
    loads.quarantine(store, conformed, spec)
    stored = conformed.where("position = 0")
    store.seed(spec.name, R.stamp(stored.unionByName(stored.withColumn("part_number", F.lit("B"))), spec, RUN_AT))
    changed = replay.with_column(spec, K.ColumnSpec("promo_code", K.STRING, False, "A campaign's code."))
    assert [r["moved"] for r in replay.replay_quarantine(store, changed, RUN_AT).collect()] == [True]
    found = {r["part_number"]: (r["unit_price"], r["promo_code"]) for r in spark.table(store.qualified(spec.name)).collect()}
    assert found == {"A": (1.0, None), "B": (5.0, "P")}


def test_many_days_load_like_single_ones(spark, store, sf0001):
    calls, tables = landed_calls(spark, sf0001), (K.SPARE_PARTS, K.WARRANTY_CLAIMS)
    sizes = {(r["endpoint"], r["logical_date"]): r for r in loads.load_range(store, calls, tables=tables).collect()}
    other = TableStore(spark, fresh_dir(spark, "days"), f"t_{uuid.uuid4().hex[:8]}")
    for spec in tables:
        for day in sorted(d for e, d in sizes if e == spec.endpoint):
            one = loads.ingest(other, calls, spec, day, dt.datetime.combine(day, dt.time(18), tzinfo=dt.UTC))
            row = sizes[spec.endpoint, day]
            assert (row["rows_loaded"], row["rows_rejected"]) == (one.rows_loaded, one.rows_rejected)
        for name in (spec.name, spec.name + loads.QUARANTINE_SUFFIX):
            assert store.exists(name) == other.exists(name)
            if store.exists(name):
                assert _rows(store.read(name)) == _rows(other.read(name))
    assert sum(r["requests"] for r in sizes.values()) == calls.where(F.col("endpoint").isin("/spare-parts", "/warranty-claims")).select("request_id").distinct().count()
