"""Typing landed records against a declared schema, quarantining and stamping them."""

from __future__ import annotations

import datetime as dt
import json

from tollgate import contracts as K
from tollgate.operators import records as R


def _conform(spark, records):
    texts = [(i, json.dumps(r) if not isinstance(r, str) else r) for i, r in enumerate(records)]
    df = spark.createDataFrame(texts, "position int, record string").selectExpr(
        "CAST(1 AS BIGINT) AS request_id", "position", "record"
    )
    return {r["position"]: r for r in R.conform(df, K.SERVICE_ORDERS).collect()}


GOOD = {
    "order_id": "SO-20240701-00000001", "order_date": "2024-07-01", "dealer_id": "DLR-0007",
    "vehicle_id": "VH-X-Y-2021-0000000001", "service_type": "Repair",
}


def test_valid_records_and_text_forms(spark):
    # Made-up records: numbers sent as text, exponents, accents and blanks kept.
    recs = [
        GOOD,
        {**GOOD, "mileage_in": "12", "total_cost": "1.5e3", "is_warranty": True, "component": " Rém-ø "},
        {**GOOD, "mileage_in": -7, "total_cost": 250000, "ingested_at": "yesterday"},
    ]
    got = _conform(spark, recs)
    assert all(got[i]["errors"] == [] for i in range(3))
    assert got[1]["mileage_in"] == 12 and got[1]["total_cost"] == 1500.0 and got[1]["is_warranty"] is True
    assert got[1]["component"] == " Rém-ø "
    assert got[2]["mileage_in"] == -7 and got[2]["total_cost"] == 250000.0
    assert got[0]["order_date"] == dt.date(2024, 7, 1)


def test_violations_are_listed_sorted(spark):
    # Made-up bad records: fractional and out-of-range integers, junk text, impossible
    # dates, a text boolean, missing and null required fields, an undeclared field.
    recs = [
        {**GOOD, "mileage_in": "12.5", "total_cost": "n/a", "is_warranty": "yes"},
        {**GOOD, "order_date": "2024-02-30", "model_year": 99999999999999999999},
        {k: v for k, v in GOOD.items() if k != "order_id"} | {"dealer_id": None, "promo_code": "X1"},
        {**GOOD, "mileage_in": 12.0, "estimated_hours": "1.5", "actual_hours": True},
        5,
        '"just text"',
    ]
    got = _conform(spark, recs)
    assert got[0]["errors"] == ["bad_type:is_warranty", "bad_type:mileage_in", "bad_type:total_cost"]
    assert got[0]["mileage_in"] is None and got[0]["total_cost"] is None
    assert got[1]["errors"] == ["bad_type:model_year", "bad_type:order_date"]
    assert got[2]["errors"] == ["missing_required:dealer_id", "missing_required:order_id", "undeclared:promo_code"]
    assert got[3]["errors"] == ["bad_type:actual_hours", "bad_type:mileage_in"]
    assert got[3]["estimated_hours"] == 1.5
    assert got[4]["errors"] == ["not_object"] and got[5]["errors"] == ["not_object"]


def test_quarantine_split_is_exhaustive_and_stamp_overwrites(spark):
    recs = [GOOD, {**GOOD, "mileage_in": "x"}, {**GOOD, "ingested_at": "2020-01-01T00:00:00Z"}]
    texts = [(i, json.dumps(r)) for i, r in enumerate(recs)]
    df = spark.createDataFrame(texts, "position int, record string").selectExpr(
        "CAST(9 AS BIGINT) AS request_id", "position", "record"
    )
    conformed = R.conform(df, K.SERVICE_ORDERS)
    ok, bad = R.loadable_rows(conformed), R.quarantine_rows(conformed)
    assert ok.count() + bad.count() == 3
    assert [r["errors"] for r in bad.collect()] == [["bad_type:mileage_in"]]
    at = dt.datetime(2024, 7, 1, 18, tzinfo=dt.UTC)
    stamped = R.stamp(ok, K.SERVICE_ORDERS, at)
    assert stamped.columns == K.SERVICE_ORDERS.column_names
    assert {r["ingested_at"] for r in stamped.select("ingested_at").collect()} == {
        at.astimezone().replace(tzinfo=None)
    }


def test_inferred_schema_promotes_dates(spark):
    texts = [(json.dumps({"a": 1, "d": "2024-01-05", "s": "x"}),), (json.dumps({"a": 2, "d": "2024-01-06", "s": None}),)]
    df = spark.createDataFrame(texts, "record string")
    schema = R.inferred_schema(df)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {"a": "bigint", "d": "date", "s": "string"}
    rows = R.load_inferred(df, schema).collect()
    assert rows[0]["d"] == dt.date(2024, 1, 5)


def test_a_line_break_behind_a_number_is_a_violation(spark):
    import json

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from tollgate.functions.json_fields import typed_field

    records = spark.createDataFrame([(json.dumps({"n": n}),) for n in ("12", "12\n")], "r string")
    field = typed_field(F.parse_json("r"), "n", T.LongType())
    assert [tuple(r) for r in records.select(field.value, field.invalid).collect()] == [(12, False), (None, True)]


def test_repeats_tell_nulls_in_different_columns_apart(spark):
    from tollgate import contracts as K
    from tollgate.operators.timeliness import duplicate_keys_by_day

    tables = {t.name: spark.createDataFrame([], ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in t.columns))
              for t in K.TRANSACTION_TABLES}
    items = tables["service_order_items"]
    row = dict.fromkeys(items.columns)
    rows = [row | {"unit_price": 1.5}, row | {"total_price": 1.5}, row | {"total_price": 1.5}]
    tables["service_order_items"] = spark.createDataFrame([tuple(r[c] for c in items.columns) for r in rows], items.schema)
    assert [r["exact_repeats"] for r in duplicate_keys_by_day(tables).collect()] == [1]


def test_a_long_chain_of_links_is_one_component(spark):
    from tollgate.operators.identity import connected_components

    edges = [(f"v{i:03}", k) for i in range(100) for k in (i, i + 1)]
    found = connected_components(spark.createDataFrame(edges, "vehicle_id string, value int"))
    assert {r["component"] for r in found.collect()} == {"v000"} and found.count() == 100
