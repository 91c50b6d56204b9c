"""The reporting model and pseudonymised copies."""

from __future__ import annotations

import hashlib
import hmac
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.jobs.common import stored
from tollgate.operators import cleaning, pseudonyms
from tollgate.operators.sinks import TableStore
from tollgate.plans import fleet, star
from tollgate.session import fresh_dir


@pytest.fixture()
def store(spark):
    return TableStore(spark, fresh_dir(spark, "report"), f"t_{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("empty", [False, True])
def test_facts_keep_every_row_in_all_dimensions(spark, store, odd, empty):
    raw = {t.name: stored(spark, odd, t.name).where(F.lit(not empty)) for t in K.ALL_TABLES}
    clean = {t.name: cleaning.clean(raw[t.name], t).checkpoint() for t in K.ALL_TABLES}
    model = star.build(store, clean, fleet.dealers(*[raw[n] for n in ("vehicles", "service_orders", "sales_orders", "warranty_claims")]))
    for name, (date, ids) in star.FACTS.items():
        joined = model[name]
        for dim, key in star.DIMENSIONS.items():
            if key in ids:
                joined = joined.join(model[dim].select(key, F.col("inferred").alias(dim)), key)
        joined = joined.join(model["dim_dates"], F.col(date) == F.col("day"))
        assert Counter(r[0] for r in joined.select(model[name].columns[0]).collect()) == Counter(
            r[0] for r in model[name].select(model[name].columns[0]).collect())
    orders = {r["order_id"]: r for r in clean["service_orders"].collect()}
    items = clean["service_order_items"].collect()
    want = set()
    for r in items:
        o = orders.get(r["order_id"])
        want.add((r["item_id"], (o and o["vehicle_id"]) or star.NONE, (o and o["dealer_id"]) or star.NONE,
                  r["part_number"] or star.NONE, o and o["service_type"], o and o["status"], r["total_price"]))
    lines = model["fact_service_lines"].select("item_id", "vehicle_id", "dealer_id", "part_number", "service_type", "status", "total_price").collect()
    assert len(lines) == len(items) and set(map(tuple, lines)) == want
    known = {r["vehicle_id"] for r in raw["vehicles"].collect()} - {None}
    found = [(r["vehicle_id"], r["inferred"]) for r in model["dim_vehicles"].collect()]
    assert len(dict(found)) == len(found) and {v for v, i in found if not i} == known and (star.NONE, True) in found


def test_missing_and_repeated_dimension_rows_stop_the_run(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "vehicle_id string")
    star.require_whole({"dim_vehicles": (ids, ids)})
    for wrong in (ids.limit(1), ids.unionByName(ids.limit(1))):
        with pytest.raises(star.BrokenModel, match="dim_vehicles"):
            star.require_whole({"dim_vehicles": (ids, wrong)})


def _hmac(column, value, key):
    return None if value is None else hmac.new(key.encode(), f"{column}:{value}".encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("key", ["short", "long " * 20])
def test_pseudonyms_are_keyed_digests_everywhere(spark, odd, key):
    tables = {t.name: stored(spark, odd, t.name) for t in K.ALL_TABLES}
    for name, copy in pseudonyms.pseudonymise(tables, key).items():
        assert copy.columns == tables[name].columns
        want = Counter(str(tuple(_hmac(c, v, key) if c in pseudonyms.REPLACED else v for c, v in r.asDict().items())) for r in tables[name].collect())
        assert Counter(str(tuple(r)) for r in copy.collect()) == want


def test_known_ids_leave_free_text(spark):
    # Made-up vehicles and descriptions.
    vehicles = spark.createDataFrame(
        [("VH-AB-C1-2020-01", "1HGCM82633A004352", "B 1234 ABC"), ("VH-AB-C1-2020-02", None, "AB 9999 XYZ"), ("odd", "x", None)],
        "vehicle_id string, vin string, plate_number string")
    texts = {
        "brake of b 1234 abc, B 1234 ABC.": "brake of [removed], [removed].",
        "vin 1hgcm82633a004352!": "vin [removed]!",
        "xB 1234 ABC B 1234 ABCD é1HGCM82633A004352": "xB 1234 ABC B 1234 ABCD é1HGCM82633A004352",
        "VH-AB-C1-2020-01/VH-AB-C1-2020-011 VH-AB-C1-2020-03": "[removed]/VH-AB-C1-2020-011 VH-AB-C1-2020-03",
        "VH-ZZ-C1-2020-07 is sold": "[removed] is sold",
        "odd x C 5555 ABC": "odd x C 5555 ABC",
        "": "", None: None,
    }
    claims = spark.createDataFrame([(i, "VH-ZZ-C1-2020-07", t) for i, t in enumerate([*texts, *texts])], "claim_id long, vehicle_id string, defect_description string")
    copy = pseudonyms.pseudonymise({"vehicles": vehicles, "claims": claims}, "k")["claims"]
    assert [r["defect_description"] for r in copy.orderBy("claim_id").collect()] == [*texts.values(), *texts.values()]
    with pytest.raises(ValueError):
        pseudonyms.pseudonym("vin", "")
