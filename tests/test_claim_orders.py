"""Claims linked to orders, against pairing them one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.jobs import analytics
from tollgate.operators.versions import dedupe_table
from tollgate.plans.claim_orders import match_claims_to_orders


def _one_by_one(claims, orders):
    of_vehicle = defaultdict(list)
    for o in orders:
        if o["is_warranty"] and o["status"] == "Completed" and o["order_date"] and o["vehicle_id"]:
            of_vehicle[o["vehicle_id"]].append(o)
    pairs = []
    for c in claims:
        for o in of_vehicle[c["vehicle_id"]] if c["claim_date"] else ():
            days = (o["order_date"] - c["claim_date"]).days
            if abs(days) <= 30:
                other = c["component"] is None or c["component"] != o["component"]
                pairs.append((abs(days), other, c["claim_id"], o["order_id"], days))
    links, taken = {}, set()
    for _, _, c, o, days in sorted(pairs):
        if c not in links and o not in taken:
            links[c] = (o, days)
            taken.add(o)
    return links


def _links(rows):
    return {r["claim_id"]: (r["order_id"], r["days_between"]) for r in rows if r["order_id"]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_claims(spark, request, folder):
    folder = request.getfixturevalue(folder)
    read = lambda spec: dedupe_table(spark.read.parquet(f"{folder}/{spec.name}.parquet"), spec).collect()
    claims, orders = read(K.WARRANTY_CLAIMS), read(K.SERVICE_ORDERS)
    got = analytics.match_claims_to_orders(spark, folder).collect()
    assert sorted(r["claim_id"] for r in got) == sorted(c["claim_id"] for c in claims)
    assert _links(got) == _one_by_one(claims, orders)
    unclaimed = {r["order_id"] for r in analytics.warranty_orders_without_claim(spark, folder).collect()}
    assert not unclaimed & {r["order_id"] for r in got}


def test_ties_and_busy_vehicles(spark, sf0001):
    """Many claims and orders of one vehicle, several a day, and rows that cannot pair."""
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    part = ["Brakes", "Engine", None]
    claims = [(f"C{i:03}", "V", day(i * 7 % 40), part[i % 3], float(i)) for i in range(60)]
    orders = [(f"O{i:03}", "V", day(i * 5 % 90), part[i % 2], True, "Completed", 10.0) for i in range(50)]
    claims += [("C900", None, day(1), None, 1.0), ("C901", "W", day(1), None, None)]
    orders += [("O900", None, day(1), None, True, "Completed", 1.0), ("O901", "W", day(1), None, True, "Open", 1.0),
               ("O902", "W", day(32), None, True, "Completed", 1.0), ("O903", "W", day(31), None, None, "Completed", 1.0)]

    def table(rows, columns, spec):
        """The rows with all other columns of the stored table, empty."""
        whole = spark.read.parquet(f"{sf0001}/{spec.name}.parquet").schema
        have = spark.createDataFrame(rows, columns)
        return have.select(*[(F.col(f.name) if f.name in have.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in whole])

    c = table(claims, "claim_id string, vehicle_id string, claim_date date, component string, claim_amount double", K.WARRANTY_CLAIMS)
    o = table(orders, "order_id string, vehicle_id string, order_date date, component string, is_warranty boolean, status string, total_cost double",
              K.SERVICE_ORDERS)
    got = {r["claim_id"]: r for r in match_claims_to_orders(c, o).collect()}
    assert len(got) == len(claims)
    assert _links(got.values()) == _one_by_one(c.collect(), o.collect())
    assert got["C900"]["order_id"] is None and got["C901"]["order_id"] is None
    one = next(r for r in got.values() if r["order_id"])
    assert one["excess"] == one["claim_amount"] - 10.0
    assert match_claims_to_orders(c, o.limit(0)).where("order_id is not null").isEmpty()
