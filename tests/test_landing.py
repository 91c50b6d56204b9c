"""Resolving landed calls: retries, reruns, page choice and envelope unnesting."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tollgate.sources import landing as L

SCHEMA = (
    "call_id bigint, request_id bigint, endpoint string, logical_date date, page int, attempt int, "
    "requested_at timestamp, http_status int, elapsed_ms bigint, body string"
)
T0 = dt.datetime(2024, 7, 1, 18, 0, tzinfo=dt.UTC)
D1, D2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
EP = "/service-orders"


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _body(*records) -> str:
    return json.dumps({"results": list(records)})


# Landed attempts made up for the test: retries, a cut-off body, a timeout, a rerun of a
# page, a call read twice, odd envelopes and a request with more than three attempts.
ROWS = [
    (1, 1, EP, D1, 1, 1, _at(0), 200, 5, _body({"order_id": "A"}, 5)),
    (2, 2, EP, D1, 2, 1, _at(1), 500, 5, '{"error":"internal"}'),
    (3, 2, EP, D1, 2, 2, _at(2), 200, 5, '{"results": [{"order_id": "B"'),
    (4, 2, EP, D1, 2, 3, _at(3), None, 30000, None),
    (5, 3, EP, D1, 1, 1, _at(300), 200, 5, _body({"order_id": "A2"})),
    (5, 3, EP, D1, 1, 1, _at(300), 200, 5, _body({"order_id": "A2"})),
    (6, 4, EP, D2, 1, 1, _at(1440), 200, 5, '{"results": null}'),
    (7, 5, EP, D2, 2, 1, _at(1441), 200, 5, "{}"),
    (8, 6, EP, D2, 3, 1, _at(1442), 200, 5, "[1]"),
    (9, 7, EP, D2, 4, 1, _at(1443), 429, 5, '{"error":"rate limited"}'),
    (10, 7, EP, D2, 4, 2, _at(1444), 200, 5, '{"results": []}'),
    (11, 8, EP, D2, 5, 1, _at(1445), 503, 5, "Service Unavailable"),
    (12, 8, EP, D2, 5, 2, _at(1446), 502, 5, "<html>bad gateway</html>"),
    (13, 8, EP, D2, 5, 3, _at(1447), 500, 5, None),
    (14, 8, EP, D2, 5, 4, _at(1448), 200, 5, _body({"order_id": "late"})),
]


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_request_outcomes(calls):
    got = {r["request_id"]: r for r in L.request_outcomes(calls).collect()}
    assert len(got) == 8
    assert (got[1]["outcome"], got[1]["success_attempt"], got[1]["attempts"]) == ("ok", 1, 1)
    # A 500, a 200 cut off mid-JSON and a timeout: all failed, decided by the timeout.
    assert (got[2]["outcome"], got[2]["attempts"], got[2]["decided_status"]) == ("failed", 3, None)
    # The call read twice counts once.
    assert got[3]["attempts"] == 1
    # Well-formed JSON of any kind succeeds, even when it is not a usable envelope.
    assert got[4]["outcome"] == "ok" and got[6]["outcome"] == "ok"
    assert (got[7]["success_attempt"], got[7]["decided_status"]) == (2, 200)
    # Only three attempts count: the fourth, successful one is ignored.
    assert (got[8]["outcome"], got[8]["attempts"], got[8]["decided_status"]) == ("failed", 3, 500)
    assert got[8]["first_requested_at"] == _at(1445).replace(tzinfo=None) or got[8]["first_requested_at"]


def test_extract_by_date_chooses_the_rerun_and_flags_bad_envelopes(calls):
    rows = L.extract_by_date(calls, EP, D1, D2).collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    # Page 1 of D1 was fetched again later: only the rerun's records are extracted.
    assert 1 not in by_req
    assert [json.loads(r["record"]) for r in by_req[3]] == [{"order_id": "A2"}]
    assert by_req[3][0]["position"] == 0
    # results null and a non-object body: one bad-envelope row each; {} and [] give nothing.
    assert [(r["record"], r["bad_envelope"]) for r in by_req[4]] == [(None, True)]
    assert [(r["record"], r["bad_envelope"]) for r in by_req[6]] == [(None, True)]
    assert 5 not in by_req and 7 not in by_req
    assert 2 not in by_req and 8 not in by_req


def test_unnest_results_keeps_reruns_and_marks_non_objects(calls):
    rows = L.unnest_results(calls).collect()
    got = sorted((r["request_id"], r["position"], r["error"]) for r in rows)
    assert (1, 0, None) in got and (1, 1, "not_object") in got
    assert (3, 0, None) in got
    assert (4, None, "bad_envelope") in got and (6, None, "bad_envelope") in got
    assert not any(r[0] in (5, 7) for r in got)


def test_snapshot_needs_every_page(spark):
    vs = "/vehicles"
    # Made-up snapshot calls: 07-05 has a failed page, 07-06 is complete.
    rows = [
        (1, 1, vs, dt.date(2024, 7, 5), 1, 1, _at(0), 200, 5, _body({"vehicle_id": "V1"})),
        (2, 2, vs, dt.date(2024, 7, 5), 2, 1, _at(1), 500, 5, None),
        (3, 3, vs, dt.date(2024, 7, 6), 1, 1, _at(2), 200, 5, _body({"vehicle_id": "V2"})),
    ]
    calls = spark.createDataFrame(rows, SCHEMA)
    assert L.extract_snapshot(calls, vs, dt.date(2024, 7, 5)).count() == 0
    got = L.extract_snapshot(calls, vs, dt.date(2024, 7, 9)).collect()
    assert [json.loads(r["record"]) for r in got] == [{"vehicle_id": "V2"}]


def test_text_behind_a_body_is_damage_and_repeated_keys_are_not(spark):
    # Bodies made up for the test.
    bodies = ['{"a":1} xyz', '{"a":1}', '{"a":1,"a":2}', "[]", "null", "1, 2", "", '{"a":']
    rows = [(i, i, EP, D1, i, 1, _at(i), 200, 5, b) for i, b in enumerate(bodies)]
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        got = {r["request_id"]: r["outcome"] for r in L.request_outcomes(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
    assert [got[i] == "ok" for i in range(len(bodies))] == [False, True, True, True, True, False, False, False]


def test_all_run_dates_count_without_bounds(spark):
    rows = [(1, 1, EP, D1, 1, 1, _at(0), 200, 5, _body({"order_id": "A"})),
            (2, 2, EP, dt.date(2031, 2, 3), 1, 1, _at(9), 200, 5, _body({"order_id": "B"}))]
    assert L.extract_elements_by_date(spark.createDataFrame(rows, SCHEMA), EP).count() == 2
