"""The REST source: retries, exhausted requests, and the way from the API into the tables."""

from __future__ import annotations

import datetime as dt
import http.client
import io
import json
import urllib.request

from tollgate import contracts as K
from tollgate.jobs.common import scratch_store
from tollgate.plans import loads
from tollgate.sources.rest import HttpGet, fetch_calls

DAY = dt.date(2024, 7, 1)
RUN_AT = dt.datetime(2024, 7, 1, 18, tzinfo=dt.UTC)


def test_requests_are_retried_landed_and_loaded(spark):
    # Made-up parts and answers: a timeout, then success; three failures; a cut-off body, then success.
    part = {c.name: None for c in K.SPARE_PARTS.record_columns} | {
        c.name: {"string": "x", "date": "2024-07-01"}.get(c.dtype.simpleString(), 1)
        for c in K.SPARE_PARTS.record_columns if c.required
    }
    good = json.dumps({"results": [part, {"part_number": 5}]})
    answers = {
        1: [(None, None), (200, good)],
        2: [(500, None), (502, "Bad Gateway"), (503, None)],
        3: [(200, good[:20]), (200, good)],
    }
    requests = spark.createDataFrame(
        [("/spare-parts", DAY, page) for page in (1, 2, 3, 3)], "endpoint string, logical_date date, page int"
    )
    fetched = fetch_calls(
        requests, lambda request, attempt: answers[request["page"]][attempt - 1], RUN_AT, 2, delay=0, retry_delay=0
    )
    rows = fetched.collect()
    got = sorted((r["page"], r["attempt"], r["http_status"], r["body"]) for r in rows if r["http_status"])
    assert got == sorted((p, n, *a) for p, some in answers.items() for n, a in enumerate(some, 1) if a[0])
    assert len(rows) == len({r["call_id"] for r in rows}) == 7 and len({r["request_id"] for r in rows}) == 3
    assert {r["call_id"] for r in fetched.collect()} == {r["call_id"] for r in rows}

    # A page that failed for good leaves the snapshot incomplete; without it, it loads.
    store = scratch_store(spark, "api")
    for pages, loaded in (("page > 0", 0), ("page <> 2", 2)):
        landing = f"{store.root}/{loaded}"
        result = loads.fetch_and_load(store, fetched.where(pages), landing, DAY, RUN_AT, [K.SPARE_PARTS])[0]
        assert (result.rows_fetched, result.rows_loaded, result.rows_rejected) == (2 * loaded, loaded, loaded)
    assert store.row_count("spare_parts") == 2
    assert loads.batch_sizes(spark, [result]).collect() == [("spare_parts", 4, 2, 2)]


def test_get_sends_headers_and_survives_broken_answers(monkeypatch):
    class Answer(io.BytesIO):
        status = 200

    class Broken(Answer):
        def read(self, *args):
            raise http.client.IncompleteRead(b"{")

    # Made-up answers and a made-up token; no port is opened.
    answers, seen = [Answer(b"{}"), Broken(), Answer(b"\xff")], []

    def answer(request, timeout):
        seen.append(request)
        return answers.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    get = HttpGet("http://api.example", {"Authorization": "Bearer example"}, {"region": "west"})
    request = {"endpoint": "/sales-orders", "logical_date": DAY, "page": 2}
    assert [get(request, n) for n in (1, 2, 3)] == [(200, "{}"), (None, None), (None, None)]
    assert seen[0].full_url == "http://api.example/sales-orders?region=west&date=2024-07-01&page=2"
    assert seen[0].get_header("Authorization") == "Bearer example"


def test_snapshots_are_asked_for_without_a_date(monkeypatch):
    seen = []

    def answer(request, timeout):
        seen.append(request.full_url)
        raise OSError("no network in this test")

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    for page in (None, 1, 2):
        assert HttpGet("http://api.example")({"endpoint": "/vehicles", "logical_date": DAY, "page": page}, 1) == (None, None)
    assert seen == ["http://api.example/vehicles"] * 2 + ["http://api.example/vehicles?page=2"]


def test_bodies_that_only_python_can_read_are_fetched_again(spark):
    # Made-up answers: NaN is no JSON, so the first answer could not be loaded.
    answers = [(200, '{"results": [{"unit_price": NaN}]}'), (200, '{"results": []}')]
    requests = spark.createDataFrame([("/spare-parts", DAY, 1)], "endpoint string, logical_date date, page int")
    rows = fetch_calls(requests, lambda request, attempt: answers[attempt - 1], RUN_AT, delay=0, retry_delay=0).collect()
    assert sorted(r["attempt"] for r in rows) == [1, 2]


def test_requests_keep_their_own_ids_and_times(spark):
    # Made up: one page asked for twice, with the times at which that happened.
    at = [dt.datetime(2024, 7, 1, hour) for hour in (18, 23)]
    rows = [("/spare-parts", DAY, 1, i, at[i].isoformat()) for i in (0, 1)]
    requests = spark.createDataFrame(rows, "endpoint string, logical_date date, page int, request_id long, at string")
    landed = fetch_calls(requests, lambda r, attempt: (200, "{}", dt.datetime.fromisoformat(r["at"] + "+00:00")), RUN_AT, delay=0, retry_delay=0)
    assert {r["request_id"]: r["requested_at"] for r in landed.collect()} == dict(enumerate(at))
