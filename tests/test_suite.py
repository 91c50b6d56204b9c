"""Check semantics at their boundaries, custom SQL checks and the quality gate."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests.compare import duckdb_rows
from tollgate.functions import checks as C
from tollgate.jobs import quality
from tollgate.jobs.reference_sql import read_sql
from tollgate.operators.suite import QualityGateError, enforce, require_passed, run_suite, verdicts

D = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def frame(spark):
    # Made-up rows around each rule's boundary, NULLs included.
    rows = [
        ("", 0.0, 2018, "Open", D),
        (None, -0.01, 2024, "open", dt.date(2024, 3, 2)),
        ("x", None, 2017, "Open ", None),
        ("y", 5.0, 2025, None, D),
        ("z", 1.0, None, "", D),
    ]
    return spark.createDataFrame(rows, "s string, amount double, year bigint, status string, day date")


def test_each_kind(frame):
    checks = [
        C.not_null("nn", "s"),
        C.non_negative("neg", "amount"),
        C.in_range("rng", "year", 2018, 2024),
        C.accepted_values("acc", "status", ["Open", "Closed"]),
        C.min_rows("five", 5),
        C.min_rows("six", 6),
        C.day_present("has_day", "day", D),
        C.day_present("no_day", "day", dt.date(2024, 3, 9)),
    ]
    got = {r["check_name"]: (r["position"], r["violations"], r["passed"]) for r in run_suite(frame, "t", checks).collect()}
    assert got == {
        "nn": (1, 1, False), "neg": (2, 1, False), "rng": (3, 2, False), "acc": (4, 3, False),
        "five": (5, 0, True), "six": (6, 1, False), "has_day": (7, 0, True), "no_day": (8, 1, False),
    }


def test_empty_table_counts_zero(frame):
    got = run_suite(frame.limit(0), "t", [C.not_null("nn", "s"), C.min_rows("m", 1)]).collect()
    assert [(r["violations"], r["passed"]) for r in got] == [(0, True), (1, False)]


def test_custom_sql(spark, frame):
    neg = C.custom_sql("neg_passes", "SELECT -1 FROM {table} LIMIT 1")
    day = C.custom_sql("day", "SELECT IF(count_if(day = :d) = 0, 1, 0) FROM {table}", d=D)
    got = run_suite(frame, "t", [C.not_null("nn", "s"), neg, day]).orderBy("position").collect()
    assert [(r["check_name"], r["violations"], r["passed"]) for r in got] == [
        ("nn", 1, False), ("neg_passes", -1, True), ("day", 0, True)
    ]
    for bad in ("SELECT CAST(NULL AS INT) FROM {table}", "SELECT 1 FROM {table} WHERE false"):
        with pytest.raises(Exception):
            run_suite(frame, "t", [C.custom_sql("bad", bad)]).collect()


def test_gate_names_every_failure_in_order(spark, frame):
    report = run_suite(frame, "a", [C.not_null("nn", "s"), C.min_rows("m", 1), C.in_range("r", "year", 2018, 2024)])
    report = report.unionByName(run_suite(frame, "b", [C.min_rows("m", 1)]))
    v = {r["table_name"]: (r["passed"], r["failed_checks"]) for r in verdicts(report, ["b", "a", "missing"]).collect()}
    assert v == {"a": (False, ["nn", "r"]), "b": (True, []), "missing": (False, ["table_missing"])}
    with pytest.raises(QualityGateError) as e:
        enforce(verdicts(report, ["a", "b"]))
    assert "a: nn, r" in str(e.value) and "b" not in [t for t, _ in e.value.failures]
    require_passed(report, "b")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documented_rules_follow_the_configured_checks(spark, request, folder):
    folder = request.getfixturevalue(folder)
    report = quality.check_suite_contract_checks(spark, folder)
    rows = {(r["table_name"], r["check_name"]): r for r in report.collect()}
    assert len(rows) == 74
    configured = quality.check_suite(spark, folder).collect()
    assert all(rows[r["table_name"], r["check_name"]] == r for r in configured)
    want = Counter()
    for sql, name in (("repeated_keys", "unique_{1}"), ("orphan_references", "known_{1}"),
                      ("copied_column_mismatches", "copied_{1}"), ("arithmetic_rule_counts", "{1}")):
        for r in duckdb_rows(folder, read_sql(sql))[1]:
            want[r[0], name.format(*r)] += 1 if sql == "repeated_keys" else r[3]
    extra = {k: r for k, r in rows.items() if k not in {(r["table_name"], r["check_name"]) for r in configured}}
    assert {k: r["violations"] for k, r in extra.items()} == {k: want[k] for k in extra} and set(want) <= set(extra)
    for table in {t for t, _ in rows}:
        own = sorted((r["position"], r["check_name"]) for (t, _), r in rows.items() if t == table)
        assert [p for p, _ in own] == list(range(1, len(own) + 1))
        added = [n for _, n in own if (table, n) in extra]
        assert added == sorted(added) and [n for _, n in own][-len(added):] == added
    with pytest.raises(QualityGateError, match="unique_vin"):
        enforce(verdicts(report, [t for t, _ in rows]))
