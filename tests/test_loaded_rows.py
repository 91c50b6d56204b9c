"""Whole results of the loads and of the jobs on landed changes, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.compare import normalized
from tests.landed_rows import chosen_pages, landed_records, table_rows
from tollgate import contracts as K
from tollgate.jobs import history, ingestion
from tollgate.jobs.common import LAST_LANDED_DATE, RUN_DATE, SNAPSHOT_DATE, run_instant


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _snapshot(data_dir, spec) -> list[tuple]:
    pages = chosen_pages(data_dir, spec.endpoint, SNAPSHOT_DATE)
    return [row for some in pages.values() for _, _, row, errors in landed_records(some, spec) if not errors]


@pytest.mark.parametrize("spec", K.ALL_TABLES, ids=lambda s: s.name)
def test_ingest_loads_exactly_the_valid_records(spark, sf001, spec):
    stored = table_rows(sf001, spec)
    if spec.is_master:
        new, at = _snapshot(sf001, spec), run_instant(SNAPSHOT_DATE)
        kept = [] if new else stored
    else:
        pages = chosen_pages(sf001, spec.endpoint).get(RUN_DATE, [])
        new, at = [row for _, _, row, errors in landed_records(pages, spec) if not errors], run_instant(RUN_DATE)
        kept = stored
    assert new
    got = _rows(getattr(ingestion, f"ingest_{spec.name}")(spark, sf001))
    assert normalized(got) == normalized(kept + [(*row, at) for row in new])


def test_quarantine_holds_every_rejected_record_with_its_reasons(spark, sf0001):
    want = Counter()
    for spec in K.ALL_TABLES:
        for day, pages in chosen_pages(sf0001, spec.endpoint).items():
            for (_, request), position, _, errors in landed_records(pages, spec):
                if errors:
                    want[(spec.endpoint, day, request, position, tuple(errors))] += 1
    got = ingestion.quarantine_rejected_records(spark, sf0001).drop("record").collect()
    assert Counter((*r[:4], tuple(r["errors"])) for r in got) == want


def test_upsert_keeps_the_newest_version_of_each_order(spark, sf0001):
    spec = K.SERVICE_ORDERS
    newest = defaultdict(list)
    for row in table_rows(sf0001, spec):
        newest[row[0]].append(row)
    for order, rows in newest.items():
        latest = max((r[-1] for r in rows if r[-1]), default=None)
        newest[order] = [r for r in rows if r[-1] == latest]
    landed = [r for pages in chosen_pages(sf0001, spec.endpoint).values() for r in landed_records(pages, spec) if not r[3]]
    for _, _, row, _ in sorted(landed, key=lambda r: r[:2]):
        newest[row[0]] = [(*row, run_instant(LAST_LANDED_DATE))]
    newest.pop(None, None)
    got = [r for r in _rows(ingestion.upsert_service_orders(spark, sf0001)) if r[0] is not None]
    assert sorted(r[0] for r in got) == sorted(newest)
    # Stored versions with the same stamp may differ; either may stay.
    assert all(normalized([r])[0] in normalized(newest[r[0]]) for r in got)


def test_snapshot_comparisons(spark, sf0001):
    def by_key(rows):
        out = defaultdict(list)
        for r in rows:
            out[r[0]].append(r)
        return out

    spec = K.VEHICLES
    old, new = by_key(r[:-1] for r in table_rows(sf0001, spec)), by_key(_snapshot(sf0001, spec))
    want = {}
    for key in {*old, *new} - {None}:
        a, b = old.get(key, []), new.get(key, [])
        if len(a) > 1 or len(b) > 1:
            want[key] = ("duplicate", None)
        elif not a or not b:
            want[key] = ("removed" if a else "added", None)
        elif a != b:
            want[key] = ("changed", [c.name for c, x, y in zip(spec.record_columns, a[0], b[0]) if x != y])
    got = {r["vehicle_id"]: (r["change"], r["changed_columns"] or None) for r in
           history.vehicle_snapshot_diff(spark, sf0001).collect() if r["vehicle_id"] is not None}
    assert got == want

    spec = K.SPARE_PARTS
    price = spec.column_names.index("unit_price")
    old, new = by_key(table_rows(sf0001, spec)), by_key(_snapshot(sf0001, spec))
    want = []
    for key in {*old} & {*new} - {None}:
        a, b = old[key][0][price], new[key][0][price]
        if len(old[key]) == len(new[key]) == 1 and None not in (a, b) and a != b:
            want.append((key, a, b, 100 * (b - a) / a if a else None))
    assert normalized(_rows(history.spare_part_price_changes(spark, sf0001))) == normalized(want)
