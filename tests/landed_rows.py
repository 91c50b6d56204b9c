"""Landed calls read record by record in plain Python, to compare the loads with."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

from tollgate.contracts import TableSpec


def table_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    columns = pq.read_table(f"{data_dir}/{spec.name}.parquet").select(spec.column_names)
    return [tuple(r.values()) for r in columns.to_pylist()]


def _parsed(call: dict):
    """The body of a successful attempt, in a list; nothing for a failed one."""
    try:
        return [json.loads(call["body"])] if call["http_status"] == 200 and call["body"] is not None else []
    except ValueError:
        return []


def chosen_pages(data_dir: str, endpoint: str, as_of: dt.date | None = None) -> dict[dt.date, list[dict]]:
    """Run date -> the request that counts for each of its pages; with ``as_of``, the latest complete date only."""
    attempts = defaultdict(dict)
    for call in pq.read_table(f"{data_dir}/api_calls.parquet").to_pylist():
        if call["endpoint"] == endpoint:
            attempts[call["request_id"]][call["call_id"]] = call
    pages = defaultdict(dict)
    for request_id, calls in attempts.items():
        counted = sorted(calls.values(), key=lambda c: (c["attempt"], c["call_id"]))[:3]
        good = [body for c in counted for body in _parsed(c)]
        order = (min(c["requested_at"] for c in counted), request_id)
        day = pages[counted[0]["logical_date"]]
        best = day.setdefault(counted[0]["page"], None)
        if good and (best is None or order > best["order"]):
            day[counted[0]["page"]] = {"order": order, "body": good[0]}
    if as_of is not None:
        complete = [day for day, some in pages.items() if day <= as_of and all(some.values())]
        pages = {max(complete): pages[max(complete)]} if complete else {}
    return {day: [p for p in some.values() if p] for day, some in pages.items()}


def _typed(value, kind: str):
    """The value as ``kind``, or None where it is not one."""
    text = value if isinstance(value, str) else None
    number = not isinstance(value, bool) and isinstance(value, int | float)
    if kind == "string":
        return text
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if kind == "double":
        decimal = text is not None and re.fullmatch(r"-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        return float(value) if number or decimal else None
    if kind == "bigint":
        whole = isinstance(value, int) and number or text is not None and re.fullmatch(r"-?\d+", text, re.ASCII)
        return int(value) if whole and -(2**63) <= int(value) < 2**63 else None
    assert kind == "date"
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) else None
    except ValueError:
        return None


def judged(record, spec: TableSpec) -> tuple[tuple, list[str]]:
    """The typed columns of a record, without the load's stamp, and what is wrong with it."""
    if not isinstance(record, dict):
        return (), ["not_object"]
    row = tuple(_typed(record.get(c.name), c.dtype.simpleString()) for c in spec.record_columns)
    errors = [f"undeclared:{k}" for k in record if k not in spec.column_names]
    for c, typed in zip(spec.record_columns, row):
        if record.get(c.name) is None:
            errors += [f"missing_required:{c.name}"] if c.required else []
        elif typed is None:
            errors.append(f"bad_type:{c.name}")
    return row, sorted(errors)


def landed_records(pages: list[dict], spec: TableSpec) -> list[tuple]:
    """(order of the page, position, typed row, errors) of every record of the pages."""
    out = []
    for page in pages:
        body = page["body"]
        results = body.get("results", []) if isinstance(body, dict) else None
        if not isinstance(results, list):
            out.append((page["order"], None, (), ["bad_envelope"]))
        else:
            out += [(page["order"], n, *judged(r, spec)) for n, r in enumerate(results)]
    return out
