"""Streaming jobs give the same result however the landed calls are split into files."""

from __future__ import annotations

import uuid

from tollgate.jobs.common import landed_calls, seeded_store, stored
from tollgate.session import fresh_dir


def _split_landing(spark, data_dir, parts):
    """The landed calls rewritten as ``parts`` files, one run-date group per file."""
    folder = fresh_dir(spark, "landing")
    calls = landed_calls(spark, data_dir)
    calls.repartition(parts, "logical_date").write.parquet(folder)
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_writes_to_an_extended_table_reach_its_readers(spark, sf0001):
    store = seeded_store(spark, sf0001, "extended", ["service_orders"])
    orders = stored(spark, sf0001, "service_orders")
    n = orders.count()
    store.write(orders.limit(5), "more")
    for _ in range(2):
        store.extend("service_orders", "more")
        assert store.read("service_orders").count() == n + 5
    result = store.write(orders.limit(3), "service_orders", "APPEND", ["order_date"])
    assert (result.table_name, result.rows_written) == ("service_orders", 3)
    assert store.read("service_orders").count() == n + 8
