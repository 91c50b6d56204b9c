"""Keys of large tables are spread over all partitions, whatever their size in bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.operators import integrity as I

COLUMNS = ("vehicle_id", "vin", "part_number", "order_id", "item_id", "sale_id", "claim_id", "brand", "model", "year",
           "model_year", "purchase_date", "order_date")


@pytest.fixture
def tables(spark, monkeypatch):
    """Made-up tables: masters lack the last 10 of 40 keys, and key 0 comes twice."""
    monkeypatch.setattr(I, "MAX_MERGED_ROWS", 10, raising=False)
    rows = spark.range(40).union(spark.range(1)).select(*[F.col("id").cast("string").alias(c) for c in COLUMNS])
    known = rows.where("vehicle_id < 30")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield {t.name: known if t.name in ("vehicles", "spare_parts") else rows for t in K.ALL_TABLES}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_orphans(spark, tables):
    found = I.orphan_references(tables)
    assert found.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    want = {(c, col, str(v), 1) for c, col, parent, *_ in I.FOREIGN_KEYS if parent != "service_orders" for v in range(30, 40)}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_repeated_keys(spark, tables):
    found = I.unique_key_violations(tables)
    assert found.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, found.collect())) == sorted((t, c, "0", 2) for t, c in I.UNIQUE_KEYS)


def test_copied_columns(tables):
    found = {tuple(r) for r in I.copied_column_mismatches(tables).collect()}
    assert found == {(c, col, 41 if parent == "service_orders" else 31, 0) for c, col, parent, *_ in I.COPIED_COLUMNS}
