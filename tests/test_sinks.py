"""Write modes, guards and atomic replacement of the table store."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tollgate.operators.sinks import SchemaMismatch, TableStore, WriteRefused, table_exists
from tollgate.session import fresh_dir

SCHEMA = "k string, d date, v double"


@pytest.fixture()
def store(spark):
    return TableStore(spark, fresh_dir(spark, "sinks"), f"t_{uuid.uuid4().hex[:8]}")


def _rows(spark, n, start=0):
    # Made-up rows; every third has no date, so the NULL partition is exercised.
    data = [(f"k{i}", None if i % 3 == 0 else f"2024-07-0{1 + i % 5}", float(i)) for i in range(start, start + n)]
    return spark.createDataFrame(data, "k string, d string, v double").select("k", F.to_date("d").alias("d"), "v")


def test_append_creates_then_duplicates(spark, store):
    batch = _rows(spark, 6)
    r1 = store.write(batch, "t", "append", ["d"])
    assert r1.created and r1.rows_written == 6
    store.write(batch, "t", "APPEND", ["d"])
    assert store.read("t").count() == 12


def test_empty_batch_touches_nothing(spark, store):
    empty = _rows(spark, 3).where(F.lit(False))
    for mode in ("APPEND", "TRUNCATE", "EMPTY", "whatever"):
        with pytest.warns(UserWarning) if mode == "whatever" else _nothing():
            store.write(empty, "t", mode)
        assert not store.exists("t")
    store.write(_rows(spark, 4), "t", "APPEND")
    for mode in ("APPEND", "TRUNCATE", "EMPTY"):
        store.write(empty, "t", mode)
        assert store.read("t").count() == 4


def test_truncate_replaces_and_failed_replace_keeps_old_rows(spark, store):
    store.write(_rows(spark, 5), "t", "APPEND")
    store.write(_rows(spark, 2, start=100), "t", "truncate")
    assert sorted(r["k"] for r in store.read("t").collect()) == ["k100", "k101"]
    # A batch that fails while being written (raised inside a task) changes nothing.
    failing = _rows(spark, 3).withColumn("v", F.when(F.col("v") >= 0, F.raise_error(F.lit("boom"))).cast("double"))
    with pytest.raises(Exception):
        store.write(failing, "t", "TRUNCATE")
    assert sorted(r["k"] for r in store.read("t").collect()) == ["k100", "k101"]


def test_partitioned_replace_drops_old_days(spark, store):
    store.write(_rows(spark, 9), "t", "APPEND", ["d"])
    store.write(_rows(spark, 1, start=1), "t", "TRUNCATE", ["d"])
    assert [r["k"] for r in store.read("t").collect()] == ["k1"]


def test_empty_mode_refuses_tables_with_rows(spark, store):
    store.write(_rows(spark, 3), "t", "EMPTY")
    with pytest.raises(WriteRefused):
        store.write(_rows(spark, 3), "t", "empty")
    assert store.read("t").count() == 3


def test_schema_mismatch_is_refused(spark, store):
    store.write(_rows(spark, 3), "t", "APPEND")
    with pytest.raises(SchemaMismatch):
        store.write(_rows(spark, 3).withColumn("extra", F.lit(1)), "t", "APPEND")
    with pytest.raises(SchemaMismatch):
        store.write(_rows(spark, 3).withColumn("v", F.col("v").cast("string")), "t", "APPEND")
    assert store.read("t").count() == 3


def test_replace_partition_keeps_other_days(spark, store):
    store.write(_rows(spark, 9), "t", "APPEND", ["d"])
    before = {r["k"] for r in store.read("t").where(F.col("d") != "2024-07-02").collect()}
    nulls = store.read("t").where(F.col("d").isNull()).count()
    new = spark.createDataFrame([("z1", "2024-07-02", 1.0)], "k string, d string, v double").select(
        "k", F.to_date("d").alias("d"), "v"
    )
    store.replace_partition(new, "t", "d", "2024-07-02")
    after = store.read("t")
    assert {r["k"] for r in after.where(F.col("d") == "2024-07-02").collect()} == {"z1"}
    assert {r["k"] for r in after.where(F.col("d") != "2024-07-02").collect()} == before
    assert after.where(F.col("d").isNull()).count() == nulls


def test_table_exists(spark, store):
    store.write(_rows(spark, 1), "t", "APPEND")
    got = {r["table_name"]: r["exists"] for r in table_exists(
        spark, [f"{store.database}.t", f"{store.database}.T", f"{store.database}.missing", "nodb.t"]
    ).collect()}
    assert got == {f"{store.database}.t": True, f"{store.database}.T": True, f"{store.database}.missing": False, "nodb.t": False}


class _nothing:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False
