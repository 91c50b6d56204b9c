"""Entry points of change tracking: snapshot diffs, version history, re-delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate import contracts as K
from tollgate.jobs.common import SNAPSHOT_DATE, landed_calls, scratch_store, stored
from tollgate.plans import history as H


def vehicle_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles added, removed, changed or duplicated by the latest landed snapshot."""
    new = H.valid_snapshot(landed_calls(spark, data_dir), K.VEHICLES, SNAPSHOT_DATE)
    return H.snapshot_diff(stored(spark, data_dir, "vehicles"), new, K.VEHICLES)


def spare_part_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue parts whose latest landed price differs from the stored one."""
    new = H.valid_snapshot(landed_calls(spark, data_dir), K.SPARE_PARTS, None)
    return H.price_changes(stored(spark, data_dir, "spare_parts"), new)


def landed_changes_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed service orders that re-deliver stored orders, with the columns that changed."""
    landed = H.landed_latest(landed_calls(spark, data_dir), K.SERVICE_ORDERS)
    return H.landed_changes(stored(spark, data_dir, "service_orders"), landed, K.SERVICE_ORDERS)


def vehicles_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every vehicle across the stored and landed snapshots, written as a table."""
    snapshots = H.vehicle_snapshots(landed_calls(spark, data_dir), stored(spark, data_dir, "vehicles"))
    history = H.snapshot_history(snapshots, K.VEHICLES)
    store = scratch_store(spark, "vehicle_history")
    store.write(history, "vehicles_history", "TRUNCATE", ["valid_from"])
    cols = [c.name for c in K.VEHICLES.record_columns] + ["valid_from", "valid_to", "is_current"]
    return store.read("vehicles_history").select(*cols)
