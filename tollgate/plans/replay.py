"""Judging quarantined records again after a change of the declared schema."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.contracts import ColumnSpec, TableSpec
from tollgate.operators import records as R
from tollgate.operators.sinks import TableStore
from tollgate.plans.loads import QUARANTINE_SUFFIX, as_utc
from tollgate.session import cut_lineage

MOVED_SUFFIX = "_moved"
JUDGED_SCHEMA = "endpoint string, logical_date date, request_id bigint, position int, moved boolean, errors array<string>"
_PLACE = ["endpoint", "logical_date", "request_id", "position"]


def with_column(spec: TableSpec, column: ColumnSpec) -> TableSpec:
    """The contract with one more column."""
    return replace(spec, columns=(*spec.columns, column))


def add_missing_columns(store: TableStore, spec: TableSpec) -> None:
    """Give the stored table the columns it lacks; rows that it holds get nulls there."""
    have = set(store.spark.table(store.qualified(spec.name)).columns)
    new = [f"`{c.name}` {c.dtype.simpleString()} COMMENT {_text(c.comment)}" for c in spec.columns if c.name not in have]
    if new:
        store.spark.sql(f"ALTER TABLE {store.qualified(spec.name)} ADD COLUMNS ({', '.join(new)})")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replay_quarantine(store: TableStore, spec: TableSpec, run_at: dt.datetime) -> DataFrame | None:
    """Move quarantined records that pass under ``spec`` into its table; the others stay, with their new reasons.

    Transaction tables get the records appended, master tables have the row of the same key
    replaced. Returns each record judged: where it landed, ``moved`` and ``errors``. Bodies that
    could not be read hold no record and stay.

    What is moved is first listed in ``<table>_moved`` under ``run_at``, then put into the table,
    then taken out of the quarantine. A run that was stopped is completed by another one with the
    same ``run_at``, which no load of the table may share: rows stamped with it are replaced by
    the list, so that none is added twice.
    """
    source = spec.name + QUARANTINE_SUFFIX
    if not store.exists(source):
        return None
    held = store.spark.table(store.qualified(source))
    unreadable = F.array_contains(R.ERRORS, "bad_envelope")
    judged = cut_lineage(R.conform(held.where(~unreadable).select(*_PLACE, "record"), spec))
    stamp = as_utc(run_at)
    passed = R.loadable_rows(judged).select(*_PLACE, *[c.name for c in spec.record_columns], F.lit(stamp).cast("timestamp").alias("ingested_at"))
    listed = spec.name + MOVED_SUFFIX
    run = stamp.strftime("%Y%m%dT%H%M%S.%f")
    if store.exists(listed):
        earlier = store.spark.table(store.qualified(listed)).where(F.col("run") == run).drop("run")
        passed = passed.join(earlier.select("request_id", "position"), ["request_id", "position"], "left_anti").unionByName(earlier)
    moved = cut_lineage(passed.withColumn("run", F.lit(run)))
    if not moved.isEmpty():
        store.replace_partition(moved, listed, "run", run)
        add_missing_columns(store, spec)
        table = store.spark.table(store.qualified(spec.name))
        if spec.is_master:
            newest = moved.groupBy(spec.key).agg(F.max(F.struct("logical_date", "request_id", "position", F.struct(*table.columns).alias("row"))).alias("last"))
            rows = table.join(newest.select(spec.key), spec.key, "left_anti").select(*table.columns)
            store.rewrite(rows.unionByName(newest.select("last.row.*")), spec.name)
        else:
            days = [r[0] for r in moved.select(spec.date_column).distinct().collect()]
            others = table.where(~F.col("ingested_at").eqNullSafe(F.lit(stamp)))
            store.replace_partitions(others.unionByName(moved.select(*table.columns)), spec.name, spec.date_column, days)
    rest = judged.where(~R.is_loadable()).select(*_PLACE, "record", R.ERRORS)
    dates = [r[0] for r in judged.select("logical_date").distinct().collect()]
    if dates:
        kept = cut_lineage(held.where(unreadable).select(*_PLACE, "record", R.ERRORS).unionByName(rest))
        store.replace_partitions(kept, source, "logical_date", dates, clear_when_empty=True)
    return judged.select(*_PLACE, R.is_loadable().alias("moved"), R.ERRORS)
