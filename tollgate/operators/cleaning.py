"""Faults of stored rows: naming them on the row, restoring accepted spellings, taking rows out."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.contracts import TableSpec
from tollgate.functions import without_nulls
from tollgate.operators.sinks import STORED_SUFFIX, TableStore
from tollgate.operators.versions import dedupe_table
from tollgate.session import cut_lineage

FAILED_CHECKS = "failed_checks"
REMOVED_SUFFIX = "_removed"


def failed_checks(spec: TableSpec) -> Column:
    """Names of the row-level checks that a row breaks, in the order of the table's suite."""
    return without_nulls(F.array(F.lit(None).cast("string"), *[F.when(c.row_violation(), F.lit(c.name)) for c in spec.row_checks()]))


def _plain(c: Column) -> Column:
    return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)


def clean(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One current row for each key, accepted spellings restored and what is still wrong named on the row.

    A value that differs from an accepted one by outer spaces or the case of A to Z becomes that one.
    Nothing else changes, and no key is dropped, so cleaning a clean table changes nothing.
    """
    current = rows.select(*spec.column_names) if spec.is_master else dedupe_table(rows, spec)
    spelled = {}
    for check in spec.row_checks():
        if check.kind == "accepted_values":
            value = F.col(check.column)
            for accepted in check.params:
                value = F.when(_plain(F.col(check.column)) == _plain(F.lit(accepted)), F.lit(accepted)).otherwise(value)
            spelled[check.column] = value
    return current.withColumns(spelled).withColumn(FAILED_CHECKS, failed_checks(spec))


def remove_faulty_rows(store: TableStore, tables: Iterable[TableSpec]) -> DataFrame | None:
    """Move stored rows that break a check of their table into ``<table>_removed``, whole and with reasons.

    The copy is written first and the table, or only its affected days, rewritten after it. The
    copy is filed under the folder that held the row: a run that was stopped in between finds the
    rows still there and files them in the same place, so that none is lost and none kept twice.
    Returns what was removed, one row each; ``None`` when no table exists.
    """
    out = None
    for spec in tables:
        name = spec.name + STORED_SUFFIX if store.exists(spec.name + STORED_SUFFIX) else spec.name
        if not store.exists(name):
            continue
        table = store.spark.table(store.qualified(name))
        held_in = F.md5(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").cast("binary")).alias("held_in")
        judged = table.select(*spec.column_names, failed_checks(spec).alias(FAILED_CHECKS), held_in)
        faulty = cut_lineage(judged.where(F.size(FAILED_CHECKS) > 0))
        folders = [r[0] for r in faulty.select("held_in").distinct().collect()]
        if folders:
            store.replace_partitions(faulty, spec.name + REMOVED_SUFFIX, "held_in", folders)
            sound = table.where(F.size(failed_checks(spec)) == 0)
            if spec.date_column:
                days = [r[0] for r in faulty.select(spec.date_column).distinct().collect()]
                store.replace_partitions(sound, name, spec.date_column, days, clear_when_empty=True)
            else:
                store.rewrite(sound, name)
        removed = faulty.select(F.lit(spec.name).alias("table_name"), F.col(spec.column_names[0]).alias("key_value"), "ingested_at", FAILED_CHECKS)
        out = removed if out is None else out.unionByName(removed)
    return out
