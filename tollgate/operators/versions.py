"""Row versions of transaction tables: latest version per key, and merging landed records.

Both are a ``groupBy(key)`` over ``max(struct(order..., row...))``. ``max`` is an
ordinary aggregate with a map-side partial step, so a key holding a third of all
rows is collapsed on each executor before the shuffle and never gathered in one
task; the struct order also makes the choice deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.contracts import TableSpec


def _latest_by(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*columns).alias("_row"))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
        .select(*[F.col(f"_best._row.{c}").alias(c) for c in columns])
    )


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``ingested_at``.

    Rows equal in every column count once. Among rows tying on ``ingested_at`` the
    larger row (column by column) wins, so the choice is repeatable.
    """
    cols = df.columns
    return _latest_by(df, key, [F.col("ingested_at")], cols)


def dedupe_table(df: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each business key of a transaction table.

    ``columns`` names the columns the caller needs (the key and ``ingested_at`` are
    always kept); the scan then reads only those. Rows tying on ``ingested_at`` are
    told apart by the kept columns only, a choice the table leaves open anyway.
    """
    if columns is None:
        cols = spec.column_names
    else:
        cols = [c for c in spec.column_names if c in set(columns) | {spec.key, "ingested_at"}]
    return latest_versions(df.select(*cols), spec.key)


def merge_landed(stored: DataFrame, landed: DataFrame, spec: TableSpec, run_at: dt.datetime) -> DataFrame:
    """Merge landed records into stored rows by the table key, keeping the newest.

    ``landed`` holds valid conformed records with their lineage (``first_requested_at``,
    ``request_id``, ``position``). Any landed record is newer than every stored row;
    among landed ones the later page wins (first_requested_at, then request_id, then
    position); among stored rows the greatest ``ingested_at``. Landed rows are stamped
    ``run_at``. Keys only stored keep their newest stored row unchanged.
    """
    cols = spec.column_names
    at = F.lit(run_at if run_at.tzinfo else run_at.replace(tzinfo=dt.UTC)).cast("timestamp")
    old = stored.select(
        F.lit(0).alias("_src"),
        F.col("ingested_at").alias("_t"),
        F.lit(None).cast("bigint").alias("_req"),
        F.lit(None).cast("int").alias("_pos"),
        *cols,
    )
    new = landed.select(
        F.lit(1).alias("_src"),
        F.col("first_requested_at").alias("_t"),
        F.col("request_id").alias("_req"),
        F.col("position").alias("_pos"),
        *[c for c in cols if c != "ingested_at"],
        at.alias("ingested_at"),
    )
    both = old.unionByName(new)
    order = [F.col("_src"), F.col("_t"), F.col("_req"), F.col("_pos")]
    return _latest_by(both, spec.key, order, cols)
