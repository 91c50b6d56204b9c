"""Change tracking between landed snapshots, landed re-deliveries and stored tables.

All comparisons are key joins between two sides that were first reduced to one
row per key (``max(struct)`` aggregates, skew-safe). Column differences are found
with null-safe equality and listed in declared order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.functions import without_nulls
from tollgate.operators import records as R
from tollgate.operators.versions import dedupe_table
from tollgate.sources import landing as L
from tollgate.operators.timeliness import utc_date


def changed_columns(columns: list[str], left: str = "o", right: str = "n") -> Column:
    """Names of ``columns`` whose values differ null-safely between two struct columns."""
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]
    return without_nulls(F.array(*flags))


def _one_row_per_key(df: DataFrame, key: str, columns: list[str], alias: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(f"_{alias}_n"), F.max(F.struct(*columns)).alias(alias)
    )


def valid_snapshot(calls: DataFrame, spec: K.TableSpec, as_of) -> DataFrame:
    """Valid records of the latest complete landed snapshot of a master table."""
    conformed = R.conform(L.extract_snapshot_elements(calls, spec.endpoint, as_of), spec)
    return R.loadable_rows(conformed)


def snapshot_diff(stored: DataFrame, new: DataFrame, spec: K.TableSpec) -> DataFrame:
    """Added, removed, changed and duplicate keys between a stored table and a new snapshot.

    Identical keys are omitted. When ``new`` is empty the result is empty.
    """
    key = spec.key
    cols = [c.name for c in spec.record_columns]
    compare = [c for c in cols if c != key]
    o = _one_row_per_key(stored, key, cols, "o")
    n = _one_row_per_key(new, key, cols, "n")
    j = o.join(n, key, "full")
    dup = (F.coalesce(F.col("_o_n"), F.lit(0)) > 1) | (F.coalesce(F.col("_n_n"), F.lit(0)) > 1)
    diff = changed_columns(compare)
    change = (
        F.when(dup, F.lit("duplicate"))
        .when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(F.size(diff) > 0, F.lit("changed"))
    )
    out = j.select(
        key,
        change.alias("change"),
        F.when(change == "changed", diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())
    if new.isEmpty():
        # An empty snapshot (an outage) says nothing about the stored rows.
        return out.limit(0)
    return out


def price_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Parts found once on each side, with non-null prices that differ."""
    o = _one_row_per_key(stored, "part_number", ["unit_price"], "o").where(F.col("_o_n") == 1)
    n = _one_row_per_key(new, "part_number", ["unit_price"], "n").where(F.col("_n_n") == 1)
    j = o.join(n, "part_number").select(
        "part_number", F.col("o.unit_price").alias("old_price"), F.col("n.unit_price").alias("new_price")
    )
    j = j.where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return j.withColumn(
        "change_pct",
        F.when(F.col("old_price") != 0, F.lit(100.0) * (F.col("new_price") - F.col("old_price")) / F.col("old_price")),
    )


def landed_latest(calls: DataFrame, spec: K.TableSpec, first=None, last=None) -> DataFrame:
    """Valid landed records of the chosen pages over [first, last] or all dates, newest per key.

    Newest is the later page (first_requested_at, then request_id, then position).
    """
    conformed = R.conform(L.extract_elements_by_date(calls, spec.endpoint, first, last), spec)
    valid = R.loadable_rows(conformed)
    cols = [c.name for c in spec.record_columns]
    order = F.struct("first_requested_at", "request_id", "position")
    return (
        valid.groupBy(spec.key)
        .agg(F.max(F.struct(order.alias("_o"), F.struct(*cols).alias("_r"))).alias("_b"))
        .select(*[F.col(f"_b._r.{c}").alias(c) for c in cols])
    )


def landed_changes(stored: DataFrame, landed: DataFrame, spec: K.TableSpec) -> DataFrame:
    """Keys present both landed and stored (newest each), with the columns that changed."""
    cols = [c.name for c in spec.record_columns]
    o = dedupe_table(stored, spec).select(spec.key, F.struct(*cols).alias("o"))
    n = landed.select(spec.key, F.struct(*cols).alias("n"))
    compare = [c for c in cols if c != spec.key]
    return o.join(n, spec.key).select(spec.key, changed_columns(compare).alias("changed_columns"))


def snapshot_history(snapshots: DataFrame, spec: K.TableSpec) -> DataFrame:
    """Dated version history (type 2) of a master table from successive snapshots.

    ``snapshots`` holds the declared columns plus ``snapshot_date``. Keys repeated
    within a snapshot are left out of that snapshot. A version starts when a key
    appears, or when any column differs null-safely from the previous snapshot; it
    ends (``valid_to``) at the next snapshot that changes or lacks the key.
    Windows run per key over its snapshot rows, bounded by the number of snapshots.
    """
    key = spec.key
    cols = [c.name for c in spec.record_columns]
    once = (
        snapshots.where(F.col(key).isNotNull())
        .groupBy("snapshot_date", key)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*cols)).alias("r"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    dates = snapshots.select("snapshot_date").distinct()
    # One row per snapshot date: a tiny table, ordered once.
    w_all = Window.orderBy("snapshot_date")
    dates = dates.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w_all).alias("_prev_date"),
        F.lead("snapshot_date").over(w_all).alias("_next_date"),
    )
    rows = once.join(F.broadcast(dates), "snapshot_date")
    prev = once.select(F.col(key), F.col("snapshot_date").alias("_prev_date"), F.col("r").alias("p"))
    nxt = once.select(F.col(key), F.col("snapshot_date").alias("_next_date"), F.col("r").alias("q"))
    j = rows.join(prev, [key, "_prev_date"], "left").join(nxt, [key, "_next_date"], "left")
    same_prev = F.coalesce(F.col("p").eqNullSafe(F.col("r")) & F.col("p").isNotNull(), F.lit(False))
    same_next = F.coalesce(F.col("q").eqNullSafe(F.col("r")) & F.col("q").isNotNull(), F.lit(False))
    marked = j.select(
        key, "snapshot_date", "r", (~same_prev).alias("_start"),
        F.when(F.col("_next_date").isNotNull() & ~same_next, F.col("_next_date")).alias("_end"),
    )
    w = Window.partitionBy(key).orderBy("snapshot_date")
    versioned = marked.withColumn("_version", F.sum(F.col("_start").cast("int")).over(w))
    per_version = versioned.groupBy(key, "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("_end").alias("valid_to"),
        F.min_by("r", "snapshot_date").alias("r"),
    )
    return per_version.select(
        *[F.col(f"r.{c}").alias(c) for c in cols],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def vehicle_snapshots(calls: DataFrame, stored: DataFrame, spec: K.TableSpec = K.VEHICLES) -> DataFrame:
    """The stored table (dated by the UTC date of its ingested_at) and the valid records of
    every complete landed snapshot (dated by logical_date), with ``snapshot_date``."""
    cols = [c.name for c in spec.record_columns]
    stored_date = stored.agg(F.max(utc_date(F.col("ingested_at")))).scalar()
    base = stored.select(*cols, stored_date.alias("snapshot_date"))
    scoped = calls.where(F.col("endpoint") == spec.endpoint)
    requests = L.resolved_requests(scoped)
    complete = L.complete_dates(requests)
    chosen = L.chosen_requests(requests).join(F.broadcast(complete), ["endpoint", "logical_date"], "left_semi")
    elements = L.page_elements(scoped, chosen)
    valid = R.loadable_rows(R.conform(elements, spec))
    landed = valid.select(*cols, F.col("logical_date").alias("snapshot_date"))
    return base.unionByName(landed)
