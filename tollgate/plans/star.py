"""The reporting model: facts for service lines, sales and claims, with the dimensions they join to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.sinks import TableStore
from tollgate.operators.versions import latest_versions

NONE = "(none)"  # the id of facts without one

# Fact table: its date and the ids that it joins by.
FACTS = {
    "fact_service_lines": ("order_date", ("vehicle_id", "dealer_id", "part_number")),
    "fact_sales": ("sale_date", ("vehicle_id", "dealer_id")),
    "fact_claims": ("claim_date", ("vehicle_id", "dealer_id")),
}
DIMENSIONS = {"dim_vehicles": "vehicle_id", "dim_dealers": "dealer_id", "dim_parts": "part_number"}


class BrokenModel(RuntimeError):
    """Some fact rows find no row, or several, in a dimension."""


def facts(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact tables from clean tables, one row for each clean item, sale and claim."""
    orders = clean["service_orders"].select("order_id", "vehicle_id", "dealer_id", "service_type", "status")
    out = {
        "fact_service_lines": clean["service_order_items"].join(orders, "order_id", "left").select(
            "item_id", "order_id", "order_date", "vehicle_id", "dealer_id", "part_number", "service_type", "status",
            "item_type", "quantity", "unit_price", "total_price", "is_warranty"),
        "fact_sales": clean["sales_orders"].select(
            "sale_id", "sale_date", "vehicle_id", "dealer_id", "sale_type", "leasing_company", "otr_price", "discount",
            "final_price", "delivery_date", "sales_person_id", "customer_city"),
        "fact_claims": clean["warranty_claims"].select(
            "claim_id", "claim_date", "vehicle_id", "dealer_id", "claim_type", "component", "defect_description",
            "claim_status", "claim_amount", "approved_amount"),
    }
    return {name: rows.withColumns({c: F.coalesce(c, F.lit(NONE)) for c in FACTS[name][1]}) for name, rows in out.items()}


def _named(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Distinct values of ``column`` in all facts that have it."""
    parts = [rows.select(column).distinct() for rows in tables.values() if column in rows.columns]
    return reduce(DataFrame.unionByName, parts).distinct()


def _dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct days of all facts."""
    return reduce(DataFrame.unionByName, [rows.select(F.col(FACTS[n][0]).alias("day")).distinct() for n, rows in tables.items()]).distinct()


def dimension(rows: DataFrame, key: str, named: DataFrame) -> DataFrame:
    """One row for each ``key`` of ``rows``, and an ``inferred`` one for each that only facts name, ``(none)`` included."""
    known = rows.where(F.col(key).isNotNull()).withColumn("inferred", F.lit(False))
    none = rows.sparkSession.range(1).select(F.lit(NONE).alias(key))
    inferred = named.unionByName(none).distinct().join(rows.select(key), key, "left_anti").withColumn("inferred", F.lit(True))
    return known.unionByName(inferred, allowMissingColumns=True)


def calendar(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last of ``days``."""
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    day = F.col("day")
    return span.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        "day", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.date_trunc("week", day).cast("date").alias("week_start"), (F.weekday(day) + 1).alias("weekday"))


def require_whole(found: Mapping[str, tuple[DataFrame, DataFrame]]) -> None:
    """Raise unless each value of the first frame is on exactly one row of the second, by dimension."""
    for name, (values, keys) in found.items():
        column = values.columns[0]
        held = keys.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        bad = values.join(held, column, "left").where(F.coalesce("n", F.lit(0)) != 1)
        examples = [r[0] for r in bad.select(column).limit(5).collect()]
        if examples:
            raise BrokenModel(f"values of {column} without exactly one row in {name}, such as {examples}")


def _put(store: TableStore, rows: DataFrame, name: str, parts: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as table ``name`` and read it back; without rows there is no table to read."""
    store.write(rows, name, "TRUNCATE", parts)
    return store.read(name).select(*rows.columns) if store.exists(name) else rows


def build(store: TableStore, clean: Mapping[str, DataFrame], dealers: DataFrame) -> dict[str, DataFrame]:
    """Write the three facts and four dimensions to ``store``; raise if any fact row misses a dimension.

    Joining a fact with all its dimensions keeps each of its rows exactly once. Returns the seven tables.
    """
    written = {name: _put(store, rows, name, [FACTS[name][0]]) for name, rows in facts(clean).items()}
    vehicles, parts = (latest_versions(clean[n].drop("failed_checks"), k).drop("ingested_at")
                       for n, k in (("vehicles", "vehicle_id"), ("spare_parts", "part_number")))
    out, joined = dict(written), {}
    for (name, key), rows in zip(DIMENSIONS.items(), (vehicles, dealers, parts), strict=True):
        named = _named(written, key)
        out[name] = _put(store, dimension(rows, key, named), name)
        joined[name] = named, out[name].select(key)
    days = _dates(written)
    out["dim_dates"] = _put(store, calendar(days), "dim_dates")
    require_whole(joined | {"dim_dates": (days, out["dim_dates"].select("day"))})
    return out
