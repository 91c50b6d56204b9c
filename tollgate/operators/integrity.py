"""Integrity checks the table descriptions document but the configured suites do not run.

Each check is an aggregate, a semi/anti join or a distinct-pair join; none gathers a
group into one task. Keys of large tables are spread over all shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate import contracts as K

# (table, key column) pairs that should be unique.
UNIQUE_KEYS = (
    ("vehicles", "vehicle_id"),
    ("vehicles", "vin"),
    ("spare_parts", "part_number"),
    ("service_orders", "order_id"),
    ("service_order_items", "item_id"),
    ("sales_orders", "sale_id"),
    ("warranty_claims", "claim_id"),
)

# (child table, child column, parent table, parent column, exempt values).
FOREIGN_KEYS = (
    ("service_orders", "vehicle_id", "vehicles", "vehicle_id", ()),
    ("sales_orders", "vehicle_id", "vehicles", "vehicle_id", ()),
    ("warranty_claims", "vehicle_id", "vehicles", "vehicle_id", ()),
    ("service_order_items", "order_id", "service_orders", "order_id", ()),
    ("service_order_items", "part_number", "spare_parts", "part_number", (K.LABOUR_PART_NUMBER,)),
)

# (child table, child column, parent table, parent column, join key) of copied values.
COPIED_COLUMNS = tuple(
    (child, col, "vehicles", parent_col, "vehicle_id")
    for child in ("service_orders", "sales_orders", "warranty_claims")
    for col, parent_col in (("brand", "brand"), ("model", "model"), ("model_year", "year"))
) + (
    ("warranty_claims", "purchase_date", "vehicles", "purchase_date", "vehicle_id"),
    ("service_order_items", "order_date", "service_orders", "order_date", "order_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Up to so many rows in all tables, it does no harm if one task gets all keys of a table.
MAX_MERGED_ROWS = 5_000_000


def _parts(tables: Mapping[str, DataFrame]) -> int:
    """Over how many partitions keys are dealt out: all that the session sets, or 0 to leave it to Spark.

    Ids compress so well that Spark, which merges partitions by their compressed size, would
    leave many millions of them to one task.
    """
    rows = _union([t.select(F.lit(1).alias("n")) for t in tables.values()])
    large = rows.limit(MAX_MERGED_ROWS + 1).count() > MAX_MERGED_ROWS
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) if large else 0


def _dealt(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Rows dealt out by ``key``; Spark merges neither these partitions nor those joined with them."""
    return df.repartition(parts, key) if parts else df


def unique_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, key_column, key_value) found on two or more rows.

    NULL is not a key; values compare exactly (case, blanks and length count).
    """
    parts, n_parts = [], _parts(tables)
    for table, col in UNIQUE_KEYS:
        keys = tables[table].where(F.col(col).isNotNull()).select(F.col(col).alias("key_value"))
        counts = (
            _dealt(keys, "key_value", n_parts)
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.lit(col).alias("key_column"), "key_value", "rows")
        )
    return _union(parts)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (child_table, child_column, value) that matches no parent value exactly.

    ``rows`` counts child rows with the value, repeats included; NULL references are
    not orphans. Child values are counted first (partial aggregation), so the anti join
    moves one row per distinct value.
    """
    parts, n_parts = [], _parts(tables)
    for child, col, parent, pcol, exempt in FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull())
        if exempt:
            refs = refs.where(~F.col(col).isin(*exempt))
        counted = refs.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        keys = tables[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull())
        orphans = counted.join(_dealt(keys, "value", n_parts), "value", "left_anti")
        parts.append(
            orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value", "rows")
        )
    return _union(parts)


def _inline_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """One output row for each of the structs ``rows`` of every row of ``df``."""
    return df.select(F.inline(F.array(*rows)))


def copied_column_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (child_table, child_column): child rows with a parent, and those whose value
    differs null-safely from every parent row's value for the same key.

    All columns copied from one parent are compared in one join, of one row per parent key
    with counted child rows, so repeated keys on either side multiply nothing.
    """
    groups: dict[tuple[str, str, str], list[tuple[str, str]]] = {}
    for child, col, parent, pcol, key in COPIED_COLUMNS:
        groups.setdefault((child, parent, key), []).append((col, pcol))
    parts, n_parts = [], _parts(tables)
    for (child, parent, key), columns in groups.items():
        types = tables[child].schema
        known, agree = [], []
        for i, (col, pcol) in enumerate(columns):
            known += [
                F.collect_set(F.col(pcol).cast(types[col].dataType)).alias(f"values{i}"),
                F.bool_or(F.col(pcol).isNull()).alias(f"null{i}"),
            ]
            copy = F.col(f"copy{i}")
            agree.append(F.when(copy.isNull(), F.col(f"null{i}")).otherwise(F.array_contains(f"values{i}", copy)))
        present = F.col(key).isNotNull()
        parents = _dealt(tables[parent].where(present), key, n_parts).groupBy(F.col(key).alias("key")).agg(*known)
        copies = [F.col(col).alias(f"copy{i}") for i, (col, _) in enumerate(columns)]
        counted = tables[child].where(present).groupBy(F.col(key).alias("key"), *copies).agg(F.count(F.lit(1)).alias("n"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        parents = parents.hint("merge") if n_parts else parents  # its size on disk says little of what a broadcast takes
        sums = counted.join(parents, "key").agg(
            total("n").alias("compared"), *[total(F.when(~a, F.col("n"))).alias(f"off{i}") for i, a in enumerate(agree)]
        )
        parts.append(_inline_rows(sums, [
            F.struct(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                     F.col("compared").alias("rows_compared"), F.col(f"off{i}").alias("mismatches"))
            for i, (col, _) in enumerate(columns)
        ]))
    return _union(parts)


# Tolerance of the documented arithmetic, in rupiah.
ARITHMETIC_TOLERANCE = 1.0


def arithmetic_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows checked (all operands non-null) and rows off by more than 1 rupiah, per rule."""
    rules = (
        ("service_orders", "order_total", F.col("total_cost"), F.col("total_parts_cost") + F.col("total_labor_cost"),
         ["total_cost", "total_parts_cost", "total_labor_cost"]),
        ("service_order_items", "item_total", F.col("total_price"), F.col("unit_price") * F.col("quantity"),
         ["total_price", "unit_price", "quantity"]),
        ("sales_orders", "final_price", F.col("final_price"), F.col("otr_price") - F.col("discount"),
         ["final_price", "otr_price", "discount"]),
    )
    parts = []
    for table, rule, lhs, rhs, operands in rules:
        checked = F.lit(True)
        for o in operands:
            checked = checked & F.col(o).isNotNull()
        agg = tables[table].agg(
            F.count_if(checked).alias("rows_checked"),
            F.count_if(checked & (F.abs(lhs - rhs) > ARITHMETIC_TOLERANCE)).alias("violations"),
        )
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), "rows_checked", "violations"))
    return _union(parts)


def conditional_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows meeting each documented condition, and those breaking its consequence."""
    blank = F.trim(F.col("leasing_company")) == F.lit("")
    rules: tuple[tuple[str, str, Column, Column], ...] = (
        ("vehicles", "electric_no_displacement", F.col("fuel_type") == "Electric",
         F.col("engine_cc").isNotNull() & (F.col("engine_cc") != 0)),
        ("service_order_items", "labor_quantity_one", F.col("item_type") == "Labor",
         F.col("quantity").isNotNull() & (F.col("quantity") != 1)),
        ("sales_orders", "leasing_has_company", F.col("sale_type") == "Leasing",
         F.col("leasing_company").isNull() | blank),
        ("warranty_claims", "rejected_zero_approval", F.col("claim_status") == "Rejected",
         F.col("approved_amount").isNotNull() & (F.col("approved_amount") != 0)),
    )
    parts = []
    for table, rule, cond, broken in rules:
        cond = F.coalesce(cond, F.lit(False))
        agg = tables[table].agg(
            F.count_if(cond).alias("rows_checked"),
            F.count_if(cond & F.coalesce(broken, F.lit(False))).alias("violations"),
        )
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), "rows_checked", "violations"))
    return _union(parts)


# Documented identifier formats (whole value, case-sensitive).
VEHICLE_ID_FORMAT = r"^VH-[A-Z0-9]+-[A-Z0-9]+-[0-9]{4}-[0-9]+\z"
VIN_FORMAT = r"^[0-9A-HJ-NPR-Z]{17}\z"
PLATE_FORMAT = r"^[A-Z]{1,2} [0-9]{4} [A-Z]{3}\z"
PART_NUMBER_FORMAT = r"^PRT-[A-Z]+-[0-9]+\z"


def _dated_id(col: str, prefix: str, date_col: str, tail: str) -> Column:
    """Id ``<prefix><yyyymmdd><tail>`` whose date is real and equals the row's ``date_col``."""
    pattern = rf"^{prefix}([0-9]{{8}}){tail}\z"
    stamp = F.regexp_extract(F.col(col), pattern, 1)
    day = F.try_to_date(F.when(stamp != "", stamp), "yyyyMMdd")
    ok = F.col(col).rlike(pattern) & day.isNotNull() & (day == F.col(date_col))
    return F.coalesce(ok, F.lit(False))


def _id_formats() -> tuple[tuple[str, str, Column], ...]:
    vid = F.col("vehicle_id").rlike(VEHICLE_ID_FORMAT)
    return (
        ("vehicles", "vehicle_id", vid),
        ("vehicles", "vin", F.col("vin").rlike(VIN_FORMAT)),
        ("vehicles", "plate_number", F.col("plate_number").rlike(PLATE_FORMAT)),
        ("spare_parts", "part_number", F.col("part_number").rlike(PART_NUMBER_FORMAT)),
        ("service_orders", "order_id", _dated_id("order_id", "SO-", "order_date", "-[0-9]+")),
        ("service_orders", "vehicle_id", vid),
        ("service_order_items", "item_id", _dated_id("item_id", "ITM-", "order_date", "-[0-9]+-[0-9]+")),
        ("service_order_items", "order_id", _dated_id("order_id", "SO-", "order_date", "-[0-9]+")),
        ("service_order_items", "part_number",
         F.col("part_number").rlike(PART_NUMBER_FORMAT) | (F.col("part_number") == K.LABOUR_PART_NUMBER)),
        ("sales_orders", "sale_id", _dated_id("sale_id", "SL-", "sale_date", "-[0-9]+")),
        ("sales_orders", "vehicle_id", vid),
        ("warranty_claims", "claim_id", _dated_id("claim_id", "WC-", "claim_date", "-[0-9]+")),
        ("warranty_claims", "vehicle_id", vid),
    )


def id_format_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name): non-null values checked and those off-format.

    All columns of one table are checked in one aggregate (one scan per table).
    """
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, col, ok in _id_formats():
        by_table.setdefault(table, []).append((col, ok))
    parts = []
    for table, checks in by_table.items():
        aggs = []
        for i, (col, ok) in enumerate(checks):
            present = F.col(col).isNotNull()
            aggs += [F.count_if(present).alias(f"n{i}"), F.count_if(present & ~F.coalesce(ok, F.lit(False))).alias(f"v{i}")]
        one = tables[table].agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"n{i}").alias("rows_checked"), F.col(f"v{i}").alias("violations"))
            for i, (col, _) in enumerate(checks)
        ])
        parts.append(one.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "column_name", "rows_checked", "violations"))
    return _union(parts)


# Enumerated columns and their accepted values.
ENUM_COLUMNS = (
    ("vehicles", "fuel_type", K.FUEL_TYPES),
    ("vehicles", "transmission", K.TRANSMISSIONS),
    ("spare_parts", "category", K.PART_CATEGORIES),
    ("spare_parts", "unit", K.PART_UNITS),
    ("service_orders", "service_type", K.SERVICE_TYPES),
    ("service_orders", "status", K.ORDER_STATUSES),
    ("service_orders", "technician_level", K.TECHNICIAN_LEVELS),
    ("service_order_items", "item_type", K.ITEM_TYPES),
    ("sales_orders", "sale_type", K.SALE_TYPES),
    ("sales_orders", "fuel_type", K.FUEL_TYPES),
    ("warranty_claims", "claim_status", K.CLAIM_STATUSES),
    ("warranty_claims", "claim_type", K.CLAIM_TYPES),
)


def enum_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct value (NULL included) of every enumerated column, its row count and
    whether it is accepted (exact match; NULL for the NULL value). One scan per table."""
    by_table: dict[str, list[Column]] = {}
    for table, col, accepted in ENUM_COLUMNS:
        value = F.col(col)
        by_table.setdefault(table, []).append(F.struct(
            F.lit(col).alias("column_name"), value.alias("value"),
            F.when(value.isNotNull(), value.isin(*accepted)).alias("accepted"),
        ))
    return _union([
        _inline_rows(tables[table], values).groupBy("column_name", "value", "accepted").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows", "accepted")
        for table, values in by_table.items()
    ])


def _rule_names() -> list[tuple[str, str]]:
    """Table and name of each documented rule as a check."""
    arithmetic = (("service_orders", "order_total"), ("service_order_items", "item_total"), ("sales_orders", "final_price"))
    return [
        *[(table, f"unique_{column}") for table, column in UNIQUE_KEYS],
        *[(child, f"known_{column}") for child, column, *_ in FOREIGN_KEYS],
        *[(child, f"copied_{column}") for child, column, *_ in COPIED_COLUMNS],
        *arithmetic,
    ]


def rule_report(tables: Mapping[str, DataFrame], positions: Mapping[str, int]) -> DataFrame:
    """The documented rules as report rows of a check suite, one for each rule and table.

    Counts repeated key values, references without a parent, copied values that differ and
    totals that don't add up. Rules without violations have a row too. Those of a table are
    numbered by name, from one more than its entry in ``positions``.
    """
    named = lambda prefix, column: F.concat(F.lit(prefix), F.col(column)).alias("check_name")
    found = _union([
        unique_key_violations(tables).select("table_name", named("unique_", "key_column"), F.lit(1).cast("bigint").alias("n")),
        orphan_references(tables).select(F.col("child_table").alias("table_name"), named("known_", "child_column"), F.col("rows").alias("n")),
        copied_column_mismatches(tables).select(
            F.col("child_table").alias("table_name"), named("copied_", "child_column"), F.col("mismatches").alias("n")),
        arithmetic_rule_violations(tables).select("table_name", F.col("rule_name").alias("check_name"), F.col("violations").alias("n")),
    ]).groupBy("table_name", "check_name").agg(F.sum("n").alias("n"))
    numbers = dict(positions)
    rules = []
    for table, name in sorted(_rule_names()):
        numbers[table] += 1
        rules.append((table, numbers[table], name))
    spark = next(iter(tables.values())).sparkSession
    violations = F.coalesce("n", F.lit(0))
    return spark.createDataFrame(rules, "table_name string, position int, check_name string").join(
        found, ["table_name", "check_name"], "left").select(
        "table_name", "position", "check_name", violations.alias("violations"), (violations <= 0).alias("passed"))
