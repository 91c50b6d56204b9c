"""Completeness and timeliness of the daily transaction loads.

Everything here is a grouped aggregate on the business date (partial aggregation
first, so a busy day is never gathered whole) or an anti join against a generated
calendar of the requested range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate import contracts as K


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of [first, last]."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def missing_days(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """(table_name, missing_date) for every date of [first, last] with no row in the table."""
    parts = []
    for spec in K.TRANSACTION_TABLES:
        df = tables[spec.name]
        days = calendar(df.sparkSession, first, last)
        present = (
            df.select(F.col(spec.date_column).alias("day"))
            .where(F.col("day").between(F.lit(first), F.lit(last)))
            .distinct()
        )
        gaps = days.join(present, "day", "left_anti")
        parts.append(gaps.select(F.lit(spec.name).alias("table_name"), F.col("day").alias("missing_date")))
    return _union(parts)


def late_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, lag_days): UTC load date minus business date."""
    parts = []
    for spec in K.TRANSACTION_TABLES:
        df = tables[spec.name].where(F.col(spec.date_column).isNotNull())
        lag = F.datediff(utc_date(F.col("ingested_at")), F.col(spec.date_column)).cast("int")
        counts = df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(spec.name).alias("table_name"), "lag_days", "rows"))
    return _union(parts)


def duplicate_keys_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table_name, business_date): rows, distinct non-null keys, extra rows and exact repeats.

    Whole rows are compared column by column, nulls included. The result is a small
    per-day table.
    """
    parts = []
    for spec in K.TRANSACTION_TABLES:
        df = tables[spec.name].select(*spec.column_names)
        day = F.col(spec.date_column).alias("business_date")
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_day_rows = whole.groupBy(F.col(spec.date_column).alias("business_date")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        keys = df.select(day, spec.key).where(F.col(spec.key).isNotNull()).distinct()
        per_day_keys = keys.groupBy("business_date").agg(F.count(F.lit(1)).alias("distinct_keys"))
        joined = per_day_rows.join(per_day_keys, per_day_rows["business_date"].eqNullSafe(per_day_keys["business_date"]), "left")
        parts.append(
            joined.select(
                F.lit(spec.name).alias("table_name"),
                per_day_rows["business_date"],
                F.col("rows").cast("bigint").alias("rows"),
                F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
                (F.col("rows") - F.coalesce(F.col("distinct_keys"), F.lit(0))).cast("bigint").alias("extra_rows"),
                (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
            )
        )
    return _union(parts)


def daily_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each row-level check of a transaction table's suite, counted per business date.

    One grouped aggregate per table computes every check at once; the per-date row is
    then unpivoted into one row per check.
    """
    parts = []
    for spec in K.TRANSACTION_TABLES:
        checks = spec.row_checks()
        df = tables[spec.name]
        agg = df.groupBy(F.col(spec.date_column).alias("business_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(c.row_violation()).alias(f"_c{i}") for i, c in enumerate(checks)],
        )
        rows = F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(f"_c{i}").alias("violations"))
            for i, c in enumerate(checks)
        ])
        parts.append(
            agg.select(F.lit(spec.name).alias("table_name"), "business_date", "rows", F.inline(rows)).select(
                "table_name", "business_date", "check_name", "rows", "violations"
            )
        )
    return _union(parts)


def volume_anomalies(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Days of [first, last] on which a transaction table has unusually few or many records.

    A day is held against the median of the same weekday in the four weeks before, days without
    rows included. It stands out when it is off by more than half of that, and by more than
    chance explains in small counts. Records are distinct keys, so reruns don't matter.
    """
    parts = []
    for spec in K.TRANSACTION_TABLES:
        day = F.col(spec.date_column)
        keys = tables[spec.name].where(day.between(F.lit(first), F.lit(last)) & F.col(spec.key).isNotNull()).select(day.alias("day"), spec.key)
        counts = keys.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n"))
        days = calendar(keys.sparkSession, first, last).join(counts, "day", "left")
        parts.append(days.select(F.lit(spec.name).alias("table_name"), F.col("day").alias("business_date"), F.coalesce("n", F.lit(0)).alias("records")))
    by_day = Window.partitionBy("table_name").orderBy("business_date")  # one row a day
    before = F.sort_array(F.array(*[F.lag("records", 7 * week).over(by_day) for week in range(1, 5)]))
    # Nulls sort first, so a day without four such weeks before it has none to compare with.
    expected = F.when(F.col("before")[0].isNotNull(), (F.col("before")[1] + F.col("before")[2]) / 2)
    off = F.col("records") - F.col("expected")
    odd = (F.abs(off) > F.col("expected") / 2) & (F.abs(off) > 3 * F.sqrt(F.col("expected") + 1))
    status = F.when(F.col("expected").isNull(), "unknown").when(odd, F.when(off < 0, "low").otherwise("high")).otherwise("normal")
    return _union(parts).withColumn("before", before).withColumn("expected", expected).withColumn("status", status).drop("before")
