"""Check suites, custom SQL checks and the quality gate.

A suite over one table is one aggregate: every row-level and table-level check is a
column of a single ``agg``, so the table is scanned once whatever the number of
checks. The one-row result is unpivoted into report rows
``(table_name, position, check_name, violations, passed)``. Custom SQL checks add
one row each through ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.checks import Check, SqlCheck

REPORT_COLUMNS = ["table_name", "position", "check_name", "violations", "passed"]
REPORT_SCHEMA = "table_name string, position int, check_name string, violations bigint, passed boolean"


class QualityGateError(ValueError):
    """Raised when a checked table failed; names every failed table and its checks in order."""

    def __init__(self, failures: list[tuple[str, list[str]]]):
        self.failures = failures
        parts = [f"{table}: {', '.join(checks)}" for table, checks in failures]
        super().__init__("data-quality checks failed for " + "; ".join(parts))


def _check_report(df: DataFrame, table_name: str, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    aggs = [chk.violations().alias(f"_c{pos}") for pos, chk in checks]
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(chk.name).alias("check_name"),
                F.col(f"_c{pos}").alias("violations"),
            )
            for pos, chk in checks
        ]
    )
    return one_row.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"),
        "position",
        "check_name",
        "violations",
        (F.col("violations") <= 0).alias("passed"),
    )


def custom_sql_report(
    spark: SparkSession, df: DataFrame, table_name: str, check: SqlCheck, position: int
) -> DataFrame:
    """Report row of one SQL check run over ``df`` (bound to ``{table}`` in its text).

    The first column of the first result row is the violation count; negative passes.
    No rows, or a NULL first cell, fails the job that evaluates the report.
    """
    result = spark.sql(check.sql, args=check.args or None, table=df)
    first_col = result.columns[0]
    cell = result.limit(1).agg(F.first(F.col(first_col)).alias("_v"), F.count(F.lit(1)).alias("_n"))
    message = f"custom check {check.name} on {table_name} returned no rows or a NULL first cell"
    violations = F.when(F.col("_v").isNull(), F.raise_error(F.lit(message))).otherwise(F.col("_v")).cast("bigint")
    return cell.select(
        F.lit(table_name).alias("table_name"),
        F.lit(position).cast("int").alias("position"),
        F.lit(check.name).alias("check_name"),
        violations.alias("violations"),
    ).withColumn("passed", F.col("violations") <= 0)


def run_suite(df: DataFrame, table_name: str, checks: Sequence[Check | SqlCheck]) -> DataFrame:
    """Run an ordered list of checks over ``df`` and return one report row per check.

    Check names must be unique within the list. Row-level and flag checks share one
    scan; custom SQL checks run as their own queries.
    """
    names = [c.name for c in checks]
    if len(set(names)) != len(names):
        raise ValueError(f"check names repeat in the suite of {table_name}: {names}")
    spark = df.sparkSession
    fused = [(i, c) for i, c in enumerate(checks, start=1) if isinstance(c, Check)]
    parts = []
    if fused:
        parts.append(_check_report(df, table_name, fused))
    for i, c in enumerate(checks, start=1):
        if isinstance(c, SqlCheck):
            parts.append(custom_sql_report(spark, df, table_name, c, i))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(*REPORT_COLUMNS)


def verdicts(report: DataFrame, expected_tables: Sequence[str]) -> DataFrame:
    """One verdict row per expected table from report rows of one or more tables.

    ``passed`` is true when the table has report rows and all passed; ``failed_checks``
    lists failed check names by position. A table without rows is failed with
    ``['table_missing']``. The report holds one row per check, so the grouped lists are
    bounded by the suite length.
    """
    spark = report.sparkSession
    expected = spark.createDataFrame([(t,) for t in dict.fromkeys(expected_tables)], "table_name string")
    per_table = report.groupBy("table_name").agg(
        F.bool_and("passed").alias("_all"),
        F.sort_array(F.collect_list(F.when(~F.col("passed"), F.struct("position", "check_name")))).alias("_f"),
    )
    joined = expected.join(per_table, "table_name", "left")
    return joined.select(
        "table_name",
        F.coalesce(F.col("_all"), F.lit(False)).alias("passed"),
        F.when(F.col("_all").isNull(), F.array(F.lit("table_missing")))
        .otherwise(F.col("_f.check_name"))
        .alias("failed_checks"),
    )


def enforce(verdict_rows: DataFrame) -> None:
    """Raise :class:`QualityGateError` when any verdict failed.

    Verdicts are one row per table, so collecting them is bounded. Loaded rows stay.
    """
    failed = [(r["table_name"], list(r["failed_checks"])) for r in verdict_rows.collect() if not r["passed"]]
    if failed:
        raise QualityGateError(failed)


def require_passed(report: DataFrame, table_name: str) -> None:
    """Fail the run naming every failed check of one table's report, in order."""
    enforce(verdicts(report, [table_name]))
