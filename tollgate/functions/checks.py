"""Data-quality check definitions.

A check is a named rule that turns a table into one violation count; 0 (or
less) passes. Every row-level kind is a single aggregate expression, so a whole
suite of checks over one table is evaluated as one ``Aggregate`` over one scan:
partial counts are computed on the executors next to the data and only one
tiny row per partition crosses the shuffle.

NULL handling follows the configured suites: a NULL passes every kind except
``not_null``; ``min_rows`` and ``day_present`` are 0/1 flags rather than
shortfalls.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


ROW_LEVEL_KINDS = ("not_null", "non_negative", "range", "accepted_values")


@dataclass(frozen=True)
class Check:
    """One named rule. ``kind`` selects the aggregate; ``column`` and ``params`` feed it."""

    name: str
    kind: str
    column: str | None = None
    params: tuple = field(default_factory=tuple)

    @property
    def is_row_level(self) -> bool:
        """Whether the check judges rows one by one (not a row-count or day flag)."""
        return self.kind in ROW_LEVEL_KINDS

    def row_violation(self) -> Column | None:
        """Boolean per-row predicate for row-level kinds, ``None`` for table-level flags.

        The predicate is NULL (not counted) where the rule treats a value as passing.
        """
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "non_negative":
            return c < F.lit(0)
        if self.kind == "range":
            lo, hi = self.params
            return (c < F.lit(lo)) | (c > F.lit(hi))
        if self.kind == "accepted_values":
            return ~c.isin(*self.params)
        return None

    def violations(self) -> Column:
        """Aggregate expression giving this check's violation count as BIGINT."""
        pred = self.row_violation()
        if pred is not None:
            return F.count_if(pred).cast("bigint")
        if self.kind == "min_rows":
            (n,) = self.params
            return F.when(F.count(F.lit(1)) < F.lit(n), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        if self.kind == "day_present":
            (day,) = self.params
            hits = F.count_if(F.col(self.column) == F.lit(_as_date(day)))
            return F.when(hits == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        raise ValueError(f"unknown check kind {self.kind!r} for check {self.name!r}")


@dataclass(frozen=True)
class SqlCheck:
    """A caller-supplied SQL check.

    ``sql`` is Spark SQL text with a ``{table}`` placeholder; the first column of the
    first result row is the violation count. No rows, or a NULL first cell, is an error.
    """

    name: str
    sql: str
    args: dict = field(default_factory=dict)
    kind: str = "custom_sql"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def not_null(name: str, column: str) -> Check:
    """Counts NULLs in ``column``; an empty string passes."""
    return Check(name, "not_null", column)


def non_negative(name: str, column: str) -> Check:
    """Counts values below 0; zero and NULL pass."""
    return Check(name, "non_negative", column)


def in_range(name: str, column: str, lo, hi) -> Check:
    """Counts values outside the inclusive range ``[lo, hi]``; NULL passes."""
    return Check(name, "range", column, (lo, hi))


def accepted_values(name: str, column: str, values) -> Check:
    """Counts values not in ``values`` (exact match, case and blanks count); NULL passes."""
    return Check(name, "accepted_values", column, tuple(values))


def min_rows(name: str, n: int) -> Check:
    """1 when the table has fewer than ``n`` rows, else 0."""
    return Check(name, "min_rows", None, (int(n),))


def day_present(name: str, column: str, day) -> Check:
    """1 when no row has ``column`` equal to ``day``, else 0."""
    return Check(name, "day_present", column, (_as_date(day),))


def custom_sql(name: str, sql: str, **args) -> SqlCheck:
    """A check written as SQL over ``{table}``; named parameters go to ``spark.sql``."""
    return SqlCheck(name, sql, dict(args))
