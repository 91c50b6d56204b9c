"""Writing batches into catalog tables: append, atomic replace, write-if-empty.

Tables live in one catalog database whose data sit under one root folder. The write
modes and guards:

* ``APPEND`` (also any unknown mode, with a warning): adds the batch; appending the
  same batch twice duplicates it. Transaction tables are partitioned by business date.
* ``TRUNCATE``: replaces all rows. The batch is written to a new folder and only then
  does the table switch to it (``ALTER TABLE ... SET LOCATION``), so a failed write leaves
  the old rows readable. Partitions switch one by one; other tables at once.
* ``EMPTY``: writes only when the target is absent or has no rows, else refuses.
* Every mode: an empty batch changes nothing; no table is created or truncated.
* A batch whose columns or types differ from the table's is refused before writing.

Modes are case-insensitive. Row counts come from an observation on the write itself,
so no extra pass over the batch is made.
"""

from __future__ import annotations

import uuid
import warnings
from dataclasses import dataclass, replace
from string import Formatter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.contracts import BY_NAME, TableSpec

MODES = ("APPEND", "TRUNCATE", "EMPTY")
# The table behind a view that shows further rows, see ``TableStore.extend``.
STORED_SUFFIX = "_stored"
# How partition folders call a missing value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteRefused(RuntimeError):
    """The target holds rows and the mode only writes into an absent or empty table."""


class SchemaMismatch(ValueError):
    """The batch's columns or types differ from the target table's."""


@dataclass(frozen=True)
class WriteResult:
    table_name: str
    mode: str
    rows_written: int
    created: bool
    skipped_empty: bool


def normalize_mode(mode: str) -> str:
    m = (mode or "").strip().upper()
    if m not in MODES:
        warnings.warn(f"unknown write mode {mode!r}; appending", stacklevel=3)
        return "APPEND"
    return m


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _literal(value) -> str:
    """A value as an SQL text literal."""
    return f"'{_quote(str(value))}'"


class TableStore:
    """Catalog tables in ``database``, with data folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(self.root)}'")

    # -- lookups -----------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """The table's rows, columns in declared order when a contract is known."""
        df = self.spark.table(self.qualified(name))
        spec = BY_NAME.get(name)
        if spec is not None and set(spec.column_names) <= set(df.columns):
            return df.select(*spec.column_names)
        return df

    def query(self, sql: str) -> DataFrame:
        """Run SQL over the store's tables, named in braces: ``SELECT count(*) FROM {vehicles}``."""
        names = {field for _, field, _, _ in Formatter().parse(sql) if field}
        return self.spark.sql(sql, **{name: self.read(name) for name in names})

    def row_count(self, name: str) -> int | None:
        return self.read(name).count() if self.exists(name) else None

    def _fresh_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:16]}"

    # -- writes ------------------------------------------------------------------
    def _check_schema(self, batch: DataFrame, name: str) -> None:
        current = {f.name: f.dataType for f in self.spark.table(self.qualified(name)).schema.fields}
        incoming = {f.name: f.dataType for f in batch.schema.fields}
        if set(current) != set(incoming):
            raise SchemaMismatch(
                f"batch columns {sorted(incoming)} differ from {self.database}.{name} columns {sorted(current)}"
            )
        bad = [n for n, t in incoming.items() if t != current[n]]
        if bad:
            raise SchemaMismatch(f"batch types differ from {self.database}.{name} for columns {bad}")

    def write(
        self,
        batch: DataFrame,
        name: str,
        mode: str = "APPEND",
        partition_by: list[str] | None = None,
        spec: TableSpec | None = None,
    ) -> WriteResult:
        """Write ``batch`` into table ``name`` with ``mode`` (see module docstring)."""
        mode = normalize_mode(mode)
        if spec is not None:
            from tollgate.operators.records import with_comments

            batch = with_comments(batch, spec)
        parts = list(partition_by or [])
        exists = self.exists(name)
        if exists:
            self._check_schema(batch, name)
        if mode == "EMPTY" and exists and not self.spark.table(self.qualified(name)).isEmpty():
            if batch.isEmpty():
                # Nothing to load is never an error, whatever the mode.
                return WriteResult(name, mode, 0, False, True)
            raise WriteRefused(f"{self.database}.{name} already holds rows; mode EMPTY writes nothing")
        if self.exists(name + STORED_SUFFIX):
            return replace(self.write(batch, name + STORED_SUFFIX, mode, partition_by), table_name=name)
        if mode == "TRUNCATE" and exists:
            return self._replace(batch, name, parts)
        # Appends and first writes: refuse to create or touch anything for an empty batch.
        if batch.isEmpty():
            return WriteResult(name, mode, 0, False, True)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = batch.observe(obs, F.count(F.lit(1)).alias("n"))
        if parts:
            # Rebalance on the partition columns: few files per day, skewed days split by AQE.
            counted = counted.hint("rebalance", *parts)
        writer = counted.write.mode("append").format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        if not exists:
            writer = writer.option("path", self._fresh_path(name))
        writer.saveAsTable(self.qualified(name))
        return WriteResult(name, mode, int(obs.get["n"]), not exists, False)

    def rewrite(self, rows: DataFrame, name: str) -> WriteResult:
        """Replace an unpartitioned table by ``rows`` made from its own, even if none are left."""
        self._check_schema(rows, name)
        return self._replace(rows, name, [], may_empty=True)

    def _replace(self, batch: DataFrame, name: str, parts: list[str], may_empty: bool = False) -> WriteResult:
        if len(parts) > 1:
            raise ValueError("tables with several partition columns cannot be replaced")
        path = self._fresh_path(name)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = batch.observe(obs, F.count(F.lit(1)).alias("n"))
        if parts:
            counted = counted.hint("rebalance", *parts)
        writer = counted.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        n = int(obs.get["n"])
        if n == 0 and not may_empty:
            # Nothing to load: the table keeps its rows; the unused folder holds no data files.
            return WriteResult(name, "TRUNCATE", 0, False, True)
        if parts:
            written = [r[0] for r in self.spark.read.schema(batch.schema).parquet(path).select(parts[0]).distinct().collect()]
            self._switch_partitions(name, parts[0], path, written, None)
        else:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{_quote(path)}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return WriteResult(name, "TRUNCATE", n, False, False)

    def _switch_partitions(self, name: str, column: str, path: str, written: list, dropped: list | None) -> None:
        """Point the partitions ``written`` to their folders under ``path`` and drop others.

        ``dropped`` names those to drop; ``None`` means all that were not written. The table can
        be read at any point in between: each partition holds its old rows or its new ones.
        """
        table = self.qualified(name)
        existing = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}

        def folder(value) -> str:
            return f"{column}={NULL_PARTITION if value is None else value}"

        def clause(value) -> str:
            return f"PARTITION (`{column}` = {'null' if value is None else _literal(value)})"

        added = []
        for v in written:
            location = f"LOCATION '{_quote(f'{path}/{folder(v)}')}'"
            if folder(v) in existing:
                self.spark.sql(f"ALTER TABLE {table} {clause(v)} SET {location}")
            else:
                added.append(f"{clause(v)} {location}")
        if dropped is None:
            left = existing - {folder(v) for v in written}
            dropped = [None if f.endswith(f"={NULL_PARTITION}") else f.split("=", 1)[1] for f in sorted(left)]
        # New partitions are registered, and emptied ones dropped, in one statement each.
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
        if dropped:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(clause, dropped))}")
        self.spark.sql(f"REFRESH TABLE {table}")

    def _create_external(self, name: str, schema: T.StructType, parts: list[str], path: str) -> None:
        cols = []
        for f in schema.fields:
            comment = f.metadata.get("comment")
            text = f"`{f.name}` {f.dataType.simpleString()}"
            if comment:
                text += f" COMMENT '{_quote(comment)}'"
            cols.append(text)
        part_clause = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({', '.join(cols)}) USING parquet"
            f"{part_clause} LOCATION '{_quote(path)}'"
        )

    def replace_partition(
        self, batch: DataFrame, name: str, column: str, value, clear_when_empty: bool = False
    ) -> WriteResult:
        """Atomically replace the rows of one partition ``column = value`` with ``batch``.

        See :meth:`replace_partitions`.
        """
        counts = self.replace_partitions(batch, name, column, [value], clear_when_empty)
        n = counts.get(str(value), 0)
        return WriteResult(name, "REPLACE_PARTITION", n, False, n == 0)

    def replace_partitions(
        self, batch: DataFrame, name: str, column: str, values, clear_when_empty: bool = False
    ) -> dict:
        """Replace the partitions ``column IN values`` with the matching rows of ``batch``.

        The rows are written once, into a new folder partitioned by ``column``; then
        each listed partition of the table is pointed at its new sub-folder, a
        metadata-only switch. Other partitions never change; the value ``None`` stands for
        the partition of rows without a value. A listed value without rows keeps its old rows, unless
        ``clear_when_empty`` drops that partition (its rows were superseded by
        nothing). ``batch`` should be cheap to re-read (checkpointed): it is counted
        per value before it is written. Returns the rows written per value's text.
        """
        if self.exists(name + STORED_SUFFIX):
            return self.replace_partitions(batch, name + STORED_SUFFIX, column, values, clear_when_empty)
        values = list(dict.fromkeys(values))
        listed = F.col(column).isin(*[v for v in values if v is not None])
        rows = batch.where(listed | F.col(column).isNull() if None in values else listed)
        # Keyed by the value's text, so a date and its ISO string name the same partition.
        counts = {
            str(r[column]): int(r["n"]) for r in rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        if not self.exists(name):
            if counts:
                self.write(rows, name, "APPEND", [column])
            return counts
        self._check_schema(batch, name)
        if counts:
            path = self._fresh_path(name)
            rows.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
        written = [v for v in values if str(v) in counts]
        emptied = [v for v in values if str(v) not in counts] if clear_when_empty else []
        self._switch_partitions(name, column, path if counts else "", written, emptied)
        return counts

    def extend(self, name: str, part: str) -> None:
        """Let every reader of table ``name`` see the rows of table ``part`` as well.

        A view takes the name. The table is kept as ``<name>_stored``, which is where writes
        to ``name`` go from then on; an absent table starts empty. Repeating the call changes
        nothing, and completes one that was interrupted.
        """
        stored = name + STORED_SUFFIX
        columns = BY_NAME[name].column_names
        if not self.exists(stored):
            if self.exists(name):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(stored)}")
            else:
                self.create(BY_NAME[name], stored)
        if not self.exists(name):
            listed = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(
                f"CREATE VIEW {self.qualified(name)} AS SELECT {listed} FROM {self.qualified(stored)} "
                f"UNION ALL SELECT {listed} FROM {self.qualified(part)}"
            )

    def create(self, spec: TableSpec, name: str | None = None) -> None:
        """An empty table with the declared columns, their comments and partitions."""
        schema = T.StructType([T.StructField(c.name, c.dtype, True, {"comment": c.comment}) for c in spec.columns])
        parts = [spec.date_column] if spec.date_column else []
        name = name or spec.name
        self._create_external(name, schema, parts, self._fresh_path(name))

    def register(self, name: str, path: str) -> None:
        """Register existing Parquet data at ``path`` as table ``name`` without copying it.

        For tables that this store reads, extends or replaces. Appends are for tables that it
        created: here they would add files to ``path``.
        """
        self.spark.catalog.createTable(self.qualified(name), path=path, source="parquet")

    def seed(self, name: str, rows: DataFrame, spec: TableSpec | None = None) -> WriteResult:
        """Create table ``name`` holding ``rows`` as its starting state (declared layout)."""
        spec = spec or BY_NAME.get(name)
        parts = [spec.date_column] if spec is not None and spec.date_column else []
        if spec is not None:
            rows = rows.select(*spec.column_names)
        return self.write(rows, name, "APPEND", parts, spec)


def describe_columns(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Column names, Spark types and stored comments of a catalog table, in table order."""
    schema = spark.table(qualified_name).schema
    rows = [
        (f.name, i, f.dataType.simpleString(), f.metadata.get("comment"))
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, comment string")


def table_exists(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per distinct name: whether the catalog has that table.

    Names come back as given, one row each. A missing database gives false; the catalog
    compares names without regard to case.
    """
    found = [(name, spark.catalog.tableExists(name)) for name in dict.fromkeys(names)]
    return spark.createDataFrame(found, "table_name string, exists boolean")
