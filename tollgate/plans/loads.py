"""Table loads: ingest one table for one logical date, check it, gate the daily run.

One code path serves all six tables; the :class:`~tollgate.contracts.TableSpec`
decides the endpoint, the write mode, the date column and the checks.

Per load: the chosen landed pages are exploded and typed on the executors, the
conformed batch is checkpointed once (so both outputs, and any retried task, see
the same rows), rejected records go to ``<table>_quarantine`` with their reasons, and valid
records are stamped with one run instant and written. Checks then read the whole stored
table as loaded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.contracts import ALL_TABLES, TableSpec, spec as table_spec
from tollgate.operators import records as R
from tollgate.operators import versions as V
from tollgate.operators.sinks import TableStore, WriteResult
from tollgate.operators.suite import run_suite, require_passed
from tollgate.session import cut_lineage
from tollgate.sources import landing as L

log = logging.getLogger(__name__)

QUARANTINE_SUFFIX = "_quarantine"

GATE_SCHEMA = (
    "table_name string, stage int, status string, rows_loaded bigint, rows_rejected bigint, "
    "failed_checks array<string>"
)

# The three stages of the daily run: masters, then transactions, then order items.
STAGES = (
    (1, ("vehicles", "spare_parts")),
    (2, ("service_orders", "sales_orders", "warranty_claims")),
    (3, ("service_order_items",)),
)


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_fetched: int
    rows_loaded: int
    rows_rejected: int
    write: WriteResult | None = None


@dataclass
class TableVerdict:
    table_name: str
    stage: int
    status: str
    rows_loaded: int = 0
    rows_rejected: int = 0
    failed_checks: list[str] = field(default_factory=list)


def as_utc(at: dt.datetime) -> dt.datetime:
    return at if at.tzinfo is not None else at.replace(tzinfo=dt.UTC)


def landed_batch(calls: DataFrame, spec: TableSpec, logical_date: dt.date) -> DataFrame:
    """Conformed records of one load: the snapshot for masters, the day's pages otherwise."""
    if spec.is_master:
        elements = L.extract_snapshot_elements(calls, spec.endpoint, logical_date)
    else:
        elements = L.extract_elements_by_date(calls, spec.endpoint, logical_date, logical_date)
    return R.conform(elements, spec)


def quarantine(store: TableStore, conformed: DataFrame, spec: TableSpec) -> int:
    """Put the rejected records of ``conformed`` into ``<table>_quarantine``; returns their count.

    They replace those of the same run dates, so loading a day again adds none twice.
    """
    days = [r["logical_date"] for r in conformed.select("logical_date").distinct().collect()]
    if not days:
        return 0
    counts = store.replace_partitions(
        R.quarantine_rows(conformed), spec.name + QUARANTINE_SUFFIX, "logical_date", days, clear_when_empty=True
    )
    return sum(counts.values())


def write_batch(store: TableStore, batch: DataFrame, spec: TableSpec) -> WriteResult:
    parts = [spec.date_column] if spec.date_column else []
    return store.write(batch, spec.name, spec.write_mode, parts, spec)


def ingest(
    store: TableStore,
    calls: DataFrame,
    spec: TableSpec | str,
    logical_date: dt.date,
    run_at: dt.datetime,
    outside_day: bool = False,
) -> LoadResult:
    """Load one table for one logical date from landed calls.

    Masters are replaced by the latest complete snapshot not after ``logical_date``
    (kept as they are when it is empty); transaction tables get the day's valid
    records appended, whatever their own business date. With ``outside_day`` valid
    records dated on another day are rejected and the day's partition is replaced
    instead of appended to, which makes the reload repeatable.
    """
    spec = table_spec(spec) if isinstance(spec, str) else spec
    conformed = landed_batch(calls, spec, logical_date)
    if outside_day:
        conformed = R.reject_outside_day(conformed, spec, logical_date)
    conformed = cut_lineage(conformed)
    fetched = conformed.count()
    rejected = quarantine(store, conformed, spec)
    batch = R.stamp(R.loadable_rows(conformed), spec, as_utc(run_at))
    if outside_day:
        res = store.replace_partition(R.with_comments(batch, spec), spec.name, spec.date_column, logical_date)
    else:
        res = write_batch(store, batch, spec)
    log.info("%s: %d records fetched, %d loaded, %d rejected", spec.name, fetched, res.rows_written, rejected)
    return LoadResult(spec.name, fetched, res.rows_written, rejected, res)


def upsert(store: TableStore, landed: DataFrame, spec: TableSpec, run_at: dt.datetime) -> None:
    """Merge valid landed records into a stored table by its key; each key keeps one current row.

    Only days are rewritten that hold a landed key, before or after the merge, or a key that is
    stored more than once; they are found from the keys alone.
    """
    day = F.col(spec.date_column)
    held = store.read(spec.name).select(spec.key, spec.date_column)
    repeated = held.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(spec.key)
    touched = held.join(repeated.unionByName(landed.select(spec.key)).distinct(), spec.key, "left_semi")
    dates = touched.unionByName(held.where(F.col(spec.key).isNull())).unionByName(landed.select(spec.key, spec.date_column))
    days = [r[0] for r in dates.select(spec.date_column).distinct().collect()]
    if days:
        listed = day.isin(*[d for d in days if d is not None])
        stored = store.read(spec.name).where(listed | day.isNull() if None in days else listed)
        merged = cut_lineage(V.merge_landed(stored, landed, spec, run_at))
        store.replace_partitions(R.with_comments(merged, spec), spec.name, spec.date_column, days, clear_when_empty=True)


def fetch_and_load(
    store: TableStore,
    fetched: DataFrame,
    landing: str,
    logical_date: dt.date,
    run_at: dt.datetime,
    tables: Iterable[TableSpec] = ALL_TABLES,
) -> list[LoadResult]:
    """Add calls fetched from the API to the landing folder, then load ``tables`` from there.

    ``fetched`` (see :func:`tollgate.sources.rest.fetch_calls`) is run once, by the write.
    """
    fetched.write.mode("append").parquet(landing)
    calls = L.read_calls(store.spark, landing)
    return [ingest(store, calls, spec, logical_date, run_at) for spec in tables]


RANGE_SCHEMA = (
    "endpoint string, logical_date date, requests bigint, failed_requests bigint, records_fetched bigint, "
    "rows_loaded bigint, rows_rejected bigint"
)


def load_range(
    store: TableStore, calls: DataFrame, run_hour_utc: int = 18, tables: Iterable[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Load every landed run date, as :func:`ingest` does day by day; sizes per endpoint and date.

    Requests are resolved once for all tables. A transaction table gets all its days in one
    append, each stamped with its own run instant; a master table is replaced for each date in turn.
    """
    requests = cut_lineage(L.resolved_requests(calls))
    sizes: dict[tuple, tuple] = {}
    outcomes = requests.groupBy("endpoint", "logical_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "failed").alias("failed")).collect()  # a row a day
    for spec in tables:
        days = sorted(r["logical_date"] for r in outcomes if r["endpoint"] == spec.endpoint)
        own, bodies = requests.where(F.col("endpoint") == spec.endpoint), calls.where(F.col("endpoint") == spec.endpoint)
        elements = L.page_elements(bodies, L.chosen_requests(own))
        if spec.is_master:
            fetched = elements.where("not bad_envelope").groupBy("logical_date").count().collect()
            sizes |= {(spec.endpoint, r["logical_date"]): (r["count"], 0, 0) for r in fetched}
            for day in days:
                conformed = cut_lineage(R.conform(L.page_elements(bodies, L.snapshot_requests(own, spec.endpoint, day)), spec))
                rejected = quarantine(store, conformed, spec)
                written = write_batch(store, R.stamp(R.loadable_rows(conformed), spec, _run_instant(day, run_hour_utc)), spec)
                sizes[spec.endpoint, day] = (sizes.get((spec.endpoint, day), (0,))[0], written.rows_written, rejected)
            continue
        conformed = cut_lineage(R.conform(elements, spec))
        quarantine(store, conformed, spec)
        at = F.timestamp_seconds(F.unix_date("logical_date").cast("long") * 86_400 + run_hour_utc * 3_600)
        write_batch(store, R.stamp(R.loadable_rows(conformed), spec, at), spec)
        counts = conformed.groupBy("logical_date").agg(
            F.count_if(~F.col("bad_envelope")).alias("fetched"), F.count_if(R.is_loadable()).alias("loaded"), F.count_if(~R.is_loadable()).alias("rejected"))
        sizes |= {(spec.endpoint, r["logical_date"]): (r["fetched"], r["loaded"], r["rejected"]) for r in counts.collect()}
    wanted = {spec.endpoint for spec in tables}
    rows = [(r["endpoint"], r["logical_date"], r["n"], r["failed"], *sizes.get((r["endpoint"], r["logical_date"]), (0, 0, 0)))
            for r in outcomes if r["endpoint"] in wanted]
    return store.spark.createDataFrame(rows, RANGE_SCHEMA)


def fetch_and_load_range(store: TableStore, fetched: DataFrame, landing: str, run_hour_utc: int = 18) -> DataFrame:
    """Add calls fetched for any run dates to the landing folder, then load all that it holds; see :func:`load_range`."""
    fetched.write.mode("append").parquet(landing)
    return load_range(store, L.read_calls(store.spark, landing), run_hour_utc)


def _run_instant(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), tzinfo=dt.UTC)


def batch_sizes(spark: SparkSession, results: Iterable[LoadResult]) -> DataFrame:
    """Records fetched, loaded and rejected by each load."""
    rows = [(r.table_name, r.rows_fetched, r.rows_loaded, r.rows_rejected) for r in results]
    return spark.createDataFrame(rows, "table_name string, rows_fetched bigint, rows_loaded bigint, rows_rejected bigint")


def check_table(store: TableStore, spec: TableSpec, logical_date: dt.date | None) -> DataFrame:
    """The table's configured suite over the whole stored table; no rows when it is absent."""
    if not store.exists(spec.name):
        return store.spark.createDataFrame([], "table_name string, position int, check_name string, "
                                               "violations bigint, passed boolean")
    return run_suite(store.read(spec.name), spec.name, spec.checks(logical_date))


def load_and_check(
    store: TableStore,
    calls: DataFrame,
    spec: TableSpec | str,
    logical_date: dt.date,
    run_at: dt.datetime,
    raise_on_failure: bool = False,
) -> tuple[LoadResult, DataFrame]:
    """Ingest one table, then run its suite on the table as loaded.

    Failed checks never undo the load. With ``raise_on_failure`` a failure raises
    :class:`~tollgate.operators.suite.QualityGateError` naming every failed check.
    """
    spec = table_spec(spec) if isinstance(spec, str) else spec
    result = ingest(store, calls, spec, logical_date, run_at)
    report = check_table(store, spec, logical_date)
    # The report is one row per check; pin it now, before later loads change the table.
    report = store.spark.createDataFrame(report.collect(), report.schema)
    if raise_on_failure:
        require_passed(report, spec.name)
    return result, report


def gated_daily_load(
    store: TableStore, calls: DataFrame, logical_date: dt.date, run_at: dt.datetime
) -> list[TableVerdict]:
    """Run the six loads in three quality-gated stages.

    Transactions load only when both masters passed; order items only when service
    orders passed. Sales and claims depend on neither each other nor service orders.
    A skipped table is neither loaded nor checked and keeps its rows.
    """
    verdicts: dict[str, TableVerdict] = {}
    for stage, names in STAGES:
        for name in names:
            if stage == 2:
                go = all(verdicts[m].status == "passed" for m in ("vehicles", "spare_parts"))
            elif stage == 3:
                go = verdicts["service_orders"].status == "passed"
            else:
                go = True
            if not go:
                verdicts[name] = TableVerdict(name, stage, "skipped")
                continue
            result, report = load_and_check(store, calls, name, logical_date, run_at)
            rows = report.orderBy("position").collect()
            failed = [r["check_name"] for r in rows if not r["passed"]]
            status = "passed" if rows and not failed else "failed"
            if not rows:
                failed = ["table_missing"]
            verdicts[name] = TableVerdict(
                name, stage, status, result.rows_loaded, result.rows_rejected, failed if status == "failed" else []
            )
    return [verdicts[t.name] for t in ALL_TABLES]


def verdict_frame(spark: SparkSession, verdicts: list[TableVerdict], logical_date: dt.date | None = None) -> DataFrame:
    rows = [
        (v.table_name, v.stage, v.status, v.rows_loaded, v.rows_rejected, v.failed_checks) for v in verdicts
    ]
    df = spark.createDataFrame(rows, GATE_SCHEMA)
    if logical_date is not None:
        df = df.select(F.lit(logical_date).alias("logical_date"), *df.columns)
    return df


def backfill(
    store: TableStore, calls: DataFrame, first: dt.date, last: dt.date, run_hour_utc: int = 18
) -> list[tuple[dt.date, list[TableVerdict]]]:
    """Run the gated daily load for every date of [first, last], in date order.

    Each day starts from the tables as the previous day left them, a failure does not
    stop later days, and days without landed calls still run. The run instant of day
    ``d`` is ``d`` at ``run_hour_utc``:00 UTC.
    """
    out = []
    d = first
    while d <= last:
        out.append((d, gated_daily_load(store, calls, d, _run_instant(d, run_hour_utc))))
        d += dt.timedelta(days=1)
    return out
