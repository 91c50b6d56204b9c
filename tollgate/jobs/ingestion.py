"""Entry points of the ingestion layer: landed calls to typed, checked, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.jobs.common import (
    CHECK_DATE,
    FIRST_LANDED_DATE,
    LAST_LANDED_DATE,
    RUN_DATE,
    SNAPSHOT_DATE,
    landed_calls,
    registered_store,
    run_instant,
    scratch_store,
    seeded_store,
    stored,
)
from tollgate.operators import records as R
from tollgate.operators.sinks import describe_columns
from tollgate.operators.sinks import table_exists as catalog_table_exists
from tollgate.plans import loads, replay
from tollgate.session import cut_lineage
from tollgate.sources import landing as L


# -- landed calls --------------------------------------------------------------------
def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed request resolved to its successful attempt, or to failure."""
    return L.request_outcomes(landed_calls(spark, data_dir))


def extract_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-order records of every landed run date, one version per page."""
    calls = landed_calls(spark, data_dir)
    return L.extract_by_date(calls, K.SERVICE_ORDERS.endpoint, FIRST_LANDED_DATE, LAST_LANDED_DATE)


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest complete landed vehicle snapshot as of the last landed run date."""
    return L.extract_snapshot(landed_calls(spark, data_dir), K.VEHICLES.endpoint, SNAPSHOT_DATE)


def unnest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every results element of every successful landed response, reruns included."""
    return L.unnest_results(landed_calls(spark, data_dir))


def _landed_conformed(spark: SparkSession, data_dir: str, spec: K.TableSpec) -> DataFrame:
    calls = landed_calls(spark, data_dir)
    elements = L.extract_elements_by_date(calls, spec.endpoint)
    return R.conform(elements, spec)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed service-order records typed against the declared schema, with violations."""
    return R.conform_view(_landed_conformed(spark, data_dir, K.SERVICE_ORDERS), K.SERVICE_ORDERS)


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed records of every endpoint into loadable rows and a quarantine.

    Loadable rows are appended to each (initially empty) target table, rejected ones
    to ``<table>_quarantine``; the result is the quarantine of all six endpoints.
    """
    store = scratch_store(spark, "quarantine")
    out = None
    for spec in K.ALL_TABLES:
        conformed = cut_lineage(_landed_conformed(spark, data_dir, spec))
        loads.quarantine(store, conformed, spec)
        run_at = run_instant(LAST_LANDED_DATE)
        loads.write_batch(store, R.stamp(R.loadable_rows(conformed), spec, run_at), spec)
        name = spec.name + loads.QUARANTINE_SUFFIX
        if store.exists(name):
            q = store.read(name).select("endpoint", "logical_date", "request_id", "position", "record", "errors")
            out = q if out is None else out.unionByName(q)
    if out is None:
        return spark.createDataFrame(
            [], "endpoint string, logical_date date, request_id bigint, position int, record string, "
                "errors array<string>"
        )
    return out


# A field that the API began to send and the tables are to keep.
PROMO_CODE = K.ColumnSpec("promo_code", K.STRING, False, "Code of the campaign that the record belongs to.")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare ``promo_code`` in every table, judge quarantined records again and move those that now pass."""
    store, calls = seeded_store(spark, data_dir, "replay", [t.name for t in K.ALL_TABLES]), landed_calls(spark, data_dir)
    out = None
    for spec in K.ALL_TABLES:
        landed = L.extract_snapshot_elements(calls, spec.endpoint, SNAPSHOT_DATE) if spec.is_master else L.extract_elements_by_date(calls, spec.endpoint)
        loads.quarantine(store, cut_lineage(R.conform(landed, spec)), spec)
        changed = replay.with_column(spec, PROMO_CODE)
        replay.add_missing_columns(store, changed)
        judged = replay.replay_quarantine(store, changed, run_instant(LAST_LANDED_DATE))
        if judged is not None:
            out = judged if out is None else out.unionByName(judged)
    return out if out is not None else spark.createDataFrame([], replay.JUDGED_SCHEMA)


def stamp_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed service-order records stamped with one run instant."""
    conformed = _landed_conformed(spark, data_dir, K.SERVICE_ORDERS)
    return R.stamp(R.loadable_rows(conformed), K.SERVICE_ORDERS, run_instant(LAST_LANDED_DATE))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed service orders with no declared schema; types are detected from the records."""
    store, spec = scratch_store(spark, "inferred"), K.SERVICE_ORDERS
    elements = L.extract_elements_by_date(landed_calls(spark, data_dir), spec.endpoint).where(~F.col("bad_envelope"))
    store.write(R.load_inferred(elements), spec.name, "EMPTY")
    return store.spark.table(store.qualified(spec.name))


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types detected from the landed records of each endpoint, next to the declared ones.

    One row per (endpoint, detected column): the detected Spark type, the declared
    type (NULL for undeclared fields) and whether they agree. The detected schema
    is what a schema-less load would use (see ``records.load_inferred``).
    """
    calls = landed_calls(spark, data_dir)
    rows = []
    for spec in K.ALL_TABLES:
        elements = L.extract_elements_by_date(calls, spec.endpoint)
        schema = R.inferred_schema(elements.where(~F.col("bad_envelope")))
        declared = {c.name: c.dtype.simpleString() for c in spec.columns}
        for i, f in enumerate(schema.fields, start=1):
            found = f.dataType.simpleString()
            want = declared.get(f.name)
            rows.append((spec.endpoint, i, f.name, found, want, want == found))
    return spark.createDataFrame(
        rows,
        "endpoint string, position int, column_name string, inferred_type string, "
        "declared_type string, matches boolean",
    )


def column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns of the six tables with the comments their stored tables keep."""
    store = scratch_store(spark, "comments")
    out = None
    for spec in K.ALL_TABLES:
        store.create(spec)
        described = describe_columns(spark, store.qualified(spec.name)).select(
            "column_name", F.col("comment").alias("stored_comment")
        )
        declared = spark.createDataFrame(
            [(spec.name, c.name, i, c.dtype.simpleString().upper(), c.required) for i, c in
             enumerate(spec.columns, start=1)],
            "table_name string, column_name string, position int, data_type string, required boolean",
        )
        part = declared.join(described, "column_name", "left").select(
            "table_name", "column_name", "position", "data_type", "required", F.col("stored_comment").alias("comment")
        )
        out = part if out is None else out.unionByName(part)
    return out


# -- loads ---------------------------------------------------------------------------
def _ingest(spark: SparkSession, data_dir: str, spec: K.TableSpec) -> DataFrame:
    store = seeded_store(spark, data_dir, f"ingest_{spec.name}", [spec.name])
    day = SNAPSHOT_DATE if spec.is_master else RUN_DATE
    loads.ingest(store, landed_calls(spark, data_dir), spec, day, run_instant(day))
    return store.read(spec.name)


def ingest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle master replaced by its latest complete landed snapshot (kept if empty)."""
    return _ingest(spark, data_dir, K.VEHICLES)


def ingest_spare_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts catalogue replaced by its latest complete landed snapshot (kept if empty)."""
    return _ingest(spark, data_dir, K.SPARE_PARTS)


def ingest_service_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed day of service orders appended to the stored table."""
    return _ingest(spark, data_dir, K.SERVICE_ORDERS)


def ingest_service_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed day of service order items appended to the stored table."""
    return _ingest(spark, data_dir, K.SERVICE_ORDER_ITEMS)


def ingest_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed day of vehicle sales appended to the stored table."""
    return _ingest(spark, data_dir, K.SALES_ORDERS)


def ingest_warranty_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed day of warranty claims appended to the stored table."""
    return _ingest(spark, data_dir, K.WARRANTY_CLAIMS)


def load_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records fetched, loaded and rejected when one landed day is loaded into empty tables."""
    store, calls = scratch_store(spark, "sizes"), landed_calls(spark, data_dir)
    results = [loads.ingest(store, calls, spec, RUN_DATE, run_instant(RUN_DATE)) for spec in K.ALL_TABLES]
    return loads.batch_sizes(spark, results)


def load_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one landed day of service orders, then its suite over the table as loaded."""
    store = seeded_store(spark, data_dir, "load_check", [K.SERVICE_ORDERS.name])
    _, report = loads.load_and_check(
        store, landed_calls(spark, data_dir), K.SERVICE_ORDERS, RUN_DATE, run_instant(RUN_DATE)
    )
    return report


def gated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated six-table daily run for one landed logical date; a verdict per table."""
    store = seeded_store(spark, data_dir, "gated", [t.name for t in K.ALL_TABLES])
    verdicts = loads.gated_daily_load(store, landed_calls(spark, data_dir), RUN_DATE, run_instant(RUN_DATE))
    return loads.verdict_frame(spark, verdicts)


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gated daily run for every landed run date in order; verdicts per day and table."""
    store = seeded_store(spark, data_dir, "backfill", [t.name for t in K.ALL_TABLES])
    days = loads.backfill(store, landed_calls(spark, data_dir), FIRST_LANDED_DATE, LAST_LANDED_DATE)
    rows = [
        (d, v.table_name, v.stage, v.status, v.rows_loaded, v.rows_rejected, v.failed_checks)
        for d, vs in days
        for v in vs
    ]
    return spark.createDataFrame(rows, "logical_date date, " + loads.GATE_SCHEMA)


def reload_day_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one landed day of service orders twice; the day's partition is replaced, not added to."""
    store = seeded_store(spark, data_dir, "reload", [K.SERVICE_ORDERS.name])
    calls = landed_calls(spark, data_dir)
    day = CHECK_DATE
    for _ in range(2):
        loads.ingest(store, calls, K.SERVICE_ORDERS, day, run_instant(day), outside_day=True)
    return store.read(K.SERVICE_ORDERS.name)


def upsert_service_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored service orders merged with every landed version; one current row per order."""
    spec = K.SERVICE_ORDERS
    store = seeded_store(spark, data_dir, "upsert", [spec.name])
    calls = landed_calls(spark, data_dir)
    conformed = cut_lineage(
        R.conform(L.extract_elements_by_date(calls, spec.endpoint), spec)
    )
    loads.quarantine(store, conformed, spec)
    loads.upsert(store, R.loadable_rows(conformed), spec, run_instant(LAST_LANDED_DATE))
    return store.read(spec.name)


# -- sinks and catalog ---------------------------------------------------------------
def write_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parts catalogue into a new table with mode EMPTY and read it back."""
    store = scratch_store(spark, "write_empty")
    store.write(stored(spark, data_dir, "spare_parts"), "spare_parts", "EMPTY", None, K.SPARE_PARTS)
    return store.read("spare_parts")


def table_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of the six tables exists once loaded, plus names that do not."""
    store = registered_store(spark, data_dir, "exists")
    names = [f"{store.database}.{t.name}" for t in K.ALL_TABLES]
    names += [f"{store.database}.{K.VEHICLES.name.upper()}", f"{store.database}.dealers", "no_such_db.vehicles"]
    return catalog_table_exists(spark, names)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored table and of the landed calls, nulls and repeats included."""
    out = None
    for name in [t.name for t in K.ALL_TABLES] + ["api_calls"]:
        part = stored(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Example caller query for the SQL entry point: service orders per status and date.
ORDERS_PER_STATUS_SQL = """
SELECT order_date, status, count(*) AS orders, sum(total_cost) AS total_cost
FROM {service_orders}
GROUP BY order_date, status
"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = ORDERS_PER_STATUS_SQL) -> DataFrame:
    """Run the caller's SQL over the stored tables, named in braces, and return its rows."""
    return registered_store(spark, data_dir, "sql").query(sql)
