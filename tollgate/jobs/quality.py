"""Entry points of the data-quality layer: suites, gate, integrity, timeliness, versions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tollgate import contracts as K
from tollgate.functions import checks as C
from tollgate.jobs.common import CHECK_DATE, HISTORY_FIRST_DATE, scratch_store, seeded_store, stored
from tollgate.operators import cleaning, pseudonyms
from tollgate.operators import integrity as I
from tollgate.operators import timeliness as Tm
from tollgate.operators import versions as V
from tollgate.operators.sinks import TableStore
from tollgate.operators.suite import run_suite, verdicts
from tollgate.plans import fleet, star


def _tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or [t.name for t in K.ALL_TABLES]
    return {n: stored(spark, data_dir, n) for n in names}


def _suite(spark: SparkSession, data_dir: str, spec: K.TableSpec) -> DataFrame:
    day = CHECK_DATE if spec.date_column else None
    return run_suite(stored(spark, data_dir, spec.name), spec.name, spec.checks(day))


def validate_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of the vehicle master, one report row per check."""
    return _suite(spark, data_dir, K.VEHICLES)


def validate_spare_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of the parts catalogue, one report row per check."""
    return _suite(spark, data_dir, K.SPARE_PARTS)


def validate_service_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of service orders for the last stored day."""
    return _suite(spark, data_dir, K.SERVICE_ORDERS)


def validate_service_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of service order items for the last stored day."""
    return _suite(spark, data_dir, K.SERVICE_ORDER_ITEMS)


def validate_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of vehicle sales for the last stored day."""
    return _suite(spark, data_dir, K.SALES_ORDERS)


def validate_warranty_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured suite of warranty claims for the last stored day."""
    return _suite(spark, data_dir, K.WARRANTY_CLAIMS)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six configured suites, each table scanned once, as one report."""
    out = None
    for spec in K.ALL_TABLES:
        part = _suite(spark, data_dir, spec)
        out = part if out is None else out.unionByName(part)
    return out


def check_suite_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six configured suites, each followed by its table's documented rules, as one report.

    ``verdicts`` and ``enforce`` take the report as a whole, so that one gate covers both.
    """
    configured = {t.name: len(t.checks(CHECK_DATE if t.date_column else None)) for t in K.ALL_TABLES}
    return check_suite(spark, data_dir).unionByName(I.rule_report(_tables(spark, data_dir), configured))


def check_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the vehicle and service-order suites: passed, and failed checks in order."""
    report = _suite(spark, data_dir, K.VEHICLES).unionByName(_suite(spark, data_dir, K.SERVICE_ORDERS))
    return verdicts(report, [K.VEHICLES.name, K.SERVICE_ORDERS.name])


# Day check written as caller SQL: 1 when no service order is dated :day, else 0.
DAY_PRESENT_CHECK_SQL = "SELECT IF(count_if(order_date = :day) = 0, 1, 0) FROM {table}"


def check_custom_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service-order day check run as caller-supplied SQL, reported like any check."""
    check = C.custom_sql("today_data_exists", DAY_PRESENT_CHECK_SQL, day=CHECK_DATE)
    return run_suite(stored(spark, data_dir, "service_orders"), "service_orders", [check])


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level suite checks of the transaction tables, counted per business date."""
    return Tm.daily_quality_report(_tables(spark, data_dir, [t.name for t in K.TRANSACTION_TABLES]))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days of the stored history on which a transaction table has no rows."""
    tables = _tables(spark, data_dir, [t.name for t in K.TRANSACTION_TABLES])
    return Tm.missing_days(tables, HISTORY_FIRST_DATE, CHECK_DATE)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their business date rows were loaded, per table."""
    return Tm.late_arrivals(_tables(spark, data_dir, [t.name for t in K.TRANSACTION_TABLES]))


def duplicate_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date: rows against distinct keys and exact repeats, per table."""
    return Tm.duplicate_keys_by_day(_tables(spark, data_dir, [t.name for t in K.TRANSACTION_TABLES]))


def dedupe_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service orders collapsed to the latest loaded version of each order_id."""
    return V.dedupe_table(stored(spark, data_dir, "service_orders"), K.SERVICE_ORDERS)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys (and VINs) found on more than one row."""
    return I.unique_key_violations(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to vehicles, parent orders and catalogue parts that match nothing."""
    return I.orphan_references(_tables(spark, data_dir))


def check_copied_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied vehicle attributes and parent order dates that disagree with the parent."""
    return I.copied_column_mismatches(_tables(spark, data_dir))


def check_arithmetic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals, item line totals and sale final prices that do not add up."""
    return I.arithmetic_rule_violations(_tables(spark, data_dir))


def check_conditional_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electric cars, labour lines, leasing sales and rejected claims breaking their rule."""
    return I.conditional_rule_violations(_tables(spark, data_dir))


def check_id_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers off their documented format, or whose embedded date is not the row's."""
    return I.id_format_violations(_tables(spark, data_dir))


def enum_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every enumerated column, its frequency and whether it is accepted."""
    return I.enum_profile(_tables(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the stored history with unusually few or many records, per transaction table."""
    return Tm.volume_anomalies(_tables(spark, data_dir), HISTORY_FIRST_DATE, CHECK_DATE)


def _write_clean(spark: SparkSession, data_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Write a clean version of all six tables to ``store`` and read them back."""
    out = {}
    for spec in K.ALL_TABLES:
        rows, name = cleaning.clean(stored(spark, data_dir, spec.name), spec), f"{spec.name}_clean"
        store.write(rows, name, "TRUNCATE", [spec.date_column] if spec.date_column else None)
        out[spec.name] = store.read(name).select(*rows.columns) if store.exists(name) else rows
    return out


def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean version of all six tables and return that of the service orders."""
    return _write_clean(spark, data_dir, scratch_store(spark, "clean"))["service_orders"]


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts and dimensions for reports from the clean tables; returns the service lines."""
    store = scratch_store(spark, "star")
    dealers = fleet.dealers(*[stored(spark, data_dir, n) for n in ("vehicles", "service_orders", "sales_orders", "warranty_claims")])
    return star.build(store, _write_clean(spark, data_dir, store), dealers)["fact_service_lines"]


def pseudonymise_tables(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Write copies of all six tables for use outside the company; returns that of the warranty claims.

    Without a ``key`` each run takes a new one that nobody keeps.
    """
    store = scratch_store(spark, "shared")
    for name, rows in pseudonyms.pseudonymise(_tables(spark, data_dir), key or secrets.token_hex(32)).items():
        store.seed(name, rows)
    return store.read("warranty_claims")


def quarantine_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take rows that break their table's checks out of all six tables; the suites then run again.

    Their new reports are kept as table ``check_reports``. Returns the removed rows with their reasons.
    """
    store = seeded_store(spark, data_dir, "faulty", [t.name for t in K.ALL_TABLES])
    removed = cleaning.remove_faulty_rows(store, K.ALL_TABLES)
    for spec in K.ALL_TABLES:
        store.write(run_suite(store.read(spec.name), spec.name, spec.checks(CHECK_DATE)), "check_reports")
    return removed
