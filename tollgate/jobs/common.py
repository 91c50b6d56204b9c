"""Shared pieces of the job entry points: inputs, default dates and scratch stores."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tollgate.contracts import BY_NAME
from tollgate.operators.sinks import TableStore
from tollgate.session import fresh_dir, read_table
from tollgate.sources.landing import accept_repeated_keys

# Default dates of the entry points; library functions take dates as arguments.
# The stored history runs from HISTORY_FIRST_DATE to CHECK_DATE; landed calls cover the run dates after it.
HISTORY_FIRST_DATE = dt.date(2024, 1, 1)
CHECK_DATE = dt.date(2024, 6, 30)
# A landed run date whose pages were fetched twice (the rerun replaces the first fetch).
RUN_DATE = dt.date(2024, 7, 3)
# The run date of the latest landed master snapshots.
SNAPSHOT_DATE = dt.date(2024, 7, 12)
# First and last landed run dates.
FIRST_LANDED_DATE = dt.date(2024, 6, 29)
LAST_LANDED_DATE = dt.date(2024, 7, 12)
# Hour (UTC) of the daily run: 01:00 the next morning in Asia/Jakarta.
RUN_HOUR_UTC = 18


def run_instant(day: dt.date) -> dt.datetime:
    """The run instant of logical date ``day``: that day at RUN_HOUR_UTC:00 UTC."""
    return dt.datetime.combine(day, dt.time(RUN_HOUR_UTC), tzinfo=dt.UTC)


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, columns in declared order when it has a contract."""
    df = read_table(spark, data_dir, name)
    spec = BY_NAME.get(name)
    return df.select(*spec.column_names) if spec is not None else df


def landed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed calls; an object that repeats a key is read with the last of its values."""
    accept_repeated_keys(spark)
    return read_table(spark, data_dir, "api_calls")


def scratch_store(spark: SparkSession, label: str) -> TableStore:
    """A new, empty catalog database for one job run, under the checkpoint folder."""
    return TableStore(spark, fresh_dir(spark, label), f"{label}_{uuid.uuid4().hex[:10]}")


def seeded_store(spark: SparkSession, data_dir: str, label: str, names: list[str]) -> TableStore:
    """A scratch store holding copies of the stored tables ``names`` as their starting state."""
    store = scratch_store(spark, label)
    for name in names:
        store.seed(name, stored(spark, data_dir, name))
    return store


def registered_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A scratch store that shows the six stored tables where they are, for jobs that append nothing to them."""
    store = scratch_store(spark, label)
    for name in BY_NAME:
        store.register(name, f"{data_dir.rstrip('/')}/{name}.parquet")
    return store
