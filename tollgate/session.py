"""Session-level helpers: reading the bundled tables, scratch space, lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Lineage cuts and the scratch tables of a run live under it, so that they survive
    the loss of any executor. It must be set by whoever builds the session.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(it holds checkpoints and the scratch tables of a run)"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and return the cut plan.

    Used where a small intermediate is both sized on the driver and reused by a later
    job, and where a retried task must see exactly the same rows.
    """
    return df.checkpoint(eager=True)
