"""Join-side sizing: broadcast a side only behind a checked bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of narrow key rows (a few ids and dates) shipped to every executor.
# About 2 million rows of ~40 bytes stays well under the default broadcast limits.
MAX_BROADCAST_KEY_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEY_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``df`` should be cheap to count (already checkpointed or a small aggregate). Beyond
    the bound it is returned unmarked and Spark plans a shuffle join, with AQE free to
    re-plan it at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
