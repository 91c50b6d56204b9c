"""Previous / next row within an ordered group, without gathering the group in one task.

A plain ``lag`` over ``Window.partitionBy(group)`` puts every row of a group in one
task; a fleet vehicle holding a large share of all orders would then run alone.
Here the group is cut into day buckets:

1. Within each (group, day) the neighbour comes from a window over that day only.
2. Each (group, day) is summarised by its first and last row (a ``min``/``max`` of a
   struct: partial aggregation, skew-safe).
3. A window over those summaries, one row per (group, day), finds the neighbouring
   day. Its size per group is bounded by the number of calendar days, not by rows.
4. Rows at the edge of their day take the neighbour from the neighbouring day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    group: list[str],
    day: str,
    tiebreak: str,
    payload: list[str],
    direction: str = "previous",
    alias: str = "_nb",
) -> DataFrame:
    """Add struct column ``alias`` holding (``day``, ``tiebreak``, *payload) of the row
    before (``previous``) or after (``next``) each row in its group, ordered by
    (``day``, ``tiebreak``); NULL at the group's edge. Rows with a NULL ``day`` or
    ``tiebreak`` should be removed beforehand.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    fields = [day, tiebreak, *payload]
    keys = [*group, day]
    row = F.struct(*[F.col(c) for c in fields])
    within = Window.partitionBy(*keys).orderBy(tiebreak)
    step = F.lag if direction == "previous" else F.lead
    rows = df.withColumn("_in_day", step(row).over(within))

    edge = F.min(row) if direction == "next" else F.max(row)
    days = df.groupBy(*keys).agg(edge.alias("_edge"))
    across = Window.partitionBy(*group).orderBy(day)
    days = days.select(*keys, step("_edge").over(across).alias("_other_day"))

    joined = rows.join(days, keys, "left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_in_day"), F.col("_other_day")).alias(alias)
    )
