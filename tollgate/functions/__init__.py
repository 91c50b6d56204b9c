"""Column-level building blocks: check aggregates, JSON field typing, sizing rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_nulls(arr: Column, element_type: str = "string") -> Column:
    """``arr`` with its NULL elements removed, in order (its elements are distinct).

    Unlike ``array_compact`` or ``filter`` this stays inside whole-stage codegen.
    """
    return F.array_except(arr, F.array(F.lit(None).cast(element_type)))
