"""Copies of the tables in which vehicles and staff cannot be recognised, but still be joined and counted."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.integrity import PLATE_FORMAT, VEHICLE_ID_FORMAT, VIN_FORMAT

REPLACED = ("vehicle_id", "vin", "plate_number", "technician_id", "sales_person_id")
REMOVED = "[removed]"
# Nothing that a passage may touch on either side.
_BEFORE, _AFTER = r"(?<![\p{L}\p{Nd}])", r"(?![\p{L}\p{Nd}])"
_FORMATS = "|".join(f.removeprefix("^").removesuffix(r"\z") for f in (VEHICLE_ID_FORMAT, VIN_FORMAT, PLATE_FORMAT))
# Looks ahead only, so that passages which share a part are all found.
_PASSAGE = f"(?i){_BEFORE}(?=((?:{_FORMATS}){_AFTER}))"


def pseudonym(column: str, key: str) -> Column:
    """HMAC-SHA-256 of the column's name and value under ``key``, as hexadecimal text; null stays null.

    Nobody can try out known values without the key. Query plans hold a form of it, so keep
    plans and event logs of the run inside the company.
    """
    secret = key.encode()
    if not secret:
        raise ValueError("the key is empty")
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{column}:"), F.col(column)).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def _without_known(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Replace passages of ``column`` that equal an ``id`` of ``known``, ignoring case."""
    text = F.col(column)
    holds = F.coalesce(text.rlike(_PASSAGE), F.lit(False))
    ids = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_PASSAGE), F.lit(1)), F.upper))
    found = rows.where(holds).select(column).distinct().withColumn("id", F.explode(ids)).join(known, "id")
    found = found.groupBy(column).agg(F.sort_array(F.collect_set("id")).alias("ids"))
    masked = found.select(F.col(column).alias("before"), F.aggregate(
        "ids", text, lambda t, i: F.regexp_replace(t, F.concat(F.lit(f"(?i){_BEFORE}"), i, F.lit(_AFTER)), F.lit(REMOVED))).alias("after"))
    changed = rows.where(holds).join(masked, text == F.col("before"), "left")
    changed = changed.withColumn(column, F.coalesce("after", column)).select(*rows.columns)
    return rows.where(~holds).unionByName(changed)


def pseudonymise(tables: Mapping[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """All ``tables`` with pseudonyms in the columns ``REPLACED``, every row kept.

    Equal values of a column have equal pseudonyms in all tables, and in all runs with the same
    key. Vehicle ids, VINs and plates that the tables hold are removed from ``defect_description``.
    """
    named = [(rows, c) for rows in tables.values() for c in REPLACED[:3] if c in rows.columns]
    out = {}
    for name, rows in tables.items():
        if "defect_description" in rows.columns:
            ids = [r.select(F.col(c).alias("id")).where(F.col("id").rlike(f"^(?:{_FORMATS})\\z")) for r, c in named]
            known = ids[0]
            for more in ids[1:]:
                known = known.unionByName(more)
            rows = _without_known(rows, "defect_description", known.distinct())
        out[name] = rows.withColumns({c: pseudonym(c, key) for c in REPLACED if c in rows.columns})
    return out
