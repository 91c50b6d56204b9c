"""Record-level steps of a load: conform to the declared schema, quarantine, stamp, infer.

The input is one row per landed results element, holding the element as VARIANT in
``value`` (see :mod:`tollgate.sources.landing`) or as JSON text in ``record``. All
steps are narrow projections, so they fuse into the scan stage and run where the
landed pages were read.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.contracts import TableSpec
from tollgate.functions import without_nulls
from tollgate.functions.json_fields import typed_field

ERRORS = "errors"
# Separator used to prefix a list of keys in one string operation (a control character
# that JSON keys of these tables never hold).
_SEP = "\u0001"
# Lineage columns carried from the landing extract, when present.
LINEAGE = ("endpoint", "logical_date", "page", "request_id", "first_requested_at", "position", "bad_envelope")


def _variant_of(df: DataFrame) -> Column:
    if "value" in df.columns and isinstance(df.schema["value"].dataType, T.VariantType):
        return F.col("value")
    return F.try_parse_json(F.col("record"))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Type each record against ``spec`` and list its violations in ``errors``.

    ``errors`` holds, sorted, ``bad_type:<col>`` for each field of the wrong type (its
    typed value is NULL), ``missing_required:<col>`` for each absent or null required
    field, ``undeclared:<field>`` for each other key except ``ingested_at``; or just
    ``not_object`` for an element that is not a JSON object, or ``bad_envelope`` for an
    unusable response body. An empty list means the record is loadable.

    Output: lineage columns of the input, ``record`` (JSON text), the typed declared
    columns in declared order (without ``ingested_at``) and ``errors``.
    """
    v = _variant_of(df)
    base = df.select(
        *[c for c in LINEAGE if c in df.columns],
        (F.col("record") if "record" in df.columns else F.to_json(F.col("value"))).alias("record"),
        v.alias("_v"),
    )
    if "bad_envelope" not in base.columns:
        base = base.withColumn("bad_envelope", F.lit(False))
    rec = F.col("_v")
    as_map = F.try_variant_get(rec, "$", "map<string,variant>")
    typed, problems = [], []
    for c in spec.record_columns:
        f = typed_field(rec, c.name, c.dtype)
        typed.append(f.value.alias(c.name))
        problems.append(F.when(f.invalid, F.lit(f"bad_type:{c.name}")))
        if c.required:
            problems.append(F.when(~f.present, F.lit(f"missing_required:{c.name}")))
    known = F.array(*[F.lit(n) for n in spec.column_names])
    extra_keys = F.array_except(F.coalesce(F.map_keys(as_map), F.array().cast("array<string>")), known)
    # Lambda functions (filter, transform, array_sort, array_compact) have no generated
    # code and would push the whole projection out of whole-stage codegen, so lists are
    # built with array_except, array_join/split and sort_array instead.
    undeclared = F.when(
        F.size(extra_keys) > 0,
        F.split(F.concat(F.lit("undeclared:"), F.array_join(extra_keys, _SEP + "undeclared:")), _SEP),
    ).otherwise(F.array().cast("array<string>"))
    field_errors = F.sort_array(F.concat(without_nulls(F.array(*problems)), undeclared))
    errors = (
        F.when(F.col("bad_envelope"), F.array(F.lit("bad_envelope")))
        .when(as_map.isNull(), F.array(F.lit("not_object")))
        .otherwise(field_errors)
    )
    keep = [c for c in base.columns if c not in ("_v",)]
    return base.select(*keep, *typed, errors.alias(ERRORS))


def conform_view(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """The published shape of a conform result: request_id, position, typed columns, errors."""
    return conformed.select("request_id", "position", *[c.name for c in spec.record_columns], ERRORS)


def is_loadable() -> Column:
    return F.size(F.col(ERRORS)) == 0


def loadable_rows(conformed: DataFrame) -> DataFrame:
    """Records with no violations."""
    return conformed.where(is_loadable())


def quarantine_rows(conformed: DataFrame) -> DataFrame:
    """Rejected records kept with their reasons, one row each.

    Columns: endpoint, logical_date, request_id, position, record (original JSON text,
    NULL for a bad envelope), errors.
    """
    cols = [
        F.col("endpoint") if "endpoint" in conformed.columns else F.lit(None).cast("string").alias("endpoint"),
        F.col("logical_date")
        if "logical_date" in conformed.columns
        else F.lit(None).cast("date").alias("logical_date"),
        "request_id",
        "position",
        "record",
        ERRORS,
    ]
    return conformed.where(~is_loadable()).select(*cols)


def reject_outside_day(conformed: DataFrame, spec: TableSpec, day: dt.date) -> DataFrame:
    """Add the reason ``outside_day`` to otherwise valid records not dated ``day``."""
    date_col = F.col(spec.date_column)
    outside = is_loadable() & (date_col.isNull() | (date_col != F.lit(day)))
    return conformed.withColumn(ERRORS, F.when(outside, F.array(F.lit("outside_day"))).otherwise(F.col(ERRORS)))


def stamp(df: DataFrame, spec: TableSpec, at: dt.datetime | Column) -> DataFrame:
    """Table rows in declared order with ``ingested_at`` set to the run instant ``at``.

    Any incoming ``ingested_at`` is overwritten. One instant per batch makes a retried
    task produce identical rows. A naive ``datetime`` is taken as UTC.
    """
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.UTC)
        at = F.lit(at).cast("timestamp")
    cols = [F.col(c.name) for c in spec.record_columns]
    return df.select(*cols, at.alias("ingested_at"))


def with_comments(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Attach the declared column descriptions (and types) to ``df`` in declared order."""
    return df.select(
        *[F.col(c.name).cast(c.dtype).alias(c.name, metadata={"comment": c.comment}) for c in spec.columns]
    )


_SHAPE_TO_DDL = (
    (re.compile(r"\bOBJECT<"), "STRUCT<"),
    (re.compile(r"\bVOID\b"), "STRING"),
    (re.compile(r"\bVARIANT\b"), "STRING"),
)
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def inferred_schema(elements: DataFrame) -> T.StructType:
    """Schema detected from the records themselves (no declared schema).

    Field types come from ``schema_of_variant_agg`` merged over all records; string
    fields whose non-null values are all ISO dates or timestamps are promoted. Two
    aggregates over the data; only the schema text reaches the driver.
    """
    v = _variant_of(elements)
    objs = elements.select(v.alias("_v")).where(F.schema_of_variant("_v").startswith("OBJECT"))
    shape = objs.agg(F.schema_of_variant_agg("_v").alias("s")).first()["s"]
    if shape is None or not shape.startswith("OBJECT"):
        return T.StructType([])
    ddl = shape
    for pattern, repl in _SHAPE_TO_DDL:
        ddl = pattern.sub(repl, ddl)
    schema = T.DataType.fromDDL(ddl)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if strings:
        typed = objs.select(F.try_variant_get("_v", "$", ddl).alias("r")).select("r.*")
        probes = []
        for name in strings:
            c = F.col(f"`{name}`")
            probes.append(F.count_if(c.isNotNull() & ~c.rlike(_DATE_TEXT)).alias(f"d_{name}"))
            probes.append(F.count_if(c.isNotNull() & ~c.rlike(_TIMESTAMP_TEXT)).alias(f"t_{name}"))
            probes.append(F.count_if(c.isNotNull()).alias(f"n_{name}"))
        row = typed.agg(*probes).first()
        fields = []
        for f in schema.fields:
            dtype = f.dataType
            if f.name in strings and row[f"n_{f.name}"] > 0:
                if row[f"d_{f.name}"] == 0:
                    dtype = T.DateType()
                elif row[f"t_{f.name}"] == 0:
                    dtype = T.TimestampType()
            fields.append(T.StructField(f.name, dtype, True))
        schema = T.StructType(fields)
    return schema


def load_inferred(elements: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Records typed by a detected schema (see :func:`inferred_schema`)."""
    schema = schema if schema is not None else inferred_schema(elements)
    v = _variant_of(elements)
    cols = []
    for f in schema.fields:
        x = F.variant_get(v, f"$.{f.name}", "variant")
        if isinstance(f.dataType, T.DateType):
            val = F.try_to_date(F.try_variant_get(x, "$", "string"), "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampType):
            val = F.try_to_timestamp(F.try_variant_get(x, "$", "string"))
        else:
            val = F.try_variant_get(x, "$", f.dataType.simpleString())
        cols.append(val.alias(f.name))
    return elements.select(*cols)
