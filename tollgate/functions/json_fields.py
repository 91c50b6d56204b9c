"""Typing one field of a JSON record (held as VARIANT) against a declared Spark type.

All expressions are built-in Spark functions, evaluated inside whole-stage code
generation; no Python runs per record. A field is valid when it is absent, JSON
null, or:

* STRING  - a JSON string, kept byte for byte;
* BIGINT  - a JSON integer, or text of an optional minus and digits, within 64 bits;
* DOUBLE  - a JSON number, or decimal text (exponents allowed);
* DATE    - text ``YYYY-MM-DD`` naming a real day;
* BOOLEAN - JSON true or false.

Anything else is a type violation and its typed value is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant type names (as reported by schema_of_variant) of JSON numbers.
_INTEGER_SHAPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class TypedField:
    value: Column  # typed value, NULL when absent, null or invalid
    present: Column  # the field is there and is not JSON null
    invalid: Column  # present but not of the declared type


def _field(record: Column, name: str) -> Column:
    return F.variant_get(record, f"$.{name}", "variant")


def typed_field(record: Column, name: str, dtype: T.DataType) -> TypedField:
    """Type field ``name`` of VARIANT ``record`` as ``dtype``."""
    x = _field(record, name)
    shape = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    is_text = shape == F.lit("STRING")
    if isinstance(dtype, T.StringType):
        value = F.when(is_text, text)
    elif isinstance(dtype, T.LongType | T.IntegerType):
        value = F.when(shape.isin(*_INTEGER_SHAPES), F.try_variant_get(x, "$", "bigint")).when(
            is_text & text.rlike(_INTEGER_TEXT), text.try_cast("bigint")
        )
        if isinstance(dtype, T.IntegerType):
            value = value.try_cast("int")
    elif isinstance(dtype, T.DoubleType | T.FloatType):
        numeric = shape.isin(*_INTEGER_SHAPES, "DOUBLE", "FLOAT") | shape.startswith("DECIMAL")
        value = F.when(numeric, F.try_variant_get(x, "$", "double")).when(
            is_text & text.rlike(_DECIMAL_TEXT), text.try_cast("double")
        )
    elif isinstance(dtype, T.DateType):
        value = F.when(is_text & text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(shape == F.lit("BOOLEAN"), F.try_variant_get(x, "$", "boolean"))
    elif isinstance(dtype, T.TimestampType):
        value = F.when(is_text, F.try_to_timestamp(text))
    else:
        raise TypeError(f"no JSON typing rule for {dtype.simpleString()} (field {name})")
    present = x.isNotNull() & (shape != F.lit("VOID"))
    return TypedField(value.cast(dtype), present, present & value.isNull())
