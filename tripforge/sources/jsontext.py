"""Decoding JSON message text with the fixed schema, never an inferred one."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tripforge.schema import MESSAGE_FIELDS, TELEMETRY_SCHEMA

# Options for decoding: malformed text yields nulls instead of failing, and a
# "NaN" string in a number field reads as NaN.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}

ARRAY_OF_MESSAGES = T.ArrayType(TELEMETRY_SCHEMA)


def clean_text(text: Column) -> Column:
    """Drop a leading byte-order mark and surrounding white space (CR included)."""
    return F.regexp_replace(text, "^[\\s\ufeff]+|\\s+$", "")


def _is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value: alone in brackets it is an array of one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one syntactically valid JSON object."""
    return F.json_object_keys(text).isNotNull() & _is_one_value(text)


def is_json_array(text: Column) -> Column:
    """True when the text is one syntactically valid JSON array."""
    return F.json_array_length(text).isNotNull() & _is_one_value(text)


def message_struct(text: Column) -> Column:
    """The 16 typed fields of one JSON object; wrongly typed values become null."""
    return F.from_json(text, TELEMETRY_SCHEMA, JSON_OPTIONS)


def message_array(text: Column) -> Column:
    """The typed objects of a JSON array of messages; elements that are not objects are passed over."""
    elements = F.filter(F.from_json(text, "array<string>", JSON_OPTIONS), lambda part: part.startswith("{"))
    return F.coalesce(F.from_json(text, ARRAY_OF_MESSAGES, JSON_OPTIONS), F.transform(elements, message_struct))


def null_message() -> Column:
    """A message struct with every field null."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TELEMETRY_SCHEMA.fields])


def message_columns(struct_col: str) -> list[Column]:
    """The 16 message fields of a struct column, in wire order."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in MESSAGE_FIELDS]
