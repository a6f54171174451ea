"""Strictly typed access to JSON documents through Spark's variant type.

Variants have a size limit, and their handling of duplicate keys depends on the session config.
Documents are therefore split first, and only the requested values are converted to variants.
"""

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LIST_TYPE = pa.list_(pa.string())


def extract_json_array(text: Column, *keys: str) -> Column:
    """Extract the array at a key path as `array<variant>` from a JSON document of any size.

    Returns null unless the text is exactly one complete JSON value with an array at that path.
    For duplicate keys, the last value is used.
    """

    def extract_arrays(documents: pa.Array) -> pa.Array:
        arrays = (
            _extract_json_value(document.as_py(), keys, list) for document in documents
        )
        return pa.array(
            [items and list(map(json.dumps, items)) for items in arrays],
            _STRING_LIST_TYPE,
        )

    items = F.arrow_udf(extract_arrays, "array<string>")(F.make_valid_utf8(text))
    return F.transform(items, F.try_parse_json)


def extract_json_string(text: Column, *keys: str) -> Column:
    """Extract the string at a key path, following the same rules as `extract_json_array`."""

    def extract_strings(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                json.dumps(_extract_json_value(document.as_py(), keys, str))
                for document in documents
            ]
        )

    return as_string(
        F.try_parse_json(
            F.arrow_udf(extract_strings, "string")(F.make_valid_utf8(text))
        )
    )


def get_variant(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def get_variant_array(value: Column, path: str = "$") -> Column:
    """Return the value at `path` as `array<variant>`, or null if it is not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, data_type: str) -> Column:
    """Cast a JSON integer to `data_type`; return null on overflow or for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other type."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def as_integer_or_digits(value: Column, data_type: str) -> Column:
    """Like `as_integer`, but also accept a string of ASCII digits."""
    text = as_string(value)
    parsed_digits = F.when(text.rlike(r"^\d+\z"), text.try_cast(data_type))
    return F.coalesce(as_integer(value, data_type), parsed_digits)


def _extract_json_value(
    text: str | None, keys: tuple[str, ...], expected_type: type
) -> Any:
    try:
        # NaN and Infinity are not valid JSON, and `int` rejects them.
        value = json.loads(text or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None
