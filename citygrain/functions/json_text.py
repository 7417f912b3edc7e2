"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_object_keys,
    lit,
    try_element_at,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless the entire string is a single JSON value that matches ``schema``.

    At the top level, ``from_json`` ignores trailing content and accepts an object as a single-element array. It does
    neither for nested values, so the input is embedded in a wrapper object, followed by a null sentinel. The wrapper
    must have exactly one other key, the hash of the input, so the input cannot inject keys or close it early.
    """
    hash_key = xxhash64(text).cast("string")
    wrapper = concat(lit('{"value":'), text, lit(',"'), hash_key, lit('":0}'))
    parsed = from_json(
        concat(lit("["), wrapper, lit(", null]")),
        f"array<struct<value: {schema}>>",
        _STRICT_JSON_OPTIONS,
    )
    has_expected_keys = json_object_keys(wrapper) == array(lit("value"), hash_key)
    return when(has_expected_keys, try_element_at(parsed, lit(-2))["value"])
