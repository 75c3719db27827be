"""Lossless JSON serialization and strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    to_json,
    transform,
    when,
)

# Omit null fields at every nesting level and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "haulcast_end_of_text"


def to_json_string(value: Column) -> Column:
    """Serialize a struct as a JSON object."""
    return to_json(value, JSON_OPTIONS)


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct of `fields_ddl`, or null unless it is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array where it must be followed immediately by a sentinel.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]'))
    values = from_json(
        wrapped,
        f"ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD} BOOLEAN>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the parsed value to a lambda variable so that its three uses share a single parse.
    return transform(array(values), _extract_single_value)[0]


def _extract_single_value(values: Column) -> Column:
    return when((size(values) == 2) & get(values, 1)[_SENTINEL_FIELD], get(values, 0))
