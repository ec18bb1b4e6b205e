"""Strict parsing of JSON payloads. Only top-level keys are read, and duplicate keys resolve to the last value."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    startswith,
    struct,
    when,
)

from airside.functions.columns import ColumnOrName

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
JSON_FLOAT = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?"
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Once strings are tagged, a value's first character identifies its JSON type. Unlisted characters indicate a number.
STRING_TAG = "s"
TYPE_BY_FIRST_CHAR = {
    STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_SENTINEL = f"seal_{secrets.token_hex(8)}"


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that references it, which would parse the
    same payload repeatedly. It does not push those filters through a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def parse_record(payload: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse the case-sensitive keys into a struct of strings. Return null if the payload is not a JSON object."""
    return _parse_object(
        payload, f"struct<{', '.join(f'{key}: string' for key in [*keys, _SENTINEL])}>"
    )


def parse_members(payload: ColumnOrName) -> Column:
    """Return all ``key``/``value`` string pairs in reverse order, or null if the payload is not a JSON object."""
    return reverse(map_entries(_parse_object(payload, "map<string, string>")))


def _parse_object(payload: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object, returning null if it is malformed or has trailing content.

    ``from_json`` alone ignores text after the first value and returns partial results for an object with a
    malformed string. To detect both, the payload is wrapped in an array where a sentinel must immediately follow
    it, inside a struct with a corrupt-record field. The array and sentinel share a random key that producers do
    not know, so a payload cannot spoof either.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, corrupt string", STRICT_JSON_OPTIONS
    )

    def is_valid(record: Column) -> Column:
        return (
            record.corrupt.isNull() & get(record[_SENTINEL], 1)[_SENTINEL].isNotNull()
        )

    return get(get(F.filter(array(parsed), is_valid), 0)[_SENTINEL], 0)


def get_value_by_key(key: Column, keys: Column, values: Column) -> Column:
    """Return the value at the index of the key's first occurrence, or null if the key is missing."""
    return get(values, (array_position(keys, key) - 1).cast("int"))


def quote_floats(payload: ColumnOrName, key_pattern: str) -> Column:
    """Quote the floating-point values of matching keys so that parsing preserves their original text."""
    return regexp_replace(payload, rf'("{key_pattern}"\s*:\s*)({JSON_FLOAT})', '$1"$2"')


def tag_strings(payload: ColumnOrName) -> Column:
    """Prefix every key and string value with ``STRING_TAG`` so that JSON types can be inferred after parsing."""
    return regexp_replace(payload, JSON_STRING, f'"{STRING_TAG}$1"')


def infer_json_type(value: ColumnOrName) -> Column:
    """Infer the JSON type of a parsed value. The payload must have been preprocessed with ``tag_strings``."""
    json_type = when(isnull(value), "null")
    for first_char, type_name in TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(startswith(value, lit(first_char)), type_name)
    return json_type.otherwise("number")
