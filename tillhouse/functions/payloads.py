"""Strict parsing of JSON payloads.

``from_json`` stops after the first value and would accept ``{"a": 1} junk``. To prevent this, each payload is
wrapped in an array whose second element is a sentinel: the parser only reaches the sentinel if the payload is
exactly one well-formed value. This validates and extracts in a single pass. The sentinel is randomly generated
for each run, so a producer can't forge it.

The exception is a parse error inside a field, after which Spark continues with the next field. This is desirable
for type mismatches but not for syntax errors, so the few affected payloads are parsed again to check their syntax.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"
_NUMBER_MARKER = uuid.uuid4().hex
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
# Captures the text since the previous match, then the next number outside a string literal.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches string field values the parser may have reformatted: numbers, or arrays and objects that may contain them.
_REFORMATTED_VALUE = r"^(?:[\[{]|(?:-?\d+\.\d+(?:E-?\d+)?|\"?-?Infinity\"?|0)$)"


def _wrap_with_sentinel(json_text: Column) -> Column:
    return concat(lit('{"elements":['), json_text, lit(f",{_SENTINEL_JSON}]}}"))


def _parse_wrapped(wrapped_json: Column, element_type: DataType) -> Column:
    """Parse wrapped JSON into ``elements``. On a parse error, the corrupt record field ``faulty`` holds the input."""
    return from_json(
        wrapped_json,
        StructType().add("elements", ArrayType(element_type)).add("faulty", "string"),
        _JSON_OPTIONS,
    )


def _is_well_formed(wrapped_json: Column) -> Column:
    return get(_parse_wrapped(wrapped_json, StringType())["elements"], 1).eqNullSafe(
        _SENTINEL_JSON
    )


def decode(payload: Column) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON value of any type."""
    return _is_well_formed(_wrap_with_sentinel(text))


def parse_fields(json_text: Column, schema: StructType) -> Column:
    """Parse ``json_text`` with ``schema``. Use :func:`get_single_object` to extract the resulting struct.

    A type mismatch in a numeric field yields null for that field only. String fields accept any value as compact JSON.
    """
    return _parse_wrapped(
        _wrap_with_sentinel(json_text),
        StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())]),
    )


def may_be_reformatted(values: Sequence[Column]) -> Column:
    """Return whether any of these string fields may have contained a decimal, which the parser rounds and reformats."""
    return reduce(or_, (value.rlike(_REFORMATTED_VALUE) for value in values))


def quote_numbers(json_text: Column) -> Column:
    """Wrap each number in well-formed JSON in a tagged string. :func:`unquote_numbers` reverses this on parsed fields."""
    return regexp_replace(json_text, _NEXT_NUMBER, f'$1"<{_NUMBER_MARKER}$2>"')


def unquote_numbers(value: Column) -> Column:
    return regexp_replace(value, f'"?<{_NUMBER_MARKER}([^>]+)>"?', "$1")


def parse_members_as_strings(json_text: Column) -> Column:
    """Parse a well-formed JSON object into an array of ``key``/``value`` structs, reading each value as a string."""
    members = from_json(quote_numbers(json_text), MapType(StringType(), StringType()))
    return transform(
        map_entries(members),
        lambda member: member.withField("value", unquote_numbers(member.value)),
    )


def parse_members(json_text: Column) -> Column:
    """Parse all top-level members of ``json_text``. Use :func:`get_single_object` to extract the resulting map.

    Every string is prefixed with ``s`` before parsing, so ``"7"`` remains distinguishable from ``7``.
    Read the map's entries with :func:`member_name` and :func:`member_type`.
    """
    return _parse_wrapped(
        _wrap_with_sentinel(regexp_replace(json_text, _STRING_LITERAL, '"s$1"')),
        MapType(StringType(), StringType()),
    )


def get_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one well-formed JSON object."""
    elements = parsed["elements"]
    corrupt_record = parsed["faulty"]
    is_valid = get(elements, 1)[_SENTINEL_KEY].isNotNull() & (
        corrupt_record.isNull() | _is_well_formed(corrupt_record)
    )
    return when(is_valid, get(elements, 0))


def deduplicate_members(members: Column) -> Column:
    """Deduplicate an object's ``members`` by key, keeping the last occurrence."""
    keys = members["key"]
    deduplicated = F.filter(
        members,
        lambda member, i: ~array_contains(F.slice(keys, i + 2, size(keys)), member.key),
    )
    return when(size(array_distinct(keys)) == size(members), members).otherwise(
        deduplicated
    )


def member_name(member: Column) -> Column:
    return substr(member["key"], lit(2))


def member_type(member: Column) -> Column:
    first_char = substring(member["value"], 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
