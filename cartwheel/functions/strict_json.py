"""Strict JSON decoding that distinguishes malformed documents from field type mismatches.

Plain ``from_json`` returns partial results for some truncated documents and ignores content after the first value.
This module wraps the input in an envelope that parses to exactly its own two keys only if the input is a single
value. The keys are random, so input that closes the envelope early cannot forge a valid one.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cartwheel.functions.columns import evaluate_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Matches a string token up to its closing quote, or to the end of truncated input.
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = " "

_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def _parse_with_envelope(text: Column, body_type: str) -> Column:
    envelope = concat(
        lit(f'{{"envelope":{{"{_OPENING}":['), text, lit(f'],"{_CLOSING}":[]}}}}')
    )
    return from_json(
        envelope, f"envelope map<string, array<{body_type}>>, flawed string", _OPTIONS
    )


def _has_single_value(parsed: Column) -> Column:
    envelope = parsed["envelope"]
    return (map_keys(envelope) == lit([_OPENING, _CLOSING])) & (
        array_size(envelope[_OPENING]) == 1
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON value of any type. Never returns null."""
    is_valid = evaluate_once(
        _parse_with_envelope(text, "string"),
        lambda parsed: _has_single_value(parsed) & parsed["flawed"].isNull(),
    )
    return coalesce(is_valid, lit(False))


def decode(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or its top-level type does not match.

    A missing field or type mismatch nulls only that field. Valid input is parsed once; input that the typed parse
    flags as corrupt is parsed again to distinguish syntax errors from type mismatches.
    """
    return evaluate_once(
        _parse_with_envelope(text, data_type),
        lambda parsed: when(
            _has_single_value(parsed) & (parsed["flawed"].isNull() | is_json(text)),
            get(parsed["envelope"][_OPENING], 0),
        ),
    )


def string_or_null(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def nullify_non_string_field(decoded: Column, text: Column, name: str) -> Column:
    """Set a decoded struct's string field to null unless it is a string in the source JSON.

    ``decode`` coerces other types to their JSON text. The source is reparsed only if the value looks coerced.
    """
    source_type = schema_of_variant(
        try_variant_get(try_parse_json(text), f"$.{name}", "variant")
    )
    is_non_string = when(
        decoded[name].rlike(r"^(?:[-\d\[{]|true\z|false\z)"), source_type != "STRING"
    )
    return when(
        is_non_string, decoded.withField(name, lit(None).cast("string"))
    ).otherwise(decoded)


def field_types(text: Column) -> Column:
    """Return a JSON object's top-level fields as an array of (field, json_type), or null for any other input.

    Duplicate keys keep their last value. Strings are prefixed with a marker before parsing, because the
    string "12" and the number 12 would otherwise decode to the same text.
    """
    return transform(
        evaluate_once(
            decode(_mark_strings(text), "map<string, string>"), _deduplicate_entries
        ),
        lambda entry: struct(
            substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("field"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _mark_strings(text: Column) -> Column:
    """Prefix the contents of every JSON string with the marker.

    A plain replace suffices if there are no escaped quotes, since a marker after a closing quote is just whitespace.
    """
    return when(
        text.contains(r"\""),
        regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1'),
    ).otherwise(replace(text, lit('"'), lit(f'"{_STRING_MARKER}')))


def _deduplicate_entries(members: Column) -> Column:
    keys = map_keys(members)
    entries = map_entries(members)
    count = size(members)
    return when(size(array_distinct(keys)) == count, entries).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, count), entry["key"]
            ),
        )
    )


def _json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("float")
    )
