"""Expressions for serializing events to JSON and inspecting JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.columns import is_finite
from shopsignal.schemas import EVENT_COLUMNS

# Standard JSON, except that unquoted NaN and infinity still parse as numbers (Spark's default).
JSON_OPTIONS = {"allowSingleQuotes": "false"}

STRING_MARKER = "s"

# Spark serializes non-finite doubles as strings, which consumers would treat as a type mismatch.
_NUMBER_SPELLINGS = {'"NaN"': "NaN", '"Infinity"': "1e999", '"-Infinity"': "-1e999"}

# Exceeds the precision and range of a double, but stays below the parser's 1,000-digit limit.
_MAX_NUMBER_DIGITS = 330

_REPLACEMENT_CHARACTER = "\ufffd"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+")'
_TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def event_json() -> Column:
    """Serialize the seven event columns as a JSON object, including null fields."""
    raw_json = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    normalized_json = raw_json
    for quoted, unquoted in _NUMBER_SPELLINGS.items():
        normalized_json = F.replace(
            normalized_json, F.lit(f'"price":{quoted}'), F.lit(f'"price":{unquoted}')
        )
    return F.when(is_finite("price"), raw_json).otherwise(normalized_json)


def payload_text(payload: Column) -> Column:
    """Decode a binary payload so that invalid UTF-8 causes JSON parsing to fail.

    The parser accepts invalid bytes inside strings, so they are replaced with NUL, which it rejects.
    Replacement characters already in the payload are escaped first to preserve them.
    """
    text = payload.cast("string")
    escaped = F.replace(text, F.lit(_REPLACEMENT_CHARACTER), F.lit(r"\ufffd"))
    nul_substituted = F.replace(
        F.make_valid_utf8(escaped), F.lit(_REPLACEMENT_CHARACTER), F.lit("\0")
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(nul_substituted)


def mark_json_strings(text: Column) -> Column:
    """Prefix every JSON string and key with `STRING_MARKER`, so 12 and "12" stay distinct when parsed as text."""
    return F.regexp_replace(text, _JSON_STRING, f'"{STRING_MARKER}$1')


def shorten_long_numbers(text: Column, text_keys: Sequence[str] = ()) -> Column:
    """Truncate oversized JSON numbers so they parse. Those under `text_keys` are quoted to keep all digits."""
    long_number = rf"-?\d[-+.\deE]{{{_MAX_NUMBER_DIGITS},}}+"
    quoted = F.regexp_replace(
        text,
        rf'("(?:{"|".join(text_keys) or "(?!)"})"\s*+:\s*+)({long_number})',
        '$1"$2"',
    )
    truncated = F.regexp_replace(
        quoted, rf"({_JSON_STRING})|(\d{{{_MAX_NUMBER_DIGITS}}})\d++", "$1$3"
    )
    return F.when(F.octet_length(text) > _MAX_NUMBER_DIGITS, truncated).otherwise(text)


def object_fields(text: Column) -> Column:
    """Return a JSON object's top-level fields as an array of entries for `field_name` and `json_type`.

    The result is null unless `text` is exactly one object. Duplicate keys keep only their last value.
    """
    # Append a sentinel with an unmarked key. It only parses as the second element if there is no trailing content.
    wrapped = F.concat(
        F.lit("["),
        mark_json_strings(shorten_long_numbers(text)),
        F.lit(',{"end":null}]'),
    )
    objects = F.from_json(wrapped, "array<map<string,string>>", JSON_OPTIONS)
    return F.transform(F.array(objects), _single_object_fields)[0]


def field_name(field: Column) -> Column:
    return F.substr(field.key, F.lit(len(STRING_MARKER) + 1))


def json_type(field: Column) -> Column:
    """Return the field's JSON type: null, boolean, number, string, array or object."""
    type_expr = F.when(field.value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(field.value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def _single_object_fields(objects: Column) -> Column:
    fields = F.get(objects, 0)
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduplicated_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry.key
            ),
        )
    )
    return F.when(F.map_contains_key(F.get(objects, 1), "end"), deduplicated_entries)
