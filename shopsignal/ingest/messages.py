"""Parse the topic's JSON payloads using the fixed event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import all_of, is_finite
from shopsignal.functions.json_text import (
    JSON_OPTIONS,
    STRING_MARKER,
    payload_text,
    mark_json_strings,
    shorten_long_numbers,
)
from shopsignal.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    ID_COLUMNS,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
)

_CORRUPT_RECORD_COLUMN = "_unreadable"
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
_MARKED_NUMBER_SCHEMA = ", ".join(
    f"{STRING_MARKER}{name} string" for name in NUMBER_COLUMNS
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the seven event columns and `fault` to a batch or streaming DataFrame without dropping rows.

    If a payload does not start with a well-formed UTF-8 JSON object, all event columns are null and `fault`
    is `not_an_object`. A numeric field with a value of another type becomes null and `fault` is `wrong_type`.
    Unquoted NaN and infinity are accepted as prices.
    """
    # Typed parsing is fast, but it cannot distinguish the two faults and accepts the string "NaN" as a
    # number. The few ambiguous payloads are reparsed with every field read as a string.
    parsed = F.col("_typed")
    text_fields = F.col("_texts")
    ambiguous_json = F.col("_doubtful")
    raw_json = payload_text(F.col("payload"))
    is_valid = (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (parsed.price.isNull() | is_finite(parsed.price))
    )
    event = (
        F.when(
            is_valid,
            _build_event_struct(
                {name: parsed[name] for name in EVENT_COLUMNS}, F.lit(None)
            ),
        )
        .when(
            text_fields.isNotNull() & text_fields[_CORRUPT_RECORD_COLUMN].isNull(),
            _build_validated_event(text_fields, F.col("_numbers")),
        )
        .otherwise(
            _build_event_struct(
                dict.fromkeys(EVENT_COLUMNS, F.lit(None)), F.lit("not_an_object")
            )
        )
    )
    return (
        messages.withColumn("_typed", _parse_json(raw_json, EVENT_SCHEMA))
        .withColumn(
            "_doubtful", F.when(~is_valid, shorten_long_numbers(raw_json, TEXT_COLUMNS))
        )
        .withColumn("_texts", _parse_json(ambiguous_json, _TEXT_SCHEMA))
        .withColumn(
            "_numbers",
            _parse_json(mark_json_strings(ambiguous_json), _MARKED_NUMBER_SCHEMA),
        )
        .select(*messages.columns, F.inline(F.array(event)))
    )


def _parse_json(json_text: Column, schema: str) -> Column:
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return F.from_json(json_text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options)


def _build_event_struct(values: dict[str, Column], fault: Column) -> Column:
    return F.struct(
        *(values[name].alias(name) for name in EVENT_COLUMNS), fault.alias("fault")
    )


def _build_validated_event(text_fields: Column, number_fields: Column) -> Column:
    raw_numbers = {name: number_fields[STRING_MARKER + name] for name in NUMBER_COLUMNS}
    values = {name: text_fields[name] for name in TEXT_COLUMNS}
    values |= {name: raw_numbers[name].try_cast("bigint") for name in ID_COLUMNS}
    # The parser returns NaN and infinities in quotes. Actual JSON strings carry STRING_MARKER, so they cast to null.
    values["price"] = F.btrim(raw_numbers["price"], F.lit('"')).try_cast("double")
    all_casts_valid = all_of(
        values[name].isNotNull() | raw_numbers[name].isNull() for name in NUMBER_COLUMNS
    )
    return _build_event_struct(values, F.when(~all_casts_valid, "wrong_type"))
