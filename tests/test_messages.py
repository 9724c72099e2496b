"""Tests for decoding and auditing topic payloads. The malformed payloads are synthetic."""

import math

from shopsignal.ingest.messages import decode_messages
from shopsignal.ingest.topic_checks import dead_letters, profile_field_usage
from shopsignal.schemas import EVENT_COLUMNS
from tests.helpers import NOVEMBER_START_EPOCH, assert_same_rows, frame, to_utc_datetime

LONG_NUMBER = b"7" * 1_200

MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b"  ",
        b"not json",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"user_session": "a"}]',
    ),
    *(
        b'{"user_session": "a"',
        b'{"user_session": "a", "price": 1.',
        b'{"user_session": "a",}',
    ),
    *(
        b"{'user_session': 'a'}",
        b'{"user_session": "a\xff"}',
        b'{"user_session": "a", "extra": [1, }',
    ),
    *(
        b'{"product_id": "12", "user_session": "a',
        b'{"user_session": "a", "user_id": 007}',
    ),
]

# Each case is (payload, expected decoded fields, expected fault).
PARSEABLE_CASES = [
    (b"{}", {}, None),
    (b'\n {"user_session": "a"} and more', {"user_session": "a"}, None),
    (b'{"user_session": "a"}{"user_session": "b"}', {"user_session": "a"}, None),
    (b'{"user_session": "\xef\xbf\xbd"}\xff', {"user_session": "�"}, None),
    (b'{"user_session": "a", "user_session": "b"}', {"user_session": "b"}, None),
    (b'{"User_Session": "a", "nested": {"user_id": 1}, "price": null}', {}, None),
    (
        b'{"user_session": "", "event_type": "\\u00e4 "}',
        {"user_session": "", "event_type": "ä "},
        None,
    ),
    (
        b'{"category_id": 2053013555631882655}',
        {"category_id": "2053013555631882655"},
        None,
    ),
    (
        b'{"event_time": true, "event_type": {"a":[1]}}',
        {"event_time": "true", "event_type": '{"a":[1]}'},
        None,
    ),
    (
        b'{"product_id": -9223372036854775808, "price": 3}',
        {"product_id": -(2**63), "price": 3.0},
        None,
    ),
    (b'{"price": NaN, "user_id": 4}', {"price": math.nan, "user_id": 4}, None),
    (b'{"price": 1e999}', {"price": math.inf}, None),
    (b'{"price": 99999999999999999999}', {"price": 1e20}, None),
    (
        b'{"product_id": "12", "user_session": "s", "price": 0.1}',
        {"user_session": "s", "price": 0.1},
        "wrong_type",
    ),
    (b'{"product_id": 1.5, "user_id": 2}', {"user_id": 2}, "wrong_type"),
    (b'{"product_id": 12.0, "user_id": 1e2}', {}, "wrong_type"),
    (
        b'{"product_id": 9223372036854775808, "user_id": 2}',
        {"user_id": 2},
        "wrong_type",
    ),
    (
        b'{"product_id": {"user_id": 3}, "price": [1], "user_session": "s"}',
        {"user_session": "s"},
        "wrong_type",
    ),
    (b'{"price": "NaN", "user_session": "s"}', {"user_session": "s"}, "wrong_type"),
    (b'{"price": "", "user_id": true}', {}, "wrong_type"),
    *(
        (b'{"price": %s}' % token, {"price": math.inf}, None)
        for token in (b"Infinity", b"+Infinity", b"+INF")
    ),
    *(
        (b'{"price": %s, "user_id": []}' % token, {"price": -math.inf}, "wrong_type")
        for token in (b"-Infinity", b"-INF")
    ),
    (b'{"price": "Infinity"}', {}, "wrong_type"),
    (
        b'{"user_session":"s","price":1.5,"product_id":{"a":1,"a":2}}',
        {"user_session": "s", "price": 1.5},
        "wrong_type",
    ),
    (
        b'{"user_id": %s, "event_type": "%s"}' % (LONG_NUMBER, LONG_NUMBER),
        {"event_type": LONG_NUMBER.decode()},
        "wrong_type",
    ),
    (
        b'{"price": 0.%s, "category_id": %s}' % (LONG_NUMBER, LONG_NUMBER),
        {"price": 7 / 9, "category_id": LONG_NUMBER.decode()},
        None,
    ),
]


def messages(spark, payloads):
    rows = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "broker_time": to_utc_datetime(NOVEMBER_START_EPOCH),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads)
    ]
    return frame(spark, "topic_messages", rows)


def test_malformed_payload_yields_row_with_null_event_fields(spark):
    decoded = decode_messages(messages(spark, MALFORMED_PAYLOADS)).select(
        "payload", *EVENT_COLUMNS, "fault"
    )
    assert_same_rows(
        decoded,
        [(payload, *[None] * 7, "not_an_object") for payload in MALFORMED_PAYLOADS],
    )


def test_invalid_field_is_nulled_without_affecting_other_fields(spark):
    decoded = decode_messages(
        messages(spark, [payload for payload, _, _ in PARSEABLE_CASES])
    )
    expected = [
        (payload, *map(fields.get, EVENT_COLUMNS), fault)
        for payload, fields, fault in PARSEABLE_CASES
    ]
    assert_same_rows(decoded.select("payload", *EVENT_COLUMNS, "fault"), expected)


def test_dead_letter_uses_first_matching_reason(spark):
    invalid_cases = [
        (None, "empty_payload"),
        (b"", "empty_payload"),
        (b" ", "not_an_object"),
        (b'{"price": "1"}', "wrong_type"),
        (b'{"price": 1}', "no_session"),
        (b'{"user_session": ""}', "no_session"),
    ]
    valid_payloads = [
        b'{"user_session": " "}',
        b'{"user_session": 5, "event_time": "soon", "price": NaN}',
    ]
    dead_letter_df = dead_letters(
        messages(spark, [payload for payload, _ in invalid_cases] + valid_payloads)
    )
    assert_same_rows(dead_letter_df.select("payload", "reason"), invalid_cases)


def test_field_usage_distinguishes_json_types_and_counts_duplicate_keys_once(spark):
    payloads = [
        b'{"price": "12", "price": NaN, "Price": "{", "": [], "say \\"a\\"": {"price": 1}, "user_id": null}',
        b' {"price": 12, "user_id": "null", "flag": false} ',
        b'{"price": 1, "price": -2.5e3}',
        *(
            b'{"price": 1} trailing',
            b'{"price": 1}, {"price": 2}',
            b'{"price": 1}]',
            b"{}",
        ),
        *MALFORMED_PAYLOADS,
    ]
    usage = profile_field_usage(messages(spark, payloads)).select(
        "field_name", "json_type", "message_count", "is_expected"
    )
    expected = [
        ("price", "number", 3, True),
        ("Price", "string", 1, False),
        ("", "array", 1, False),
        ('say "a"', "object", 1, False),
        ("user_id", "null", 1, True),
        ("user_id", "string", 1, False),
        ("flag", "boolean", 1, False),
    ]
    assert_same_rows(usage, expected)
