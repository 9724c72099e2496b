"""Tests that event timestamps are parsed in one strict format, as UTC, regardless of Spark session settings."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.functions.times import epoch_seconds, utc_date, utc_monday
from shopsignal.session import overridden
from tests.helpers import evaluate, to_utc_datetime

VALID_TIMESTAMPS = {
    "2019-10-01 02:46:51 UTC": 1_569_898_011,
    "2019-03-10 02:30:00 UTC": 1_552_185_000,
    "2020-02-29 23:59:59 UTC": 1_583_020_799,
    "1969-12-31 23:59:59 UTC": -1,
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "garbage",
        "2019-10-01 02:46:51",
        "2019-10-01 02:46:51 GMT",
        "2019-10-01 02:46:51 utc",
    ),
    *(
        "2019-10-01 02:46:51.5 UTC",
        "2019-10-1 2:46:51 UTC",
        "2019-10-01T02:46:51 UTC",
        "12019-10-01 02:46:51 UTC",
    ),
    *(
        " 2019-10-01 02:46:51 UTC",
        "2019-10-01 02:46:51 UTC ",
        "2019-10-01 02:46:51 UTC\n",
        "２019-10-01 02:46:51 UTC",
    ),
    *(
        "2019-13-01 00:00:00 UTC",
        "2019-11-31 00:00:00 UTC",
        "2019-02-29 00:00:00 UTC",
        "0000-01-01 00:00:00 UTC",
    ),
    *("2019-10-01 24:00:00 UTC", "2019-10-01 23:60:00 UTC", "2019-10-01 23:59:60 UTC"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_exact_format(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        seconds = evaluate(
            spark, epoch_seconds, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        )
    assert seconds == [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.datetimes(timezones=st.just(timezone.utc)), min_size=50, max_size=50)
)
def test_epoch_seconds_date_and_week_start_match_python_datetime(
    spark, timestamps: list[datetime]
):
    def extract_calendar_fields(timestamp_col):
        seconds = epoch_seconds(timestamp_col)
        return F.array(
            seconds, F.unix_date(utc_date(seconds)), F.unix_date(utc_monday(seconds))
        )

    def get_expected_fields(ts: datetime) -> list[int]:
        epoch_day = (ts.date() - date(1970, 1, 1)).days
        return [
            (ts - to_utc_datetime(0)) // timedelta(seconds=1),
            epoch_day,
            epoch_day - ts.weekday(),
        ]

    timestamp_strings = [f"{ts.year:04}-{ts:%m-%d %H:%M:%S} UTC" for ts in timestamps]
    assert evaluate(spark, extract_calendar_fields, timestamp_strings) == [
        get_expected_fields(ts) for ts in timestamps
    ]
