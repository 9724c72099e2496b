"""Time as whole seconds since 1970 in UTC.

Days and weeks are derived by arithmetic, so the session's time zone never shows in a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# yyyy-MM-dd HH:mm:ss UTC, the one form in which the shop writes a time. The calendar has no year 0.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"

# 1 January 1970 was a Thursday, three days into its week.
_DAYS_SINCE_MONDAY = 3


def epoch_seconds(text: Column) -> Column:
    """The time that `text` states, or null if it is written any other way or does not exist."""
    return F.when(
        text.rlike(_EVENT_TIME_PATTERN), F.unix_seconds(text.try_cast("timestamp"))
    )


def period_index(seconds: Column, length: int) -> Column:
    """Which of the consecutive periods of `length` seconds holds a time."""
    return F.floor(seconds / length)


def utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """The start of the hour that holds a time."""
    return F.timestamp_seconds(period_index(seconds, HOUR) * HOUR)


def utc_monday(seconds: Column) -> Column:
    """The date on which the week that holds a time starts."""
    week = period_index(seconds + _DAYS_SINCE_MONDAY * DAY, WEEK)
    return F.date_from_unix_date((week * 7 - _DAYS_SINCE_MONDAY).cast("int"))
