"""Common event filters and deduplication used to prepare job inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import prevent_filter_pushdown
from shopsignal.functions.events import SECOND, event_second, has_session
from shopsignal.operators.sizing import aggregate_small_groups
from shopsignal.schemas import EVENT_COLUMNS


def session_events(events: DataFrame) -> DataFrame:
    """Return events with a session ID, adding `event_time_sec` (null for invalid timestamps)."""
    return events.filter(has_session()).withColumn(SECOND, event_second())


def timed_events(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp, adding `event_time_sec`."""
    return events.withColumn(SECOND, prevent_filter_pushdown(event_second())).filter(
        F.col(SECOND).isNotNull()
    )


def timed_session_events(events: DataFrame) -> DataFrame:
    return timed_events(events.filter(has_session()))


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording each event's occurrence count in `copies`.

    Events have no ID, so rows are duplicates when all seven columns match, including nulls and NaN.
    The task count scales with the table, and heavily duplicated rows do not cause skew.
    """
    return aggregate_small_groups(events, EVENT_COLUMNS, F.count("*").alias("copies"))
