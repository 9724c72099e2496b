"""Filter on-time messages for event-time aggregations and quarantine the rest.

Whether a message is on time depends only on the message, never on the batch that it falls in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.columns import prevent_filter_pushdown
from shopsignal.functions.events import SECOND, event_second
from shopsignal.ingest.messages import decode_messages
from shopsignal.ingest.topic_checks import MAX_DELAY, MAX_LEAD
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic
from shopsignal.streaming.runner import Schedule, append_stream

_MICROS_PER_SECOND = 1_000_000


def _rejection_reason() -> Column:
    delay_micros = F.unix_micros("broker_time") - F.col(SECOND) * _MICROS_PER_SECOND
    return (
        F.when(F.isnull(SECOND), "no_valid_time")
        .when(delay_micros > MAX_DELAY * _MICROS_PER_SECOND, "too_late")
        .when(delay_micros < -MAX_LEAD * _MICROS_PER_SECOND, "too_early")
    )


def _with_rejection_reason(messages: DataFrame) -> DataFrame:
    events = decode_messages(messages).withColumn(
        SECOND, prevent_filter_pushdown(event_second())
    )
    return events.withColumn("reason", _rejection_reason())


def filter_on_time_events(messages: DataFrame) -> DataFrame:
    """Return the events that reached the broker at most two hours late and at most five minutes early."""
    return _with_rejection_reason(messages).filter(F.isnull("reason"))


def start_quarantine(
    topic: Topic, untimely: Table, schedule: Schedule
) -> StreamingQuery:
    """Append rejected messages to a quarantine table, unchanged and with the rejection `reason`."""
    rejected_df = _with_rejection_reason(topic.stream()).filter(F.isnotnull("reason"))
    quarantine_df = rejected_df.select(
        "msg_partition", "msg_offset", "broker_time", "reason", "payload"
    )
    return append_stream(quarantine_df, untimely, schedule.part("untimely"))
