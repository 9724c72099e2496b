"""Streaming ingestion from the topic into the event table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import event_second, has_session
from shopsignal.functions.times import WEEK, period_index
from shopsignal.ingest.messages import decode_messages
from shopsignal.operators.lookup import filter_partitions, lookup_join
from shopsignal.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic
from shopsignal.sources.workspace import Scratch
from shopsignal.streaming.runner import Schedule, append_stream, for_each_batch

TRACED_EVENT_SCHEMA = (
    f"msg_partition bigint, msg_offset bigint, {EVENT_SCHEMA}, run_no int"
)

# Batch number for a table's seed data; streaming batches start at 0.
_SEED_BATCH = -1


def start_ingest(
    topic: Topic, events: Table, schedule: Schedule, run_no: int | None = None
) -> list[StreamingQuery]:
    """Append one event row per message; a malformed message becomes a row of nulls.

    With `run_no`, rows also record their topic partition and offset and the run that wrote them.
    """
    columns = list(EVENT_COLUMNS)
    if run_no is not None:
        columns = [
            "msg_partition",
            "msg_offset",
            *columns,
            F.lit(run_no).alias("run_no"),
        ]
    return [
        append_stream(
            decode_messages(topic.stream()).select(*columns), events, schedule
        )
    ]


def start_deduplicating_ingest(
    topic: Topic, events: BatchTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Append the first occurrence of each session event, dropping duplicates however late they arrive.

    `dropDuplicates` would shuffle all duplicates of an event to one task. An aggregation combines them
    map-side; an event is new when the first batch that contained it is also the latest.
    """
    deduplicated = (
        decode_messages(topic.stream())
        .filter(has_session())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*EVENT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new(batch_df: DataFrame, batch_no: int) -> None:
        events.write(batch_df.filter("is_new").drop("is_new"), batch_no)

    return [for_each_batch(deduplicated, append_new, schedule, "update")]


def seed_events(source: Table, events: BatchTable) -> None:
    """Seed a table for `start_missing_ingest` with deduplicated `source` events, unless it already has batches."""
    if not events.batch_numbers():
        source.require_columns()
        events.write(
            _deduplicate_by_week(source.read()).hint("rebalance", "week"),
            _SEED_BATCH,
            partition_by="week",
        )


def start_missing_ingest(
    topic: Topic, events: BatchTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Append distinct events that are not yet in the table. Null matches null, and NaN matches NaN.

    The query is stateless: each batch is checked against the table itself, reading only the affected week
    partitions and shuffling only the existing rows whose hash matches an incoming event.
    """
    weekly_table = replace(events, schema=f"{EVENT_SCHEMA}, week bigint")
    fingerprint = F.xxhash64(*EVENT_COLUMNS).alias("fingerprint")

    def append_missing(batch_df: DataFrame, batch_no: int) -> None:
        with Scratch(events.spark) as scratch:
            incoming, history = scratch.store(
                _deduplicate_by_week(batch_df)
            ), weekly_table.history(before=batch_no)
            if history is not None:
                pruned_history = filter_partitions(
                    history, incoming.select("week")
                ).select("*", fingerprint)
                hash_matches = lookup_join(
                    pruned_history,
                    incoming.select(fingerprint),
                    ["fingerprint"],
                    "left_semi",
                )
                incoming = incoming.exceptAll(hash_matches.select(*incoming.columns))
            weekly_table.write(
                incoming.hint("rebalance", "week"), batch_no, partition_by="week"
            )

    return [for_each_batch(decode_messages(topic.stream()), append_missing, schedule)]


def _deduplicate_by_week(events: DataFrame) -> DataFrame:
    """Deduplicate events and add the `week` partition column, using 0 for events without a valid timestamp."""
    return (
        events.select(*EVENT_COLUMNS)
        .distinct()
        .withColumn("week", coalesce_zero(period_index(event_second(), WEEK)))
    )
