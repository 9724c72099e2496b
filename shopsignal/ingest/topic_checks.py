"""Data quality checks for the topic: dead letters, schema drift, offset gaps and ingestion delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import event_second, has_session
from shopsignal.functions.json_text import (
    field_name,
    json_type,
    object_fields,
    payload_text,
)
from shopsignal.functions.times import HOUR, MINUTE, utc_hour
from shopsignal.ingest.messages import decode_messages
from shopsignal.operators.ranks import quantile, rank_values
from shopsignal.operators.scan import Scan, Span, scan_groups
from shopsignal.schemas import EVENT_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS

# A message is on time if its broker time is at most MAX_DELAY after, or MAX_LEAD before, its event time.
MAX_DELAY = 2 * HOUR
MAX_LEAD = 5 * MINUTE

_OFFSET_BLOCK_BITS = 18


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that would silently lose data during ingestion, each with the first matching `reason`."""
    reason = (
        F.when(coalesce_zero(F.length("payload")) == 0, "empty_payload")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(~has_session(), "no_session")
    )
    return (
        decode_messages(messages)
        .select(
            "msg_partition",
            "msg_offset",
            "broker_time",
            reason.alias("reason"),
            "payload",
        )
        .filter(F.col("reason").isNotNull())
    )


def profile_field_usage(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: count, first and last seen, and whether the schema expects it."""
    field = F.col("field")
    name = F.col("field_name")
    value_type = F.col("json_type")
    is_expected = (
        ((value_type == "number") & name.isin(*NUMBER_COLUMNS))
        | ((value_type == "string") & name.isin(*TEXT_COLUMNS))
        | ((value_type == "null") & name.isin(*EVENT_COLUMNS))
    )
    return (
        messages.select(
            "broker_time",
            F.explode(object_fields(payload_text(F.col("payload")))).alias("field"),
        )
        .groupBy(
            field_name(field).alias("field_name"), json_type(field).alias("json_type")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    position = F.struct("msg_offset", "broker_time")
    with_previous = scan_groups(
        messages.select("msg_partition", "msg_offset", "broker_time"),
        ["msg_partition"],
        "msg_offset",
        F.shiftright("msg_offset", _OFFSET_BLOCK_BITS),
        previous=Scan(F.max, position, Span.BEFORE),
    )
    first_missing = F.col("previous.msg_offset") + 1
    return with_previous.filter(first_missing < F.col("msg_offset")).select(
        "msg_partition",
        first_missing.alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - first_missing).alias("missing_count"),
        F.col("previous.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def compute_hourly_delays(messages: DataFrame) -> DataFrame:
    """Compute exact statistics of the event-to-broker delay, in seconds, for each hour of broker time."""
    arrival_seconds = F.unix_seconds("broker_time")
    delays = decode_messages(messages).select(
        utc_hour(arrival_seconds).alias("hour_start"),
        (arrival_seconds - event_second()).alias("delay"),
    )
    delay = F.col("delay")
    row_count = F.col("value_rows")
    return (
        rank_values(delays, ["hour_start"], "delay")
        .groupBy("hour_start")
        .agg(
            F.sum(row_count).alias("message_count"),
            coalesce_zero(F.max("ranked_rows")).alias("timed_count"),
            coalesce_zero(F.sum(F.when(delay < 0, row_count))).alias("early_count"),
            coalesce_zero(F.sum(F.when(delay > MAX_DELAY, row_count))).alias(
                "late_count"
            ),
            quantile("delay", 1, 2).alias("median_delay"),
            quantile("delay", 99, 100).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
