"""Aggregate events into one labelled feature row per session or visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.events import SECOND, has_session
from shopsignal.functions.times import MINUTE, period_index
from shopsignal.functions.totals import (
    event_totals,
    features_from_totals,
    merged_totals,
)
from shopsignal.operators.events import distinct_events, session_events, timed_events

# Inactivity timeout: a longer gap between events ends a visit.
MAX_IDLE = 30 * MINUTE


def session_totals(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into session totals, using one shuffle with map-side aggregation."""
    return session_events(events).groupBy("user_session").agg(*event_totals())


def select_labelled_features(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Project session totals to the feature table's columns, followed by `extra_columns`."""
    return totals.select(
        "user_session", *features_from_totals(), "label", *extra_columns
    )


def build_features_by_session(events: DataFrame) -> DataFrame:
    """Build session features without deduplication. The session value sums prices across all event types."""
    return select_labelled_features(session_totals(events))


def build_deduplicated_features(events: DataFrame) -> DataFrame:
    """Build session features from deduplicated events, counting removed duplicates in `repeats_dropped`."""
    totals = (
        session_events(distinct_events(events.filter(has_session())))
        .groupBy("user_session")
        .agg(*event_totals(), F.sum(F.col("copies") - 1).alias("repeats_dropped"))
    )
    return select_labelled_features(totals, "repeats_dropped")


def build_features_by_visit(events: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Build features per visit, sessionizing each user's events on gaps longer than `max_idle` seconds.

    Events are pre-aggregated into time buckets of `max_idle` seconds, which cannot contain such a gap.
    With the default timeout, even a continuously active user has only 48 rows per day to sort.
    """
    time_buckets = (
        timed_events(events.filter(F.isnotnull("user_id")))
        .groupBy("user_id", period_index(F.col(SECOND), max_idle).alias("slot"))
        .agg(F.count("*").alias("event_count"), *event_totals())
    )
    return (
        with_visit_no(time_buckets, "user_id", max_idle)
        .groupBy("user_id", "visit_no")
        .agg(F.sum("event_count").alias("event_count"), *merged_totals())
        .withColumn("visit_start", F.timestamp_seconds("first_second"))
        .select(
            "user_id",
            "visit_start",
            "visit_no",
            "event_count",
            *features_from_totals(),
            "label"
        )
    )


def with_visit_no(
    time_buckets: DataFrame, key: str, max_idle: int = MAX_IDLE
) -> DataFrame:
    """Add a 1-based `visit_no` per key to time bucket totals. A key's buckets must not overlap."""
    window = Window.partitionBy(key).orderBy("first_second")
    gap_seconds = F.col("first_second") - F.lag("last_second").over(window)
    flagged = time_buckets.withColumn(
        "opens_visit", F.when(gap_seconds <= max_idle, 0).otherwise(1)
    )
    return flagged.withColumn("visit_no", F.sum("opens_visit").over(window)).drop(
        "opens_visit"
    )
