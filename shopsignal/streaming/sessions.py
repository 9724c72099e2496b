"""Streaming session features computed directly from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.features.sessions import (
    MAX_IDLE,
    build_features_by_session,
    with_visit_no,
)
from shopsignal.functions.events import SECOND, has_session
from shopsignal.functions.times import period_index
from shopsignal.functions.totals import (
    event_totals,
    features_from_totals,
    merged_totals,
)
from shopsignal.ingest.messages import decode_messages
from shopsignal.model.scoring import Scorer
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic
from shopsignal.streaming.runner import Schedule, for_each_batch
from shopsignal.streaming.settling import (
    TIME_BUCKET_SECONDS,
    WatermarkPolicy,
    WatermarkAggregation,
    start_watermark_aggregation,
)
from shopsignal.streaming.timeliness import start_quarantine

SESSION_KEY = ("user_session",)
CLOSED_SESSION_SCHEMA = (
    "user_session string, session_start timestamp, view_count bigint, cart_count bigint, "
    "total_session_value double, session_duration_seconds bigint, label int"
)


def start_live_features(
    topic: Topic, features: BatchTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Upsert the feature row of every session updated by a micro-batch.

    Late messages are always included, so session state is never evicted. It holds six numbers per session.
    """
    sessions = build_features_by_session(decode_messages(topic.stream()))
    return [for_each_batch(sessions, features.write, schedule, "update")]


def start_live_scores(
    topic: Topic, scorer: Scorer, scores: BatchTable, schedule: Schedule
) -> list[StreamingQuery]:
    """Like `start_live_features`, but upsert each updated session's purchase prediction."""

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        scores.write(scorer.score(batch_df).drop("model_version"), batch_no)

    sessions = build_features_by_session(decode_messages(topic.stream())).drop("label")
    return [for_each_batch(sessions, score_batch, schedule, "update")]


def start_closing_sessions(
    topic: Topic,
    closed: BatchTable,
    untimely: Table,
    schedule: Schedule,
    frontier: WatermarkPolicy = WatermarkPolicy(),
) -> list[StreamingQuery]:
    """Append exactly one labelled feature row for each session window closed by a 30-minute inactivity gap."""
    session_query = start_watermark_aggregation(
        topic,
        WatermarkAggregation(_aggregate_by_time_bucket, _split_closed_sessions),
        closed,
        schedule,
        frontier,
    )
    return [session_query, start_quarantine(topic, untimely, schedule)]


def _aggregate_by_time_bucket(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by session and time bucket.

    A bucket is too short to contain an inactivity gap, so even a continuously active session has few rows to sort.
    """
    buckets = events.filter(has_session()).groupBy(
        "user_session", period_index(F.col(SECOND), TIME_BUCKET_SECONDS).alias("step")
    )
    return (
        buckets.agg(*event_totals())
        .drop("step")
        .withColumn(SECOND, F.col("first_second"))
    )


def _split_closed_sessions(
    totals: DataFrame, frontier: int
) -> tuple[DataFrame, DataFrame]:
    """Return feature rows for closed session windows and partial aggregates for open ones.

    A window is closed when no event at or after the watermark (`frontier`) can extend it.
    """
    buckets = totals.groupBy(
        "user_session", period_index(F.col(SECOND), TIME_BUCKET_SECONDS).alias("step")
    ).agg(*merged_totals())
    session_windows = (
        with_visit_no(buckets, "user_session")
        .groupBy("user_session", "visit_no")
        .agg(*merged_totals(), F.min("first_second").alias(SECOND))
        .drop("visit_no")
    )
    is_closed = F.col("last_second") + MAX_IDLE < frontier
    session_start = F.timestamp_seconds(SECOND).alias("session_start")
    closed_df = session_windows.filter(is_closed).select(
        "user_session", session_start, *features_from_totals(), "label"
    )
    return closed_df, session_windows.filter(~is_closed)
