"""Run the streaming jobs against a data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.model.registry import Registry
from shopsignal.model.scoring import Scorer
from shopsignal.schemas import EVENT_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.topics import ArchivedTopic
from shopsignal.sources.workspace import new_folder, new_table
from shopsignal.streaming.carts import start_cart_alerts
from shopsignal.streaming.ingest import start_deduplicating_ingest, start_ingest
from shopsignal.streaming.outcomes import OUTCOME_KEY, start_outcome_matching
from shopsignal.streaming.runner import Schedule, await_all
from shopsignal.streaming.serving import PREDICTION_SCHEMA, start_scoring
from shopsignal.streaming.sessions import (
    SESSION_KEY,
    start_closing_sessions,
    start_live_features,
    start_live_scores,
)
from shopsignal.streaming.settling import mark_end_of_stream
from shopsignal.streaming.traffic import (
    HOUR_KEY,
    RANK_KEY,
    start_hourly_traffic,
    start_trending,
)


def _topic(spark: SparkSession, data_dir: str) -> ArchivedTopic:
    return ArchivedTopic(DataFolder(spark, data_dir).messages)


def _new_schedule(spark: SparkSession) -> Schedule:
    return Schedule(new_folder(spark, "checkpoint"))


def _final_schedule(spark: SparkSession) -> Schedule:
    """Create a schedule for a bounded topic, so that all windows close at the end of the stream."""
    schedule = _new_schedule(spark)
    mark_end_of_stream(spark, schedule)
    return schedule


def ingest_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new event table, one row per message."""
    events = new_table(spark, "events", EVENT_SCHEMA)
    await_all(start_ingest(_topic(spark, data_dir), events, _new_schedule(spark)))
    return events.read()


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new event table, dropping duplicates resent by producers."""
    events = BatchTable(spark, new_folder(spark, "distinct-events"))
    await_all(
        start_deduplicating_ingest(
            _topic(spark, data_dir), events, _new_schedule(spark)
        )
    )
    return events.read()


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the feature table from the topic as messages arrive."""
    features = BatchTable(spark, new_folder(spark, "live-features"), SESSION_KEY)
    await_all(
        start_live_features(_topic(spark, data_dir), features, _new_schedule(spark))
    )
    return features.read()


def stream_live_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a purchase prediction for every session on the topic."""
    scorer = Scorer.latest(Registry(spark, data_dir))
    scores = BatchTable(spark, new_folder(spark, "live-scores"), SESSION_KEY)
    await_all(
        start_live_scores(_topic(spark, data_dir), scorer, scores, _new_schedule(spark))
    )
    return scores.read()


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a training row for each session on the topic after 30 minutes of inactivity."""
    closed_sessions = BatchTable(spark, new_folder(spark, "closed-sessions"))
    rejected = new_table(spark, "untimely-messages")
    await_all(
        start_closing_sessions(
            _topic(spark, data_dir), closed_sessions, rejected, _final_schedule(spark)
        )
    )
    return closed_sessions.read()


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every product added to a cart but not purchased within 30 minutes."""
    alerts = BatchTable(spark, new_folder(spark, "cart-alerts"))
    await_all(
        start_cart_alerts(_topic(spark, data_dir), alerts, _final_schedule(spark))
    )
    return alerts.read()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly traffic and revenue totals from on-time messages."""
    totals = BatchTable(spark, new_folder(spark, "hourly-traffic"), HOUR_KEY)
    rejected = new_table(spark, "untimely-messages")
    await_all(
        start_hourly_traffic(
            _topic(spark, data_dir), totals, rejected, _new_schedule(spark)
        )
    )
    return totals.read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most viewed products per one-hour sliding window, streaming from the event table."""
    rankings = BatchTable(spark, new_folder(spark, "trending"), RANK_KEY)
    await_all(
        start_trending(
            DataFolder(spark, data_dir).events.stream(), rankings, _new_schedule(spark)
        )
    )
    return rankings.read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record for every prediction request whether its session made a purchase within the next hour."""
    data = DataFolder(spark, data_dir)
    outcomes = BatchTable(spark, new_folder(spark, "outcomes"), OUTCOME_KEY)
    await_all(
        start_outcome_matching(
            data.requests.stream(), data.events.stream(), outcomes, _new_schedule(spark)
        )
    )
    return outcomes.read()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests as they arrive, using the latest model version at startup."""
    scorer = Scorer.latest(Registry(spark, data_dir))
    predictions = new_table(spark, "answers", PREDICTION_SCHEMA)
    await_all(
        start_scoring(
            DataFolder(spark, data_dir).requests.stream(),
            scorer,
            predictions,
            _new_schedule(spark),
        )
    )
    return predictions.read()
