"""Simulate two high-risk operations on recorded traffic: a restart and a model swap.

The simulations run the production jobs unchanged and write all output under a new `output_dir`.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.model.registry import Registry
from shopsignal.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import ArchivedTopic, Topic
from shopsignal.streaming.ingest import TRACED_EVENT_SCHEMA, start_ingest
from shopsignal.streaming.runner import Schedule, await_all
from shopsignal.streaming.serving import start_scoring_with_latest, start_retraining
from shopsignal.streaming.sessions import CLOSED_SESSION_SCHEMA, start_closing_sessions
from shopsignal.streaming.settling import mark_end_of_stream

# A query runs its first micro-batch immediately; this interval prevents a second one from triggering.
_SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"


def simulate_restart(messages: DataFrame, output_dir: str) -> DataFrame:
    """Run ingestion three times on one checkpoint and return the events with the `run_no` that wrote them.

    Run 1 is stopped after one bounded micro-batch, leaving a backlog. Run 2 resumes; run 3 finds no new data.
    """
    spark = messages.sparkSession
    archive = Table(spark, f"{output_dir}/topic", MESSAGE_SCHEMA)
    is_first_half = _is_in_first_half(
        messages, F.col("msg_offset"), F.col("msg_partition")
    )
    archive.append(messages.filter(is_first_half))
    topic = ArchivedTopic(archive, max_per_batch=len(archive.read().inputFiles()))
    archive.append(messages.filter(~is_first_half))

    events = Table(spark, f"{output_dir}/events", TRACED_EVENT_SCHEMA)
    schedule = Schedule(f"{output_dir}/checkpoint")
    _stop_after_first_batch(
        *start_ingest(
            topic,
            events,
            replace(schedule, interval=_SINGLE_BATCH_TRIGGER_INTERVAL),
            run_no=1,
        )
    )
    for run_no in (2, 3):
        await_all(start_ingest(topic, events, schedule, run_no))
    return events.read()


def simulate_model_swap(
    topic: Topic,
    history: Table,
    requests: DataFrame,
    registry: Registry,
    output_dir: str,
) -> DataFrame:
    """Retrain while a scoring query keeps running, and return its predictions with their `model_version`.

    The first quarter of the requests is scored while the topic's sessions close. The second arrives while a model
    is trained on those sessions and `history`, in a fork of the registry. The new model scores the remaining half.
    """
    spark = requests.sparkSession
    registry = registry.fork(f"{output_dir}/registry")
    request_table = Table(spark, f"{output_dir}/requests", REQUEST_SCHEMA)
    predictions = BatchTable(spark, f"{output_dir}/answers")
    closed_sessions = Table(
        spark, f"{output_dir}/closed_sessions", CLOSED_SESSION_SCHEMA
    )
    closing_schedule = Schedule(f"{output_dir}/checkpoints/closing")
    arrival_order = F.unix_micros("received_at"), F.col("request_id")
    is_first_half = _is_in_first_half(requests, *arrival_order)
    is_first_quarter = _is_in_first_half(
        requests.filter(is_first_half), *arrival_order
    ).eqNullSafe(True)

    request_table.append(requests.filter(is_first_quarter))
    serving_schedule = Schedule(
        f"{output_dir}/checkpoints/serving", interval="200 milliseconds"
    )
    (scoring_query,) = start_scoring_with_latest(
        request_table.stream(), registry, predictions, serving_schedule
    )
    try:
        mark_end_of_stream(spark, closing_schedule)
        unthrottled_topic = replace(topic, max_per_batch=None)
        untimely_table = Table(spark, f"{output_dir}/untimely_messages")
        await_all(
            start_closing_sessions(
                unthrottled_topic,
                BatchTable(spark, closed_sessions.path),
                untimely_table,
                closing_schedule,
            )
        )
        _process_available(scoring_query)

        training_queries = start_retraining(
            closed_sessions,
            history,
            registry,
            Schedule(f"{output_dir}/checkpoints"),
            min_new_sessions=1,
        )
        try:
            request_table.append(requests.filter(is_first_half & ~is_first_quarter))
            _process_available(scoring_query)
        finally:
            await_all(training_queries)
        request_table.append(requests.filter(~is_first_half))
        _process_available(scoring_query)
    finally:
        scoring_query.stop()
    return predictions.read()


def _is_in_first_half(df: DataFrame, order_by: Column, tiebreaker: Column) -> Column:
    """Return a predicate for roughly the first half of the rows, always including the first and excluding the last."""
    sort_key = F.array(order_by, tiebreaker)
    median, max_sort_key = df.agg(
        F.percentile_approx(order_by, 0.5), F.max(sort_key)
    ).first()
    return (order_by <= F.lit(median)) & (
        sort_key < F.lit(max_sort_key).cast("array<bigint>")
    )


def _stop_after_first_batch(query: StreamingQuery) -> None:
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            pass
    finally:
        query.stop()


def _process_available(query: StreamingQuery) -> None:
    # The first call can return early if a trigger listed its input just before the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
