"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and crashes."""

import json
import re
from functools import partial
from pathlib import Path
from threading import Event

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.errors import DataLossError, JobError
from shopsignal.model.registry import Registry
from shopsignal.model.scoring import Scorer
from shopsignal.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FEATURE_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import DataFolder, Table
from shopsignal.sources.topics import ArchivedTopic
from shopsignal.streaming import serving
from shopsignal.streaming.carts import start_cart_alerts
from shopsignal.streaming.ingest import (
    seed_events,
    start_deduplicating_ingest,
    start_ingest,
    start_missing_ingest,
)
from shopsignal.streaming.outcomes import (
    OUTCOME_KEY,
    find_affected_requests,
    start_outcome_matching,
)
from shopsignal.streaming.runner import Schedule, await_all, for_each_batch
from shopsignal.streaming.serving import (
    start_scoring,
    start_scoring_with_latest,
    start_retraining,
)
from shopsignal.streaming.sessions import (
    SESSION_KEY,
    start_closing_sessions,
    start_live_features,
    start_live_scores,
)
from shopsignal.streaming.settling import WatermarkPolicy, mark_end_of_stream
from shopsignal.streaming.traffic import (
    HOUR_KEY,
    RANK_KEY,
    start_hourly_traffic,
    start_trending,
)
from tests.helpers import (
    NOVEMBER_START_EPOCH,
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    event,
    get_query_plan,
    run_sql_query,
    stored_table,
    to_utc_datetime,
    collect_task_metrics,
)


class StreamingHarness:
    """An incrementally populated data folder, plus the checkpoint and sinks for one streaming job."""

    def __init__(self, spark, folder: Path, source_dir: str):
        self.spark = spark
        self.folder = folder
        self.source_dir = source_dir
        self.data = DataFolder(spark, str(folder))
        self.topic = ArchivedTopic(self.data.messages)
        self.schedule = Schedule(f"{folder}/checkpoint")
        self.table = Table(spark, f"{folder}/output")
        self.untimely = Table(spark, f"{folder}/untimely")

    def batch_table(self, *key_columns: str) -> BatchTable:
        return BatchTable(self.spark, self.table.path, key_columns)

    def deliver(self, table_name: str, rows: pa.Table) -> None:
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        staging_path = table_dir / ".arriving"
        pq.write_table(rows, staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def run_with_crashes(self, start_job, *table_names: str) -> None:
        """Feed the tables in three chunks, deleting the latest checkpoint commit between chunks to force a replay."""
        for chunk_no in range(3):
            for table_name in table_names:
                rows = stored_table(self.source_dir, table_name)
                chunk_size = rows.num_rows // 3 + 1
                self.deliver(table_name, rows.slice(chunk_no * chunk_size, chunk_size))
            for commits_dir in self.folder.glob("checkpoint/**/commits"):
                last_batch_no = max(
                    int(file.name) for file in commits_dir.glob("[0-9]*")
                )
                (commits_dir / str(last_batch_no)).unlink()
                (commits_dir / f".{last_batch_no}.crc").unlink()
            await_all(start_job(self.schedule))
        await_all(start_job(self.schedule))

    def assert_gives(self, output: Table | BatchTable, query_name: str) -> None:
        assert_same_table(output.read(), run_sql_query(query_name, self.source_dir))

    def assert_untimely_set_aside(self) -> None:
        messages = stored_table(self.source_dir, "topic_messages")
        join_keys = ["msg_partition", "msg_offset"]
        on_time = run_sql_query("on_time_messages", self.source_dir).select(join_keys)
        assert_same_table(
            self.untimely.read().drop("reason"),
            messages.join(on_time, join_keys, join_type="left anti"),
        )


@pytest.fixture
def stage(spark, tmp_path, rough_dir) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path, rough_dir)


@pytest.fixture
def scorer(spark, rough_dir) -> Scorer:
    return Scorer.latest(Registry(spark, rough_dir))


def make_messages(*events: tuple[int, dict], partition: int = 0) -> pa.Table:
    """Build topic messages from (broker time, event) pairs, with times in seconds since the start of November."""
    rows = [
        {
            "broker_time": to_utc_datetime(NOVEMBER_START_EPOCH + second),
            "payload": json.dumps(payload).encode(),
        }
        for second, payload in events
    ]
    return make_arrow_table(
        "topic_messages", [row | {"msg_partition": partition} for row in rows]
    )


def test_ingest(stage):
    stage.run_with_crashes(
        partial(start_ingest, stage.topic, stage.table), "topic_messages"
    )
    stage.assert_gives(stage.table, "ingest_topic_stream")


def test_deduplicating_ingest(stage):
    events = stage.batch_table()
    stage.run_with_crashes(
        partial(start_deduplicating_ingest, stage.topic, events), "topic_messages"
    )
    stage.deliver("topic_messages", stored_table(stage.source_dir, "topic_messages"))
    await_all(start_deduplicating_ingest(stage.topic, events, stage.schedule))
    stage.assert_gives(events, "stream_deduplicate_events")


def test_live_features(stage):
    features = stage.batch_table(*SESSION_KEY)
    stage.run_with_crashes(
        partial(start_live_features, stage.topic, features), "topic_messages"
    )
    stage.assert_gives(features, "stream_session_features")


def test_live_scores(stage, scorer):
    scores = stage.batch_table(*SESSION_KEY)
    stage.run_with_crashes(
        partial(start_live_scores, stage.topic, scorer, scores), "topic_messages"
    )
    stage.assert_gives(scores, "stream_live_session_scores")


def test_missing_event_ingest_inserts_each_event_exactly_once(stage):
    events = stage.batch_table()
    source_table = DataFolder(stage.spark, stage.source_dir).events
    for _ in range(2):
        seed_events(source_table, events)
    stage.run_with_crashes(
        partial(start_missing_ingest, stage.topic, events), "topic_messages"
    )
    streamed_df = stage.spark.createDataFrame(
        run_sql_query("ingest_topic_stream", stage.source_dir)
    )
    actual_df = (
        Table(stage.spark, events.path, EVENT_SCHEMA).read().select(*EVENT_COLUMNS)
    )
    assert_same_table(
        actual_df, source_table.read().union(streamed_df).distinct().toArrow()
    )


def test_closed_sessions(stage):
    start_job = partial(
        start_closing_sessions,
        stage.topic,
        stage.batch_table(),
        stage.untimely,
        frontier=WatermarkPolicy(3),
    )
    stage.run_with_crashes(start_job, "topic_messages")
    count_before_flush = stage.table.read().count()
    mark_end_of_stream(stage.spark, stage.schedule)
    await_all(start_job(stage.schedule))
    stage.assert_gives(stage.table, "stream_closed_sessions")
    stage.assert_untimely_set_aside()
    assert 0 < count_before_flush < stage.table.read().count()


def test_cart_alerts(stage):
    start_job = partial(
        start_cart_alerts, stage.topic, stage.batch_table(), frontier=WatermarkPolicy(3)
    )
    stage.run_with_crashes(start_job, "topic_messages")
    assert not stage.table.read().isEmpty()
    mark_end_of_stream(stage.spark, stage.schedule)
    await_all(start_job(stage.schedule))
    stage.assert_gives(stage.table, "stream_cart_abandonment")


def make_watermark_job_runner(
    stage: StreamingHarness, query_name: str, partitions: int
):
    """Return a function that writes the given messages, or marks end of stream if None, then runs the job once."""
    is_session_job = query_name == "stream_closed_sessions"
    start_job = (
        partial(start_closing_sessions, untimely=stage.untimely)
        if is_session_job
        else start_cart_alerts
    )

    def run_job(messages: pa.Table | None = None) -> None:
        if messages is None:
            mark_end_of_stream(stage.spark, stage.schedule)
        else:
            stage.deliver("topic_messages", messages)
        await_all(
            start_job(
                stage.topic,
                stage.batch_table(),
                schedule=stage.schedule,
                frontier=WatermarkPolicy(partitions),
            )
        )

    return run_job


@pytest.mark.parametrize(
    "statement", ["stream_closed_sessions", "stream_cart_abandonment"]
)
def test_partitions_lagging_by_days_match_batch_result(stage, statement):
    run_job = make_watermark_job_runner(stage, statement, partitions=3)
    messages = stored_table(stage.source_dir, "topic_messages")
    for partition in range(3):
        run_job(messages.filter(pc.field("msg_partition") == partition))
    run_job()
    stage.assert_gives(stage.table, statement)


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "stream_closed_sessions",
            [("s", to_utc_datetime(NOVEMBER_START_EPOCH), 0, 1, 2.0, 1_000, 1)],
        ),
        ("stream_cart_abandonment", []),
    ],
)
def test_purchase_in_lagging_partition_is_counted(stage, statement, expected):
    run_job = make_watermark_job_runner(stage, statement, partitions=2)
    later_message = (20_000, event(20_000, user_session="other"))
    run_job(make_messages((0, event(0, "cart")), later_message))
    run_job(
        make_messages((1_000, event(1_000, "purchase")), later_message, partition=1)
    )
    assert_same_rows(stage.table.read(), expected)


def test_message_behind_watermark_fails_job_and_restarts(stage):
    run_job = make_watermark_job_runner(stage, "stream_cart_abandonment", partitions=1)
    run_job(make_messages((0, event(0, "cart")), (10_300, event(10_300))))
    for messages in (make_messages((1_000, event(1_000, "purchase"))), make_messages()):
        with pytest.raises(DataLossError, match="batch 1"):
            run_job(messages)


def test_hourly_traffic(stage):
    totals = stage.batch_table(*HOUR_KEY)
    stage.run_with_crashes(
        partial(start_hourly_traffic, stage.topic, totals, stage.untimely),
        "topic_messages",
    )
    stage.assert_gives(totals, "stream_traffic_windows")
    stage.assert_untimely_set_aside()


def test_trending_products(stage):
    rankings = stage.batch_table(*RANK_KEY)

    def start_job(schedule):
        return start_trending(stage.data.events.stream(), rankings, schedule)

    stage.run_with_crashes(start_job, "events_raw")
    stage.assert_gives(rankings, "stream_trending_products")


def run_trending_batch(stage, events: list[dict], top: int = 5) -> BatchTable:
    """Run the trending job on one more batch of events and return the rankings table."""
    rankings = stage.batch_table(*RANK_KEY)
    stage.deliver("events_raw", make_arrow_table("events_raw", events))
    await_all(start_trending(stage.data.events.stream(), rankings, stage.schedule, top))
    return rankings


def test_trending_does_not_shuffle_each_view_once_per_window(spark, stage):
    views = [event(second, product_id=second) for second in range(7_200)]
    assert collect_task_metrics(spark, lambda: run_trending_batch(stage, views))[
        "rows_shuffled"
    ] < 1.5 * len(views)


def test_trending_counts_duplicates_at_window_boundaries_and_skips_invalid_rows(stage):
    invalid_rows = [
        {},
        event(product_id=None),
        event(event_time="soon"),
        event(0, "VIEW"),
    ]
    for rows in ([], invalid_rows):
        assert_same_rows(run_trending_batch(stage, rows).read(), [])

    seconds = [
        origin + 900 * slide - offset
        for origin in (0, NOVEMBER_START_EPOCH)
        for slide in range(-4, 5)
        for offset in (0, 1)
    ]
    views = [
        event(second - NOVEMBER_START_EPOCH, product_id=second) for second in seconds
    ]
    expected = [
        (to_utc_datetime((second // 900 - offset) * 900), second, 2)
        for second in seconds
        for offset in range(4)
    ]
    assert_same_rows(
        run_trending_batch(stage, views * 2, top=len(views))
        .read()
        .drop("product_rank"),
        expected,
    )


def test_trending_writes_only_rankings_changed_by_late_view(stage):
    run_trending_batch(
        stage,
        [
            event(second, product_id=product)
            for second in (2_700, 6_300)
            for product in (1, 1, 2)
        ],
        top=1,
    )
    assert (
        run_trending_batch(stage, [event(2_700, product_id=2)], top=1)
        .batches([1])
        .isEmpty()
    )

    rankings = run_trending_batch(stage, [event(2_700, product_id=2)], top=1)
    updated_rows = [
        (to_utc_datetime(NOVEMBER_START_EPOCH + 900 * slide), 1, 2, 3)
        for slide in range(4)
    ]
    unchanged_rows = [
        (to_utc_datetime(NOVEMBER_START_EPOCH + 900 * slide), 1, 1, 2)
        for slide in range(4, 8)
    ]
    assert_same_rows(rankings.batches([2]).drop("batch_no"), updated_rows)
    assert_same_rows(rankings.read(), updated_rows + unchanged_rows)


def test_request_outcomes(stage):
    outcomes = stage.batch_table(*OUTCOME_KEY)

    def start_job(schedule):
        return start_outcome_matching(
            stage.data.requests.stream(), stage.data.events.stream(), outcomes, schedule
        )

    stage.run_with_crashes(start_job, "scoring_requests", "events_raw")
    stage.assert_gives(outcomes, "stream_request_outcomes")


def test_request_scoring(stage, scorer):
    def start_job(schedule):
        return start_scoring(
            stage.data.requests.stream(), scorer, stage.table, schedule
        )

    stage.run_with_crashes(start_job, "scoring_requests")
    stage.assert_gives(stage.table, "score_request_stream")


def test_continuous_ingest_processes_bounded_batches_until_stopped(stage):
    for second in (1, 2):
        stage.deliver("topic_messages", make_messages((second, event(second))))
    schedule = Schedule(stage.schedule.checkpoint, "100 milliseconds")
    (query,) = start_ingest(
        ArchivedTopic(stage.data.messages, max_per_batch=1), stage.table, schedule
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [1, 1]
    finally:
        query.stop()
    assert_same_rows(
        stage.table.read(), [tuple(event(second).values()) for second in (1, 2)]
    )


def test_new_checkpoint_is_rejected_for_populated_table(stage):
    stage.deliver("topic_messages", make_messages((0, event())))
    await_all(start_ingest(stage.topic, stage.table, stage.schedule))
    with pytest.raises(JobError, match="not written from the checkpoint"):
        start_ingest(
            stage.topic, stage.table, Schedule(f"{stage.folder}/other_checkpoint")
        )


def test_failing_query_stops_other_queries_in_job(stage):
    def fail_batch(_batch_df, _batch_no):
        raise OSError("the disk is full")

    stage.deliver("topic_messages", make_messages((0, event())))
    schedule = Schedule(stage.schedule.checkpoint, "1 second")
    (healthy_query,) = start_ingest(stage.topic, stage.table, schedule.part("healthy"))
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all(
            [
                healthy_query,
                for_each_batch(
                    stage.topic.stream(), fail_batch, schedule.part("failing")
                ),
            ]
        )
    assert not healthy_query.isActive


def test_outcome_matching_prunes_log_partitions_when_batch_spans_many_weeks(
    spark, tmp_path
):
    log_table = BatchTable(spark, str(tmp_path))
    for batch_no, step in enumerate((2, 4)):
        columns = (
            "id AS request_id",
            "'s' AS user_session",
            "id * 604800 + 86400 AS event_time_sec",
            "id AS week",
        )
        log_table.write(
            spark.range(0, 160, step).selectExpr(*columns),
            batch_no,
            partition_by="week",
        )
    requests, _ = find_affected_requests(log_table.history(), 1, 3_600)
    assert re.search(
        r"PartitionFilters: \[week#\d+ INSET", get_query_plan(requests, "formatted")
    )
    assert sorted(row.request_id for row in requests.collect()) == list(
        range(0, 160, 4)
    )


def test_retraining_waits_for_min_new_sessions_and_does_not_block_scoring(
    stage, monkeypatch
):
    training_started = Event()
    allow_finish = Event()
    training_row_counts = []

    def blocking_train(sessions, *_):
        training_row_counts.append(sessions.count())
        training_started.set()
        assert allow_finish.wait(120)

    monkeypatch.setattr(serving, "train_and_register", blocking_train)
    sessions = stored_table(stage.source_dir, "labeled_sessions")
    registry = Registry(stage.spark, stage.source_dir)
    closed_sessions = Table(
        stage.spark, f"{stage.folder}/closed.parquet", FEATURE_SCHEMA
    )
    history = stage.data.labeled_sessions
    retrain = partial(
        start_retraining,
        closed_sessions,
        history,
        registry,
        stage.schedule,
        min_new_sessions=5,
    )
    stage.deliver("labeled_sessions", sessions[:10])
    for _ in range(2):
        stage.deliver("closed", sessions[:2])
        await_all(retrain())

    stage.deliver("closed", sessions[:2])
    training_queries = retrain()
    assert training_started.wait(120)
    stage.deliver(
        "scoring_requests", stored_table(stage.source_dir, "scoring_requests")
    )
    scoring_schedule = stage.schedule.part("answering")
    await_all(
        start_scoring_with_latest(
            stage.data.requests.stream(),
            registry,
            stage.batch_table(),
            scoring_schedule,
        )
    )
    allow_finish.set()
    await_all(training_queries)
    stage.assert_gives(stage.table, "score_request_stream")

    stage.deliver("closed", sessions[:2])
    await_all(retrain())
    assert training_row_counts == [16]
