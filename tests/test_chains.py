"""Tests for multi-job pipelines and the restart and model swap simulations."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopsignal.errors import EmptyTableError
from shopsignal.model.registry import Registry
from shopsignal.plans import queries
from shopsignal.plans.chains import features_train_validate, retrain_and_score
from shopsignal.plans.drills import simulate_restart
from shopsignal.sources.tables import DataFolder, Table
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    event,
    frame,
    pairwise_auc,
    run_sql_query,
    stored_table,
    to_utc_datetime,
    write_tables,
)


def test_batch_pipeline_summarizes_each_stage(spark, shop_dir):
    (summary,) = queries.batch_features_train_validate(spark, shop_dir).collect()
    labels = run_sql_query("session_features", shop_dir)["label"].to_pylist()
    assert summary[:3] == (len(labels), labels.count(0), labels.count(1))
    assert summary.train_rows + summary.test_rows == len(labels)
    assert summary.test_rows / len(labels) == pytest.approx(0.2, abs=0.02)
    assert (summary.num_trees, summary.max_depth, summary.model_version) == (20, 5, 1)
    assert summary.roc_auc > 0.85


def test_batch_pipeline_without_sessions_fails_before_training(spark, tmp_path):
    events = DataFolder(
        spark, write_tables(tmp_path, events_raw=[event(user_session="")])
    ).events
    registry = Registry(spark, f"{tmp_path}/registry")
    with pytest.raises(EmptyTableError):
        features_train_validate(events, Table(spark, f"{tmp_path}/features"), registry)
    assert registry.runs().isEmpty()


def test_retrained_model_gets_next_version_and_scores_identically_after_save(
    spark, rough_dir, tmp_path
):
    data = DataFolder(spark, rough_dir)
    registry = Registry(spark, rough_dir).fork(f"{tmp_path}/registry")
    predictions = retrain_and_score(
        data.labeled_sessions.read(), registry, data.requests.read()
    ).toPandas()
    baseline = run_sql_query("score_requests_latest_model", rough_dir).to_pandas()

    assert set(predictions["model_version"]) == {baseline["model_version"].max() + 1}
    expected_validity = dict(
        zip(baseline["request_id"], baseline["probability"].notna())
    )
    assert sorted(zip(predictions["request_id"], predictions["is_valid"])) == sorted(
        expected_validity.items()
    )
    assert predictions["probability"].equals(predictions["probability_before_save"])
    assert predictions["predicted_purchase"].notna().equals(predictions["is_valid"])
    other_runs = registry.runs().where(f"run_id != {registry.latest().run_id}")
    assert_same_table(other_runs, stored_table(rough_dir, "model_runs"))


def test_topic_pipeline_deduplicates_events_and_registers_next_version(
    spark, rough_dir, tmp_path
):
    result = queries.topic_to_registered_model(spark, rough_dir).toArrow()
    events = pa.concat_tables(
        [
            stored_table(rough_dir, "events_raw"),
            run_sql_query("ingest_topic_stream", rough_dir),
        ]
    )
    pq.write_table(events, tmp_path / "events_raw.parquet")
    sessions = run_sql_query(
        "session_features_replay_safe", str(tmp_path)
    ).drop_columns("repeats_dropped")
    valid_sessions = sessions.filter(pc.is_finite(sessions["total_session_value"]))
    assert_same_table(result.select(valid_sessions.column_names), valid_sessions)

    test_df = result.to_pandas().query("split_name == 'test'")
    ((experiment, version, auc),) = set(
        zip(test_df["experiment_name"], test_df["model_version"], test_df["roc_auc"])
    )
    assert (experiment, version) == ("ecommerce_purchase_prediction", 11)
    assert auc == pytest.approx(pairwise_auc(test_df["probability"], test_df["label"]))


def test_ingest_resumes_from_checkpoint_after_restart(spark, rough_dir):
    ingested = queries.ingest_restart_after_stop(spark, rough_dir).toArrow()
    events = ingested.drop_columns("run_no")
    assert_same_table(
        events, run_sql_query("decoded_messages", rough_dir).select(events.column_names)
    )
    sorted_df = ingested.sort_by("msg_offset").to_pandas()
    assert set(sorted_df["run_no"]) == {1, 2}
    assert sorted_df.groupby("msg_partition")["run_no"].is_monotonic_increasing.all()


def test_restart_splits_two_messages_with_same_offset_across_runs(spark, tmp_path):
    rows = [
        {"msg_partition": partition, "msg_offset": 5, "broker_time": to_utc_datetime(0)}
        for partition in (0, 1)
    ]
    ingested = simulate_restart(frame(spark, "topic_messages", rows), str(tmp_path))
    assert_same_rows(ingested.select("msg_partition", "run_no"), [(0, 1), (1, 2)])


def test_model_swap_scores_each_request_once_with_non_decreasing_versions(
    spark, rough_dir
):
    predictions = (
        queries.stream_retrain_and_swap_model(spark, rough_dir)
        .toArrow()
        .sort_by("received_at")
    )
    baseline = run_sql_query("score_request_stream", rough_dir).sort_by("received_at")
    assert_same_table(
        predictions.select(["request_id"]), baseline.select(["request_id"])
    )

    versions = predictions["model_version"].to_pylist()
    assert versions == sorted(versions) and set(versions) == {10, 11}
    assert_same_table(predictions[: versions.count(10)], baseline[: versions.count(10)])
    assert predictions["probability"].null_count == baseline["probability"].null_count
