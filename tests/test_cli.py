"""End-to-end tests for the CLI commands."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopsignal.catalog import all_queries
from shopsignal.cli import commands
from shopsignal.cli.commands import COMMANDS
from shopsignal.cli.main import main
from shopsignal.cli.options import PATH_OPTIONS
from shopsignal.model.registry import Registry
from shopsignal.sources.tables import Table
from tests.helpers import assert_same_table, run_sql_query, stored_table


def shopsignal(command: str) -> int:
    return main(shlex.split(command))


@pytest.fixture
def export_dir(shop_dir, tmp_path) -> Path:
    """Write the shop dataset's export lines to CSV files and return their directory."""
    csv_dir = tmp_path / "export"
    csv_dir.mkdir()
    for file_name, lines in (
        stored_table(shop_dir, "export_lines")
        .sort_by("line_no")
        .to_pandas()
        .groupby("file_name")
    ):
        (csv_dir / file_name).write_text(
            "\n".join(lines["line_text"]), encoding="utf-8"
        )
    return csv_dir


def test_csv_to_prediction_end_to_end(spark, shop_dir, export_dir, tmp_path, capsys):
    topic, events, features, registry = (
        f"--{name} {tmp_path}/{name}"
        for name in ("topic", "events", "features", "registry")
    )
    request_args = "--view-count 5 --cart-count 1 --total-session-value 245.5 --session-duration-seconds"
    for command in (
        f"replay --export {export_dir} {topic} --rejects {tmp_path}/rejects",
        f"ingest {topic} {events} --checkpoint {tmp_path}/progress --max-per-batch 4",
        f"features {events} {features}",
        f"validate {features}",
        f"train {features} {registry} --num-trees 4 --max-depth 3",
        f"predict {registry} {request_args} 320",
    ):
        assert shopsignal(command) == 0

    prediction = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert prediction["model_version"] == 1 and prediction["predicted_purchase"] == (
        prediction["probability"] > 0.5
    )
    assert Registry(spark, f"{tmp_path}/registry").latest().num_trees == 4
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/features"),
        run_sql_query("export_to_features_end_to_end", shop_dir),
    )
    assert shopsignal(f"predict {registry} {request_args} nan") == 1


@pytest.fixture
def run_on_rough_shop(spark, rough_dir, tmp_path):
    """Return a command runner that reads inputs from rough_dir and sets other paths to tmp_path/<option name>."""
    input_tables = {
        "events": "events_raw",
        "requests": "scoring_requests",
        "topic": "topic_messages",
    }
    paths = {name: f"{tmp_path}/{name}" for name in PATH_OPTIONS} | {
        "registry": rough_dir
    }
    paths |= {
        name: f"{rough_dir}/{table}.parquet" for name, table in input_tables.items()
    }

    def run_command(command: str) -> None:
        options = COMMANDS[getattr(commands, command.split()[0].replace("-", "_"))]
        assert (
            shopsignal(
                command
                + "".join(
                    f" --{name} {paths[name]}" for name in options if name in paths
                )
            )
            == 0
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("score", "output", "score_requests_latest_model"),
        ("score-sessions", "output", "score_sessions_latest_model"),
        ("score-stream", "output", "score_request_stream"),
        ("deduplicate", "output", "deduplicate_replayed_events"),
        ("close-sessions --archived --final", "closed", "stream_closed_sessions"),
        ("score-stream-latest", "output", "score_request_stream"),
        ("ingest-distinct --archived", "output", "stream_deduplicate_events"),
        ("live-features --archived", "output", "stream_session_features"),
        ("live-scores --archived", "output", "stream_live_session_scores"),
        ("cart-alerts --archived --final", "output", "stream_cart_abandonment"),
        ("hourly-traffic --archived", "output", "stream_traffic_windows"),
        ("trending", "output", "stream_trending_products"),
        ("match-outcomes", "output", "stream_request_outcomes"),
    ],
)
def test_command_output_matches_sql(
    spark, run_on_rough_shop, rough_dir, tmp_path, command, table, statement
):
    run_on_rough_shop(command)
    assert_same_table(
        Table(spark, f"{tmp_path}/{table}").read(), run_sql_query(statement, rough_dir)
    )


@pytest.fixture
def topic_in_two_batches(rough_dir, tmp_path) -> str:
    messages = stored_table(rough_dir, "topic_messages")
    (tmp_path / "topic").mkdir()
    for batch_no, batch in enumerate(
        (messages[: len(messages) // 2], messages[len(messages) // 2 :])
    ):
        pq.write_table(batch, tmp_path / f"topic/{batch_no}.parquet")
    return f"--topic {tmp_path}/topic --archived --checkpoint {tmp_path}/progress --max-per-batch 1"


def test_feature_job_reads_deduplicated_events(
    spark, topic_in_two_batches, rough_dir, tmp_path
):
    assert (
        shopsignal(f"ingest-distinct {topic_in_two_batches} --output {tmp_path}/events")
        == 0
    )
    assert (
        shopsignal(
            f"features --events {tmp_path}/events --features {tmp_path}/features"
        )
        == 0
    )
    pq.write_table(
        run_sql_query("stream_deduplicate_events", rough_dir),
        tmp_path / "events_raw.parquet",
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/features"),
        run_sql_query("session_features", str(tmp_path)),
    )


def test_validation_and_training_read_live_features(
    spark, topic_in_two_batches, rough_dir, tmp_path, capsys
):
    assert (
        shopsignal(f"live-features {topic_in_two_batches} --output {tmp_path}/live")
        == 0
    )
    assert shopsignal(f"validate --features {tmp_path}/live") == 0
    assert (
        f"{run_sql_query('stream_session_features', rough_dir).num_rows}|"
        in capsys.readouterr().out
    )
    assert (
        shopsignal(
            f"train --features {tmp_path}/live --registry {tmp_path}/models --experiment live"
        )
        == 0
    )
    assert Registry(spark, f"{tmp_path}/models").latest().experiment_name == "live"


def test_training_reads_merged_features(spark, rough_dir, tmp_path):
    for batch_no in range(2):
        merge_args = f"--events {rough_dir}/events_raw.parquet --output {tmp_path}/merged --batch-no {batch_no}"
        assert shopsignal(f"merge-features {merge_args}") == 0
    assert (
        Table(spark, f"{tmp_path}/merged").read().count()
        == run_sql_query("session_features", rough_dir).num_rows
    )
    assert (
        shopsignal(
            f"train --features {tmp_path}/merged --registry {tmp_path}/models --num-trees 2"
        )
        == 0
    )


@pytest.mark.parametrize(
    "place", ["deeper/down/events.parquet", "other_columns.parquet", "damaged.parquet"]
)
def test_unreadable_events_leave_feature_table_unchanged(
    spark, rough_dir, tmp_path, place
):
    base_command = f"features --features {tmp_path}/features --events"
    assert shopsignal(f"{base_command} {rough_dir}/events_raw.parquet") == 0
    file_path = tmp_path / "events" / place
    file_path.parent.mkdir(parents=True)
    pq.write_table(
        stored_table(rough_dir, "model_runs" if "other" in place else "events_raw"),
        file_path,
    )
    if "damaged" in place:
        file_path.write_bytes(file_path.read_bytes()[:100])
    assert shopsignal(f"{base_command} {tmp_path}/events") == 1
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/features"),
        run_sql_query("session_features", rough_dir),
    )


def test_query_result_is_saved_to_new_table(spark, rough_dir, tmp_path):
    assert (
        shopsignal(
            f"run --query score_calibration --data {rough_dir} --save-to {tmp_path}/result"
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql_query("score_calibration", rough_dir),
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "replay --export {0}/absent --topic {0}/topic --rejects {0}/rejects",
            "there is no export",
        ),
        (
            "replay --export {0}/rejects/export --topic {0}/topic --rejects {0}/rejects",
            "overlap",
        ),
        ("features --events {0}/absent --features {0}/features", "there is no table"),
        (
            "score-sessions --events {0}/events --registry {0}/empty --output {0}/scores",
            "no version",
        ),
        (
            "live-features --topic {0}/t --checkpoint {0}/c --output {0}/o --format orc",
            "not as orc",
        ),
        (
            "cart-alerts --topic {0}/t --archived --checkpoint {0}/c --output {0}/o",
            "give --partitions",
        ),
    ],
)
def test_failed_command_reports_error_and_writes_no_files(
    spark, tmp_path, capsys, command, message
):
    assert shopsignal(command.format(tmp_path)) == 1
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_queries_command_lists_every_query_with_description():
    command = [sys.executable, "-m", "shopsignal", "queries"]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    descriptions = dict(line.split(maxsplit=1) for line in result.stdout.splitlines())
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in readme] == []
