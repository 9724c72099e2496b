"""Tests for tables, batch tables, topics and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter

from shopsignal.errors import JobError, MissingSourceError
from shopsignal.session import overridden, session_settings
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import KafkaTopic
from shopsignal.sources.workspace import (
    Scratch,
    create_literal_df,
    materialize,
    shared_folder,
)
from tests.helpers import assert_same_rows, to_utc_datetime


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replaces_existing_rows(spark, tmp_path, table_format):
    table = Table(spark, f"file://{tmp_path}/table", format=table_format)
    with pytest.raises(MissingSourceError):
        table.read()
    table.append(pairs(spark, ("old", 1)))
    table.overwrite(pairs(spark, ("new", 2)))
    assert_same_rows(table.read(), [("new", 2)])
    assert list(tmp_path.glob(f"table/*.{table_format}"))


def test_overwrite_rejects_paths_with_unrelated_data(spark, tmp_path):
    notes_file = tmp_path / "papers" / "notes.txt"
    other_table = Table(spark, f"{tmp_path}/other")
    notes_file.parent.mkdir()
    notes_file.write_text("keep")
    other_table.overwrite(spark.range(3))
    for path in (notes_file, notes_file.parent, other_table.path, tmp_path):
        with pytest.raises(JobError, match="something other"):
            Table(spark, str(path)).overwrite(pairs(spark, ("new", 2)))
    assert notes_file.read_text() == "keep" and other_table.read().count() == 3

    (tmp_path / "failed_run" / "_temporary").mkdir(parents=True)
    assert_same_rows(
        Table(spark, f"{tmp_path}/failed_run").overwrite(pairs(spark, ("new", 2))),
        [("new", 2)],
    )


def test_overlapping_paths_are_rejected(spark, tmp_path):
    events = Table(spark, f"{tmp_path}/events")
    Table(spark, f"{tmp_path}/events_2").require_apart_from(events)
    for path in (
        f"file:{tmp_path}/events/",
        f"{tmp_path}/events/inner",
        f"{tmp_path}/other/..",
    ):
        with pytest.raises(JobError, match="overlap"):
            Table(spark, path).require_apart_from(events)


def test_batch_table_upserts_and_overwrites_retried_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"])
    table.write(pairs(spark, ("a", 1), ("b", 1)), 0)
    table.write(pairs(spark, ("lost", 9)), 1)
    table.write(pairs(spark, ("b", None), ("c", 2)), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 2)])


def test_batch_table_ignores_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(pairs(spark, ("a", 1)), 0)
    table.write(pairs(spark, ("b", 1)), 1)
    (tmp_path / "batch_no=1/_SUCCESS").unlink()
    assert table.batch_numbers() == [0]
    assert_same_rows(table.read(), [("a", 1)])


def test_append_only_table_writes_exactly_once_and_is_readable_as_plain_parquet(
    spark, tmp_path
):
    rows = [(f"row{batch_no}", batch_no) for batch_no in range(4)]
    for batch_no in (0, 1, 2, 2, 3):
        BatchTable(spark, str(tmp_path)).write(pairs(spark, rows[batch_no]), batch_no)
    assert_same_rows(spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))), rows)
    assert_same_rows(Table(spark, str(tmp_path), "key string, value int").read(), rows)
    with pytest.raises(JobError, match="too late"):
        BatchTable(spark, str(tmp_path)).write(pairs(spark), 0)


def test_compacted_table_drops_superseded_rows_and_accepts_further_batches(
    spark, tmp_path
):
    table = BatchTable(spark, f"{tmp_path}/live", ["key"])
    for batch_no in range(4):
        table.write(
            pairs(spark, ("always", batch_no), (f"once{batch_no}", batch_no)), batch_no
        )
    compacted = BatchTable.found_at(spark, table.path).compact_into(f"{tmp_path}/copy")
    assert compacted.history().count() == 6
    compacted.write(pairs(spark, ("once3", 3)), 3)
    assert_same_rows(
        Table(spark, compacted.path).read(),
        [("always", 2), *((f"once{i}", i) for i in range(4))],
    )


def test_scratch_deletes_intermediate_tables_unless_retained(spark):
    with Scratch(spark) as scratch:
        tables = [scratch.store(spark.range(3)), scratch.store(spark.range(4))]
        table_dirs = [
            Path(table.inputFiles()[0].removeprefix("file:")).parent for table in tables
        ]
        result = scratch.keep(scratch.replace(tables[0], tables[0].union(tables[1])))
        assert [table_dir.exists() for table_dir in table_dirs] == [False, True]
    assert not table_dirs[1].exists() and result.count() == 7


def test_materialize_writes_to_configured_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///work"


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.shopsignal.unset": "set"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.shopsignal.unset", None) is None


def test_only_delta_and_custom_s3_endpoints_require_session_settings():
    assert session_settings() == {}
    settings = session_settings("delta", "http://store.example")
    assert "Delta" in settings["spark.sql.extensions"]
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store.example"


def test_kafka_topic_streams_from_earliest_offset_in_bounded_batches(spark):
    mock_spark = MagicMock()
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    mock_spark.readStream.load.return_value = create_literal_df(
        spark, [(None, b"{}", 2, 7, to_utc_datetime(9))], schema
    )

    assert_same_rows(
        KafkaTopic(mock_spark, "broker.example:9092", "clicks", 500).stream(),
        [(2, 7, to_utc_datetime(9), b"{}")],
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_publish_appends_messages_to_configured_kafka_topic(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        KafkaTopic(spark, "broker.example:9092", "clicks").publish(
            create_literal_df(spark, [("{}",)], "message string")
        )
    sink_options = {"kafka.bootstrap.servers": "broker.example:9092", "topic": "clicks"}
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        **sink_options,
    }
