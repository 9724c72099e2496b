"""Tests for replaying CSV exports as messages. The malformed lines are synthetic test data."""

import gzip
import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.errors import BadExportError, MissingSourceError
from shopsignal.functions.csv_cells import (
    parse_decimal,
    parse_integer,
    split_cells,
    unquote,
)
from shopsignal.ingest.messages import decode_messages
from shopsignal.ingest.queries import replay_export_to_topic
from shopsignal.ingest.replay import replay_export, parse_and_quarantine_lines
from shopsignal.schemas import EVENT_COLUMNS
from shopsignal.session import overridden
from shopsignal.sources import workspace
from shopsignal.sources.exports import ExportFiles, LineTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import MessageFolder
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    evaluate,
    frame,
    run_sql_query,
)
from tests.rough_shop import format_csv_line


def cells(line):
    return F.transform(split_cells(line), unquote)


def export(spark, *lines, name="a.csv"):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
    return LineTable(frame(spark, "export_lines", rows))


def read_published_messages(topic_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in topic_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=6), min_size=2, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_cells(spark, records):
    assert (
        evaluate(spark, cells, [format_csv_line(record) for record in records])
        == records
    )


def test_malformed_quoting_is_rejected_and_long_cells_are_not_truncated(spark):
    long_cell = 'a,"' * 200_000
    lines = [
        '"open,1',
        'a"b,1',
        '"a"b,1',
        ' "a",1',
        '"',
        format_csv_line([long_cell, ""]),
    ]
    assert evaluate(spark, cells, lines) == [None] * 5 + [[long_cell, ""]]


def test_parses_numeric_cells(spark):
    integers = {
        " +7 ": 7,
        "-0012": -12,
        "12.0": None,
        "1e2": None,
        "\t7": None,
        "٣": None,
        str(2**63): None,
    }
    assert evaluate(spark, parse_integer, list(integers)) == list(integers.values())
    decimals = {
        " 1. ": 1.0,
        "-.5E1": -5.0,
        "1,5": None,
        "1d": None,
        "Infinity": None,
        "nan": None,
        ".": None,
    }
    assert evaluate(spark, parse_decimal, list(decimals)) == list(decimals.values())


def test_message_round_trip_preserves_typed_values(spark, rough_dir):
    replayed = replay_export_to_topic(spark, rough_dir)
    expected = run_sql_query("exported_events", rough_dir)
    assert_same_table(replayed.select(*EVENT_COLUMNS), expected)

    rows = replayed.collect()
    assert any(math.isnan(row.price) for row in rows)
    for row in rows:
        message = json.loads(row.message)
        assert tuple(message) == EVENT_COLUMNS
        assert_same_rows(
            [tuple(message.values())], [tuple(row[name] for name in EVENT_COLUMNS)]
        )
    decoded = decode_messages(
        replayed.select(F.col("message").cast("binary").alias("payload"))
    )
    assert_same_table(decoded.select(*EVENT_COLUMNS), expected)


def test_replay_quarantines_invalid_lines_and_publishes_valid_lines(spark, tmp_path):
    rejects = Table(spark, f"{tmp_path}/rejects")
    lines = export(spark, "price,brand,user_id", ",x,", "2.5,x,12.0", "1e999")
    replay_export(lines, MessageFolder(spark, f"{tmp_path}/topic"), rejects)

    defaults = dict.fromkeys(EVENT_COLUMNS, "") | {"product_id": None, "user_id": None}
    messages = sorted(
        read_published_messages(tmp_path / "topic"),
        key=lambda message: message["price"],
    )
    assert messages == [defaults | {"price": 0.0}, defaults | {"price": math.inf}]
    assert_same_rows(rejects.read(), [("a.csv", 3, "bad_user_id", "2.5,x,12.0")])


def test_strict_replay_fails_on_invalid_number_without_publishing(spark, tmp_path):
    topic = MessageFolder(spark, f"{tmp_path}/topic")
    rejects = Table(spark, f"{tmp_path}/rejects")
    with pytest.raises(BadExportError, match="bad_price in a.csv, line 3"):
        replay_export(export(spark, "price", "1", "abc"), topic, rejects, strict=True)
    assert read_published_messages(tmp_path / "topic") == []


def test_parsing_uses_per_file_headers_across_input_splits(spark, tmp_path):
    large_file_lines = [
        "﻿user_id,price",
        *(f"{line_no},0.5" for line_no in range(2, 3_001)),
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(large_file_lines).encode())
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"price,user_id\n\n0.5,3\n"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        valid_df = parse_and_quarantine_lines(
            ExportFiles(spark, f"{tmp_path}/*.csv*"),
            Table(spark, f"{tmp_path}/rejects"),
        )
        expected = [(line_no, line_no, 0.5) for line_no in (3, *range(2, 3_001))]
        assert_same_rows(valid_df.select("line_no", "user_id", "price"), expected)


def test_missing_or_empty_export_raises(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(MissingSourceError):
            ExportFiles(spark, str(path))


def test_replay_overwrites_rejects_only_for_replayed_files(spark, tmp_path):
    rejects = Table(spark, f"{tmp_path}/rejects")
    for name, cell in (
        ("a.csv", "x"),
        ("b.csv", "y"),
        ("clean.csv", "1"),
        ("b.csv", "y"),
    ):
        parse_and_quarantine_lines(
            export(spark, "price", cell, name=name), rejects, strict=name == "clean.csv"
        )
    assert_same_rows(
        rejects.read().select("file_name", "line_text"),
        [("a.csv", "x"), ("b.csv", "y")],
    )
    parse_and_quarantine_lines(export(spark, "price", "2", name="a.csv"), rejects)
    assert_same_rows(rejects.read().select("file_name", "line_text"), [("b.csv", "y")])


def test_replay_materializes_input_lines_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/work")
    (tmp_path / "a.csv").write_text("\n".join(["user_id", *map(str, range(999))]))
    topic = MessageFolder(spark, f"{tmp_path}/topic")
    rejects = Table(spark, f"{tmp_path}/rejects")
    replay_export(ExportFiles(spark, f"{tmp_path}/a.csv"), topic, rejects)
    assert len(read_published_messages(tmp_path / "topic")) == 999
    # The 1,000 input lines, plus one row for the file's header and one for its single block.
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("work/**/*.parquet")
        )
        == 1_002
    )
