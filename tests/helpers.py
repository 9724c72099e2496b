"""Helpers for building test tables, comparing results, and computing expected results with DuckDB."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from shopsignal import schemas
from shopsignal.sqltext import load_sql

# 2019-11-01 00:00:00 UTC
NOVEMBER_START_EPOCH = 1_572_566_400

_TABLE_SCHEMAS = {
    "events_raw": schemas.EVENT_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "export_lines": schemas.LINE_SCHEMA,
    "labeled_sessions": schemas.FEATURE_SCHEMA,
    "scoring_requests": schemas.REQUEST_SCHEMA,
    "scored_sessions": schemas.SCORE_SCHEMA,
    "model_runs": schemas.RUN_SCHEMA,
    "forest_nodes": schemas.NODE_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_dataset_path(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the standard table `name`. Missing values are null."""
    fields = (field.split() for field in _TABLE_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema((column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in fields),
    )


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given standard tables to `data_dir` as Parquet, and return its path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def stored_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def event(second: int = 0, event_type: str | None = "view", **overrides) -> dict:
    """Build an event `second` seconds into November, applying `overrides` to the default values."""
    defaults = (
        format_timestamp(NOVEMBER_START_EPOCH + second),
        event_type,
        1,
        "c",
        1,
        "s",
        1.0,
    )
    return dict(zip(schemas.EVENT_COLUMNS, defaults)) | overrides


def evaluate(
    spark: SparkSession, expression: Callable[[Column], Column], values: list
) -> list:
    """Evaluate a column expression on each value and collect the results."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(expression(df.value)).collect()]


def run_sql_query(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL query `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(load_sql(name)).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order.

    Doubles are compared with a tolerance to allow for summation order, and NaN equals NaN.
    """
    actual = _to_tuples(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by brute force over every pair of a positive and a negative example."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def isotonic_fit(positives, negatives) -> list[float]:
    """Return isotonic regression rates for counts sorted by score, using the max-min formula over all intervals."""
    cum_positives = np.cumsum([0, *positives])
    cum_totals = np.cumsum([0, *np.add(positives, negatives)])
    return [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_totals[i + 1 :] - cum_totals[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(positives))
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and return its `rows_read` from files and `rows_shuffled`, as reported by Spark task metrics."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # In a long-running session, Spark quickly evicts skipped stages from its status store.
        if (
            stage_info := spark.sparkContext.statusTracker().getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
    assert metrics["rows_read"] > 0
    return metrics


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def format_timestamp(seconds: int) -> str:
    return f"{to_utc_datetime(seconds):%Y-%m-%d %H:%M:%S} UTC"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    doubles = [
        (math.isnan(value), np.nan_to_num(value))
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, timestamps, doubles


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
