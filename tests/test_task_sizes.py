"""Tests that larger inputs increase the number of tasks rather than the rows per task."""

import math
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.catalog import all_queries
from shopsignal.operators.events import distinct_events
from shopsignal.operators.lookup import salted_join
from shopsignal.operators.sizing import TASK_ROWS_SETTING
from shopsignal.reports import products
from shopsignal.session import overridden
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    event,
    frame,
    get_query_plan,
    run_sql_query,
)


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_deduplication_partition_size_is_bounded_as_input_grows(spark, size):
    events = frame(spark, "events_raw", [event(second) for second in range(size)])
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        distinct_df = distinct_events(events)
    assert get_max_partition_rows(distinct_df) <= 300
    _, pre_shuffle_plan = get_query_plan(distinct_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_heavily_duplicated_events_are_aggregated_before_shuffle(spark):
    unique_events = [event(second) for second in range(500)]
    duplicate_events = [
        {},
        {},
        *(event(price=price) for price in (math.nan, -math.nan, 0.0, -0.0)),
    ] * 150
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        distinct_df = distinct_events(
            frame(spark, "events_raw", unique_events + duplicate_events)
        )
    expected = [(1.0, 1)] * 500 + [(None, 300), (math.nan, 300), (0.0, 300)]
    assert_same_rows(distinct_df.select("price", "copies"), expected)
    assert "partial_count" in get_query_plan(distinct_df).split("Exchange")[-1]


@pytest.mark.parametrize(("sessions", "length"), [(300, 20), (1, 340)])
def test_co_viewed_pairs_are_spread_across_partitions_even_for_one_session(
    spark, sessions, length
):
    product_ids = range(sessions * length)
    views = [
        event(10 * i, product_id=i, user_session=str(i // length)) for i in product_ids
    ]
    max_partition_rows = []

    def salted_join_spy(*args) -> DataFrame:
        pairs = salted_join(*args)
        max_partition_rows.append(get_max_partition_rows(pairs))
        return pairs

    with overridden(spark, {TASK_ROWS_SETTING: "1000"}), patch.object(
        products, "salted_join", salted_join_spy
    ):
        result = products.find_co_viewed_products(
            frame(spark, "events_raw", views), top=1
        )
    assert max(max_partition_rows) <= sessions * length**2 / 10
    assert_same_rows(
        result,
        [(i, 1, i - i % length + (i % length == 0), 1, 1, 1, 1.0) for i in product_ids],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "name",
    [
        "deduplicate_replayed_events",
        "session_features_replay_safe",
        "products_viewed_together",
    ],
)
def test_small_task_size_does_not_change_results(spark, rough_dir, name):
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        assert_same_table(
            all_queries()[name](spark, rough_dir), run_sql_query(name, rough_dir)
        )
