"""Test that every query fully expressible in SQL returns exactly the same result as its reference SQL."""

import pytest

from shopsignal.catalog import all_queries
from shopsignal.operators.lookup import BROADCAST_LIMIT_SETTING
from shopsignal.session import overridden
from shopsignal.sqltext import sql_files
from tests.helpers import assert_same_table, get_dataset_path, run_sql_query

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]

# Force the query plans used for large tables: no broadcasts, and no shuffles coalesced to a single partition.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, name):
    data_dir = get_dataset_path("sf0.001")
    assert_same_table(QUERIES[name](spark, data_dir), run_sql_query(name, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data_with_large_table_plans(spark, rough_dir, name):
    expected = run_sql_query(name, rough_dir)
    assert expected.num_rows > 0
    with overridden(spark, LARGE_DATA_CONF):
        assert_same_table(QUERIES[name](spark, rough_dir), expected)
