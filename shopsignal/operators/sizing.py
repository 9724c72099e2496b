"""Scale shuffle partitions with the row count, so per-task memory does not grow with the table."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.session import overridden

TASK_ROWS_SETTING = "spark.shopsignal.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000
_MAX_HOT_KEYS = 500


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def scale_shuffle_partitions(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager:
    """Return a context manager that sizes shuffles for `num_rows`. Only actions run inside it are affected."""
    settings = {
        "spark.sql.shuffle.partitions": str(_get_task_count(spark, num_rows)),
        # AQE would coalesce the partitions again by compressed size, regardless of their size in memory.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, settings if num_rows > rows_per_task(spark) else {})


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)` for keys that are mostly unique.

    Map-side aggregation saves nothing for such keys and holds an entire input split in memory, so the rows are
    repartitioned first. Only hot keys are aggregated map-side. Detecting them takes a scan, so `df` should be
    materialized or cheap to compute. A streaming DataFrame cannot be counted and uses a plain `groupBy`.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    row_limit = rows_per_task(spark)

    def aggregate_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if df.isStreaming or (num_rows := df.count()) <= row_limit:
        return aggregate_by_keys(df)
    top_keys = F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {8 * _MAX_HOT_KEYS})")
    hot_keys = [
        key
        for key, count in df.select(key_hash.alias("key")).agg(top_keys).first()[0]
        if count > row_limit
    ]
    small_groups = aggregate_by_keys(
        df.filter(~key_hash.isin(hot_keys)).repartition(
            _get_task_count(spark, num_rows), *keys
        )
    )
    return (
        small_groups.union(aggregate_by_keys(df.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else small_groups
    )


def _get_task_count(spark: SparkSession, num_rows: int) -> int:
    return max(
        math.ceil(num_rows / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
