"""Split ordered groups into blocks that tasks can process independently.

A block is a contiguous range of a group's rows, and block numbers increase with the group's sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.operators.lookup import lookup_join
from shopsignal.sources.workspace import materialize

BLOCK = "block_no"
POSITION = "_position"


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `block_no` by range partitioning, so blocks are similar in size regardless of the value distribution.

    Range boundaries are sampled and differ between evaluations: materialize the result if more than
    one branch of a plan reads it.
    """
    return df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())


def number_rows(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based `row_no` and the `group_rows` count within each group. `order_by` must have no ties."""
    sorted_df = assign_range_blocks(df, *keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_rows_by_position(with_position(sorted_df), keys)


def with_position(df: DataFrame) -> DataFrame:
    """Record the row order in a column. Each block must be contiguous and sorted within one partition."""
    return df.withColumn(POSITION, F.monotonically_increasing_id())


def number_rows_by_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number rows like `number_rows`, using the order recorded by `with_position`.

    Only block sizes are shuffled; a row's number is its position in its block plus the sizes of preceding blocks.
    """
    materialized_df = materialize(df)
    block_stats = materialized_df.groupBy(*keys, BLOCK).agg(
        F.max(POSITION).alias("last"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*keys)
    offsets = block_stats.select(
        *keys,
        BLOCK,
        (F.sum("size").over(group_window.orderBy(BLOCK)) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
    )
    return (
        lookup_join(materialized_df, materialize(offsets), [*keys, BLOCK])
        .withColumn("row_no", F.col(POSITION) + F.col("_shift"))
        .drop(BLOCK, POSITION, "_shift")
    )


def assign_fixed_size_blocks(
    df: DataFrame, keys: Sequence[str], order_by: str, block_size: int
) -> DataFrame:
    """Add `block_no` for blocks of `block_size` rows, deterministically across clusters and reruns."""
    numbered_df = number_rows(df, keys, order_by)
    return numbered_df.withColumn(
        BLOCK, F.floor((F.col("row_no") - 1) / block_size)
    ).drop("row_no", "group_rows")
