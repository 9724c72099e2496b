"""Exact order statistics and ROC AUC.

These operators work on counts per distinct value, so ties add no cost. The counts are range-partitioned
into blocks, so no group is sorted by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import as_column
from shopsignal.operators.blocks import BLOCK, assign_range_blocks
from shopsignal.operators.scan import Scan, Span, scan_groups
from shopsignal.sources.workspace import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its rank range in ascending order.

    `value_rows` is the value's row count, `last_rank` is the highest rank among those rows, and `ranked_rows`
    is the number of ranked rows in the group. Nulls are counted in their own row but are not ranked.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"))
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("value_rows"))
    return scan_groups(
        materialize(assign_range_blocks(counts, *keys, value_col)),
        keys,
        value_col,
        F.col(BLOCK),
        last_rank=Scan(F.sum, non_null_count),
        ranked_rows=Scan(F.sum, non_null_count, Span.WHOLE),
    ).drop(BLOCK)


def contains_quantile(numerator: int, denominator: int) -> Column:
    """Return whether a `rank_values` row covers rank ceil(n * numerator / denominator) of its group's n ranks."""
    target = F.col("ranked_rows") * numerator
    previous_rank = F.col("last_rank") - F.col("value_rows")
    return (previous_rank * denominator < target) & (
        target <= F.col("last_rank") * denominator
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Return an aggregate that selects an exact quantile, without interpolation, from `rank_values` output."""
    return F.max(F.when(contains_quantile(numerator, denominator), F.col(value_col)))


def label_counts() -> list[Column]:
    """Return the `positives` and `negatives` aggregates, which count rows with label 1 and label 0."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def score_counts(
    df: DataFrame, keys: Sequence[str], score: Column | str = "score"
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`."""
    return df.groupBy(*keys, as_column(score).alias("score")).agg(*label_counts())


def compute_roc_auc(
    counts: DataFrame, keys: Sequence[str], **sum_cols: Column
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `roc_auc` for each group in `score_counts` output.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half; it is null if there are no pairs. `sum_cols` are additional columns to sum in the same pass.
    """
    blocked_df = assign_range_blocks(counts.withColumns(sum_cols), *keys, "score")
    block_totals = merge_score_ranges(
        with_tied_wins(blocked_df), [*keys, BLOCK], "score", list(sum_cols)
    )
    return with_roc_auc(merge_score_ranges(block_totals, keys, BLOCK, list(sum_cols)))


def with_tied_wins(counts: DataFrame) -> DataFrame:
    """Add `wins`, counting each tied (positive, negative) pair within a row as half a win."""
    return counts.withColumn("wins", F.col("positives") * (F.col("negatives") / 2))


def merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's score ranges, adding a win for each positive paired with a negative in a lower range."""
    lower_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("negatives")
    return (
        ranges.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * lower_negatives
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "wins", *sum_cols)
            )
        )
    )


def with_roc_auc(totals: DataFrame) -> DataFrame:
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.withColumn("roc_auc", F.try_divide("wins", num_pairs)).drop("wins")
