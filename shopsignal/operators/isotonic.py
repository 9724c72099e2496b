"""Distributed isotonic regression of a rate on a score, for many groups of any size at once.

The pool adjacent violators algorithm gives the same fit regardless of merge order, so each block is
pooled in its own task and the few remaining pools are merged by tree reduction. (MLlib's estimator fits one
group at a time and runs its final pass in a single process.)
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.blocks import BLOCK, assign_fixed_size_blocks
from shopsignal.operators.scan import Scan, scan_groups
from shopsignal.sources.workspace import Scratch


def fit_isotonic_rates(
    counts: DataFrame, key: str, block_rows: int = 250_000, fan_in: int = 64
) -> DataFrame:
    """Add `fitted_rate`, the non-decreasing least-squares fit of the label, to the output of `score_counts`."""
    blocked_df = assign_fixed_size_blocks(counts, [key], "score", block_rows)
    with Scratch(counts.sparkSession) as scratch:
        pools = scratch.store(
            _pool_blocks(
                blocked_df.select(key, BLOCK, "score", "positives", "negatives"), key
            )
        )
        while not pools.where(F.col(BLOCK) > 0).isEmpty():
            pools = scratch.replace(
                pools,
                _pool_blocks(
                    pools.withColumn(BLOCK, F.floor(F.col(BLOCK) / fan_in)), key
                ),
            )
        scratch.keep(pools)

    # Each pool is keyed by its lowest score. Rates are non-decreasing, so a running maximum forward-fills them.
    rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    joined_df = blocked_df.join(
        pools.select(key, "score", rate.alias("fitted_rate")), [key, "score"], "left"
    )
    return scan_groups(
        joined_df, [key], "score", F.col(BLOCK), fitted_rate=Scan(F.max, "fitted_rate")
    ).drop(BLOCK)


def _pool_blocks(pools: DataFrame, key: str) -> DataFrame:
    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        stack = []
        for start, (num_pos, num_neg) in enumerate(
            zip(pdf["positives"].tolist(), pdf["negatives"].tolist())
        ):
            while stack and stack[-1][1] * num_neg >= num_pos * stack[-1][2]:
                start, prev_pos, prev_neg = stack.pop()
                num_pos = num_pos + prev_pos
                num_neg = num_neg + prev_neg
            stack.append((start, num_pos, num_neg))
        starts, positives, negatives = map(list, zip(*stack))
        return pdf.iloc[starts].assign(positives=positives, negatives=negatives)

    return pools.groupBy(key, BLOCK).applyInPandas(
        pool_adjacent_violators, pools.schema
    )
