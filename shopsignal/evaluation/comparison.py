"""Statistical comparison of model runs: bootstrap confidence intervals and paired metrics."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.evaluation.ranking import RUN_KEY, filter_evaluable_rows
from shopsignal.model.forest import predicted_purchase
from shopsignal.operators.blocks import BLOCK, assign_fixed_size_blocks
from shopsignal.operators.ranks import (
    label_counts,
    merge_score_ranges,
    compute_roc_auc,
    score_counts,
    with_roc_auc,
)

_RESAMPLE_SCHEMA = f"run_id bigint, {BLOCK} bigint, resample int, positives bigint, negatives bigint, wins double"
_ORIGINAL_SAMPLE_ID = 0


def bootstrap_auc(
    scored: DataFrame,
    num_resamples: int = 200,
    seed: int = 42,
    block_rows: int = 100_000,
) -> DataFrame:
    """Compute each run's ROC AUC with a 95% bootstrap confidence interval. Runs missing a class are omitted.

    Uses the Poisson bootstrap: each row appears Poisson(1) times in a resample, so k tied rows need one
    Poisson(k) draw, and blocks of scores are resampled independently. Each block emits three aggregates
    per resample, so resampled rows are never shuffled.
    """

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        run_id = int(block["run_id"].iat[0])
        block_id = int(block[BLOCK].iat[0])
        rng = np.random.default_rng([seed, run_id % 2**64, block_id])
        observed = block.sort_values("score")[["positives", "negatives"]].to_numpy().T
        summaries = []
        for resample_id in range(num_resamples + 1):
            positives, negatives = (
                observed
                if resample_id == _ORIGINAL_SAMPLE_ID
                else rng.poisson(observed)
            )
            u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
            summaries.append(
                (
                    run_id,
                    block_id,
                    resample_id,
                    positives.sum(),
                    negatives.sum(),
                    u_statistic,
                )
            )
        return pd.DataFrame(summaries)

    blocks = assign_fixed_size_blocks(
        score_counts(filter_evaluable_rows(scored), RUN_KEY),
        RUN_KEY,
        "score",
        block_rows,
    )
    summaries = blocks.groupBy(*RUN_KEY, BLOCK).applyInPandas(
        resample_block, _RESAMPLE_SCHEMA
    )
    auc_by_resample = with_roc_auc(
        merge_score_ranges(summaries, [*RUN_KEY, "resample"], BLOCK)
    )
    is_observed = F.col("resample") == _ORIGINAL_SAMPLE_ID
    resampled_auc = F.when(~is_observed, F.col("roc_auc"))
    return (
        auc_by_resample.groupBy(*RUN_KEY)
        .agg(
            *(
                F.max(F.when(is_observed, F.col(name))).alias(name)
                for name in ("positives", "negatives", "roc_auc")
            ),
            F.percentile(resampled_auc, 0.025).alias("auc_low"),
            F.percentile(resampled_auc, 0.975).alias("auc_high"),
        )
        .where(F.isnotnull("roc_auc"))
    )


def compare_runs_pairwise(scored: DataFrame) -> DataFrame:
    """Compare each pair of runs on the sessions that both scored.

    To avoid a self-join, each session is tagged with a `panel` array listing the runs that scored it
    and whether each was correct. Scores are counted per `panel`, and only those counts are exploded across
    its other runs. A session has one row per run, so the array size is bounded by the runs in the registry.
    """
    is_correct = (predicted_purchase(F.col("score")) == F.col("label")).alias(
        "is_right"
    )
    run_result = F.struct("run_id", is_correct).alias("verdict")
    panel_counts = (
        filter_evaluable_rows(scored)
        .groupBy("user_session", "label")
        .agg(
            F.sort_array(F.collect_list(F.struct(run_result, "score"))).alias("entries")
        )
        .where(F.size("entries") > 1)
        .select("label", F.col("entries.verdict").alias("panel"), F.inline("entries"))
        .groupBy("panel", "verdict", "score")
        .agg(*label_counts())
    )
    only_this_run_correct = F.col("verdict.is_right") & ~F.col("rival.is_right")
    pair_counts = (
        panel_counts.withColumn("rival", F.explode("panel"))
        .where(F.col("rival.run_id") != F.col("verdict.run_id"))
        .groupBy(
            F.col("verdict.run_id").alias("run_id"),
            F.col("rival.run_id").alias("rival_id"),
            "score",
        )
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(
                F.when(
                    only_this_run_correct, F.col("positives") + F.col("negatives")
                ).otherwise(0)
            ).alias("alone_right"),
        )
    )
    pair_metrics = compute_roc_auc(
        pair_counts, ["run_id", "rival_id"], alone_right=F.col("alone_right")
    )
    is_run_a = F.col("run_id") < F.col("rival_id")
    return pair_metrics.groupBy(
        F.least("run_id", "rival_id").alias("run_a"),
        F.greatest("run_id", "rival_id").alias("run_b"),
    ).agg(
        F.max(F.col("positives") + F.col("negatives")).alias("shared_sessions"),
        F.max(F.when(is_run_a, F.col("alone_right"))).alias("only_a_right"),
        F.max(F.when(~is_run_a, F.col("alone_right"))).alias("only_b_right"),
        F.max(F.when(is_run_a, F.col("roc_auc"))).alias("auc_a"),
        F.max(F.when(~is_run_a, F.col("roc_auc"))).alias("auc_b"),
    )
