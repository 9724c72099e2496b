"""Probability calibration: reliability curves and isotonic regression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.evaluation.ranking import RUN_KEY, filter_evaluable_rows
from shopsignal.operators.isotonic import fit_isotonic_rates
from shopsignal.operators.ranks import score_counts


def compute_reliability_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean score and purchase rate per equal-width score bin, and each run's expected calibration error."""
    score_bin = (
        F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("score_bin")
    )
    run_window = Window.partitionBy(*RUN_KEY)
    weighted_error = F.abs(F.col("mean_score") - F.col("purchase_rate")) * F.col(
        "session_count"
    )
    return (
        filter_evaluable_rows(scored)
        .groupBy(*RUN_KEY, score_bin)
        .agg(
            F.count("*").alias("session_count"),
            F.sum("label").alias("purchases"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("purchase_rate"),
        )
        .withColumn(
            "calibration_error",
            F.sum(weighted_error).over(run_window)
            / F.sum("session_count").over(run_window),
        )
    )


def fit_isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression per run, mapping each distinct score to a calibrated purchase rate."""
    return fit_isotonic_rates(
        score_counts(filter_evaluable_rows(scored), RUN_KEY), "run_id"
    ).select(
        *RUN_KEY,
        "score",
        (F.col("positives") + F.col("negatives")).alias("session_count"),
        F.col("positives").alias("purchases"),
        F.col("fitted_rate").alias("calibrated_score"),
    )
