"""Ranking metrics: how well each run's scores separate purchasing from non-purchasing sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import bin_index, double_array
from shopsignal.operators.blocks import BLOCK, number_rows, assign_range_blocks
from shopsignal.operators.lookup import lookup_join
from shopsignal.operators.ranks import (
    merge_score_ranges,
    compute_roc_auc,
    score_counts,
    with_roc_auc,
    with_tied_wins,
)
from shopsignal.operators.scan import Scan, Span, scan_groups
from shopsignal.sources.workspace import materialize

RUN_KEY = ["run_id"]

_THRESHOLD_PERCENTS = range(5, 100, 5)


def has_valid_score() -> Column:
    return F.col("score").between(0, 1)


def filter_evaluable_rows(predictions: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1] and a label of 0 or 1."""
    return predictions.filter(has_valid_score() & F.col("label").isin(0, 1))


def compute_exact_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run. The AUC is null if either class is missing."""
    return compute_roc_auc(
        score_counts(filter_evaluable_rows(predictions), RUN_KEY), RUN_KEY
    )


def compute_binned_auc(predictions: DataFrame, num_bins: int = 1_000) -> DataFrame:
    """Approximate ROC AUC per run with about `num_bins` bins, in two passes and without sorting scores.

    Half of the bins each hold a single quantile value, and the rest cover the intervals between them.
    This isolates heavily tied scores and limits each interval to roughly 2/num_bins of the rows,
    so the worst-case error is about 1/num_bins.
    """
    valid_rows = filter_evaluable_rows(predictions).select(*RUN_KEY, "score", "label")
    search_steps = (num_bins // 2).bit_length()
    probabilities = double_array(
        edge_no / 2**search_steps for edge_no in range(1, 2**search_steps)
    )
    edges = valid_rows.groupBy(*RUN_KEY).agg(
        F.percentile_approx("score", probabilities, 10 * num_bins).alias("edges")
    )

    # Binary search for the number of edges below each score.
    binned = lookup_join(valid_rows, materialize(edges), RUN_KEY).withColumn(
        "below", F.lit(0)
    )
    edges_below = F.col("below")
    score = F.col("score")
    for step in reversed(range(search_steps)):
        is_above = score > F.get("edges", edges_below + (2**step - 1))
        binned = binned.withColumn(
            "below", F.when(is_above, edges_below + 2**step).otherwise(edges_below)
        )
    score_bin = 2 * edges_below + F.get("edges", edges_below).eqNullSafe(score).cast(
        "int"
    )
    return with_roc_auc(
        merge_score_ranges(
            with_tied_wins(score_counts(binned, RUN_KEY, score_bin)), RUN_KEY, "score"
        )
    )


def compute_curve_points(predictions: DataFrame) -> DataFrame:
    """Compute one ROC and precision-recall curve point per run and distinct score."""
    counts = materialize(
        assign_range_blocks(
            score_counts(filter_evaluable_rows(predictions), RUN_KEY), *RUN_KEY, "score"
        )
    )
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    curve = materialize(
        scan_groups(
            counts,
            RUN_KEY,
            "score",
            F.col(BLOCK),
            true_positives=Scan(F.sum, "positives", Span.ONWARD),
            false_positives=Scan(F.sum, "negatives", Span.ONWARD),
        ).withColumn("precision_rate", tp / (tp + fp))
    )
    run_totals = curve.groupBy(*RUN_KEY).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
        F.sum(F.col("positives") * F.col("precision_rate")).alias("precision_sum"),
    )
    return lookup_join(curve, run_totals, RUN_KEY).select(
        *RUN_KEY,
        "score",
        tp,
        fp,
        F.try_divide(tp, "all_positives").alias("true_positive_rate"),
        F.try_divide(fp, "all_negatives").alias("false_positive_rate"),
        "precision_rate",
        F.try_divide("precision_sum", "all_positives").alias("average_precision"),
    )


def compute_confusion_by_threshold(predictions: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1, treating scores above 5%, 10%, ... as positive."""
    # Pre-aggregate by the highest threshold exceeded, so only the counts are exploded per threshold.
    score_bin = (
        bin_index("score", [percent / 100 for percent in _THRESHOLD_PERCENTS])
        * _THRESHOLD_PERCENTS.step
    )
    counts = score_counts(filter_evaluable_rows(predictions), RUN_KEY, score_bin)
    predicted_positive = F.col("score") >= F.col("threshold_pct")
    cells = {
        "true_positives": (predicted_positive, "positives"),
        "false_positives": (predicted_positive, "negatives"),
        "false_negatives": (~predicted_positive, "positives"),
        "true_negatives": (~predicted_positive, "negatives"),
    }
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    return (
        counts.withColumn("threshold_pct", F.explode(F.lit(list(_THRESHOLD_PERCENTS))))
        .groupBy(*RUN_KEY, "threshold_pct")
        .agg(
            *(
                F.sum(F.when(cond, F.col(column)).otherwise(0)).alias(name)
                for name, (cond, column) in cells.items()
            )
        )
        .withColumn("precision_rate", F.try_divide(tp, tp + fp))
        .withColumn("recall_rate", F.try_divide(tp, tp + fn))
        .withColumn("f1", F.try_divide(2 * tp, 2 * tp + fp + fn))
    )


def compute_decile_lift(predictions: DataFrame) -> DataFrame:
    """Compute purchases, lift and cumulative gain per run and decile, ordered by descending score, then session id."""
    valid_rows = filter_evaluable_rows(predictions).select(
        *RUN_KEY, "user_session", "score", "label"
    )
    deciles = (
        number_rows(valid_rows, RUN_KEY, F.desc("score"), "user_session")
        .groupBy(
            *RUN_KEY,
            F.expr("int(10 * (row_no - 1) div group_rows + 1)").alias("decile"),
        )
        .agg(
            F.count("*").alias("session_count"),
            F.sum("label").alias("purchases"),
            F.min("score").alias("min_score"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY)
    run_purchases = F.sum("purchases").over(run_window)
    base_rate = run_purchases / F.sum("session_count").over(run_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("purchases") / F.col("session_count"), base_rate
            ),
            "captured_share": F.try_divide(
                F.sum("purchases").over(run_window.orderBy("decile")), run_purchases
            ),
        }
    )
