"""Production model monitoring: performance, request quality, feature drift and training-serving skew."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopsignal.evaluation.ranking import has_valid_score
from shopsignal.features.point_in_time import compute_totals_as_of
from shopsignal.features.profiles import unpivot_features
from shopsignal.functions.columns import any_of, bin_index, is_finite
from shopsignal.functions.events import SECOND, has_session
from shopsignal.functions.times import utc_date, utc_monday
from shopsignal.functions.totals import features_from_totals, has_finite_features
from shopsignal.model.scoring import deduplicate_requests
from shopsignal.operators.lookup import salted_join
from shopsignal.operators.ranks import (
    contains_quantile,
    label_counts,
    rank_values,
    compute_roc_auc,
)
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.workspace import materialize

# Clip scores to these bounds so that log loss stays finite for a confidently wrong prediction.
_LOWEST_CHANCE = 0.000001
_HIGHEST_CHANCE = 0.999999

# Pseudocount added to every bin to avoid log(0) for empty bins.
_BIN_PRIOR = 0.5


def compute_daily_performance(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's daily volume, mean score, purchase rate, log loss and ROC AUC."""
    keys = ["run_id", "score_date"]
    counts = (
        scored.filter(has_valid_score())
        .groupBy(
            "run_id", utc_date(F.unix_seconds("scored_at")).alias("score_date"), "score"
        )
        .agg(F.count("*").alias("rows"), *label_counts())
    )
    clipped_score = F.least(
        F.greatest("score", F.lit(_LOWEST_CHANCE)), F.lit(_HIGHEST_CHANCE)
    )
    loss = -F.col("positives") * F.ln(clipped_score) - F.col("negatives") * F.ln(
        1 - clipped_score
    )
    daily_metrics = compute_roc_auc(
        counts,
        keys,
        rows=F.col("rows"),
        score_sum=F.col("rows") * F.col("score"),
        loss=loss,
    )
    labeled_count = F.col("positives") + F.col("negatives")
    return daily_metrics.join(
        runs.select("run_id", "model_name", "model_version"), "run_id", "left"
    ).select(
        *keys,
        "model_name",
        "model_version",
        F.col("rows").alias("scored_count"),
        (F.col("score_sum") / F.col("rows")).alias("mean_score"),
        labeled_count.alias("labeled_count"),
        F.try_divide("positives", labeled_count).alias("purchase_rate"),
        F.try_divide("loss", labeled_count).alias("log_loss"),
        "roc_auc",
    )


def compute_daily_request_quality(requests: DataFrame) -> DataFrame:
    """Count each day's unscorable requests by reason, along with requests that have impossible feature values.

    Requests are deduplicated first. A single request may fail several checks.
    """
    integer_features = [
        F.col(name) for name in FEATURE_COLUMNS if name != "total_session_value"
    ]
    checks = {
        "unanswered": ~has_finite_features(),
        "null_feature": any_of(F.isnull(name) for name in FEATURE_COLUMNS),
        "non_finite_feature": any_of(
            F.isnotnull(name) & ~is_finite(name) for name in FEATURE_COLUMNS
        ),
        "impossible_feature": any_of(
            is_finite(value) & ((value < 0) | (value % 1 != 0))
            for value in integer_features
        ),
        "no_session": ~has_session(),
    }
    return (
        deduplicate_requests(requests, "received_at", "user_session")
        .groupBy(utc_date(F.unix_seconds("received_at")).alias("request_date"))
        .agg(
            F.count("*").alias("request_count"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
        )
    )


def compute_weekly_drift(
    requests: DataFrame, training_data: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each request feature over training quantile bins."""
    is_bin_edge = any_of(contains_quantile(i, num_bins) for i in range(1, num_bins))
    # Safe to collect: fewer than `num_bins` rows per feature.
    bin_edges = (
        rank_values(unpivot_features(training_data), ["feature"], "value")
        .filter(is_bin_edge)
        .collect()
    )
    binned_features = [
        _assign_training_bin(
            name,
            sorted(
                (edge for edge in bin_edges if edge.feature == name),
                key=lambda edge: edge.value,
            ),
        )
        for name in FEATURE_COLUMNS
    ]
    weekly_counts = (
        deduplicate_requests(requests, "received_at")
        .select(
            utc_monday(F.unix_seconds("received_at")).alias("week_start"),
            F.inline(F.array(*binned_features)),
        )
        .filter("is_finite")
        .groupBy("week_start", "feature", "trained")
        .agg(
            F.count("*").alias("value_count"),
            F.array(*(F.count_if(F.col("bin") == i) for i in range(num_bins))).alias(
                "seen"
            ),
        )
    )
    proportions = _smoothed_proportions(
        F.slice("seen", 1, F.size("trained"))
    ), _smoothed_proportions(F.col("trained"))
    psi = _array_sum(
        F.zip_with(
            *proportions,
            lambda actual, expected: (actual - expected) * F.ln(actual / expected),
        )
    )
    return weekly_counts.select(
        "week_start", "feature", "value_count", psi.alias("psi")
    )


def _assign_training_bin(feature: str, bin_edges: Sequence[Row]) -> Column:
    """Build a struct with the feature value's bin index (`bin`) and the training row count per bin (`trained`)."""
    ranks = [
        0,
        *(edge.last_rank for edge in bin_edges),
        bin_edges[0].ranked_rows if bin_edges else 0,
    ]
    return F.struct(
        F.lit(feature).alias("feature"),
        is_finite(feature).alias("is_finite"),
        bin_index(feature, [edge.value for edge in bin_edges]).alias("bin"),
        F.lit([upper - lower for lower, upper in pairwise(ranks)])
        .cast("array<bigint>")
        .alias("trained"),
    )


def _smoothed_proportions(counts: Column) -> Column:
    smoothed = F.transform(counts, lambda count: count + _BIN_PRIOR)
    return F.transform(smoothed, lambda count: count / _array_sum(smoothed))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def compute_serving_skew(
    requests: DataFrame, events: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count, per day and feature, request values above or below the point-in-time values from stored events."""
    online_features = materialize(
        requests.filter(has_session() & has_finite_features())
        .select(
            "request_id",
            "user_session",
            F.unix_seconds("received_at").alias(SECOND),
            *FEATURE_COLUMNS,
        )
        .distinct()
    )
    offline_features = compute_totals_as_of(online_features, events).select(
        "user_session",
        SECOND,
        F.isnull("first_second").alias("unseen"),
        F.struct(*features_from_totals()).alias("own"),
    )
    feature_diffs = salted_join(
        online_features, offline_features, ["user_session", SECOND]
    ).select(
        utc_date(F.col(SECOND)).alias("request_date"),
        "unseen",
        *((F.col(name) - F.col("own")[name]).alias(name) for name in FEATURE_COLUMNS),
    )
    return (
        feature_diffs.unpivot(
            ["request_date", "unseen"], list(FEATURE_COLUMNS), "feature", "gap"
        )
        .groupBy("request_date", "feature")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("unseen").alias("no_event_count"),
            F.count_if(F.col("gap") > tolerance).alias("too_high"),
            F.count_if(F.col("gap") < -tolerance).alias("too_low"),
        )
    )
