"""Exploratory profiling of the feature table before training."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import bin_index, is_finite, coalesce_zero
from shopsignal.functions.totals import is_training_row
from shopsignal.operators.lookup import lookup_join
from shopsignal.operators.ranks import (
    quantile,
    rank_values,
    compute_roc_auc,
    score_counts,
)
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.workspace import create_literal_df, materialize

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5_000


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per finite feature value, with `id_columns`, `feature` and `value`."""
    doubles = df.select(
        *id_columns, *(F.col(name).cast("double") for name in FEATURE_COLUMNS)
    )
    return doubles.unpivot(
        list(id_columns), list(FEATURE_COLUMNS), "feature", "value"
    ).filter(is_finite("value"))


def summarize_by_label(features: DataFrame) -> DataFrame:
    """Compute summary statistics per label and feature, including the exact median and 99th percentile."""
    keys = ["label", "feature"]
    values = unpivot_features(features, "label")
    stats = values.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.count_if(F.col("value") == 0).alias("zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    quantiles = (
        rank_values(values, keys, "value")
        .groupBy(*keys)
        .agg(
            quantile("value", 1, 2).alias("median_value"),
            quantile("value", 99, 100).alias("p99_value"),
        )
    )
    return stats.join(quantiles, keys)


def estimate_bin_edges(features: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate the edges between `num_bins` equal-frequency bins for each feature in a single pass."""
    probabilities = [cut_no / num_bins for cut_no in range(1, num_bins)]
    return (
        unpivot_features(features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, _SKETCH_ACCURACY).alias("cuts"),
        )
        .select(
            "feature",
            "value_count",
            F.posexplode("cuts").alias("position", "cut_value"),
        )
        .select(
            "feature",
            (F.col("position") + 1).alias("cut_no"),
            "value_count",
            "cut_value",
        )
    )


def build_bin_columns(features: DataFrame, num_bins: int = 32) -> dict[str, Column]:
    """Build a bin index expression for each feature, using edges estimated from `features`."""
    edges = estimate_bin_edges(features, num_bins).collect()
    return {
        name: bin_index(
            name, sorted({edge.cut_value for edge in edges if edge.feature == name})
        )
        for name in FEATURE_COLUMNS
    }


def compute_auc_by_feature(features: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each feature, using its raw value as the score."""
    counts = score_counts(
        unpivot_features(features.filter(is_training_row()), "label"),
        ["feature"],
        "value",
    )
    auc_by_feature = compute_roc_auc(counts, ["feature"], distinct_values=F.lit(1))
    feature_names = create_literal_df(
        features.sparkSession, [(name,) for name in FEATURE_COLUMNS], "feature string"
    )
    return feature_names.join(auc_by_feature, "feature", "left").select(
        "feature",
        *(
            coalesce_zero(name).alias(name)
            for name in ("positives", "negatives", "distinct_values")
        ),
        "roc_auc",
    )


def correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations across the features and the label."""
    columns = (*FEATURE_COLUMNS, "label")
    valid_rows = features.filter(is_training_row()).select(
        *(F.col(name).cast("double") for name in columns)
    )
    mean_rank = F.col("last_rank") - (F.col("value_rows") - 1) / 2
    ranks = materialize(
        rank_values(unpivot_features(valid_rows), ["feature"], "value").select(
            "feature", "value", mean_rank.alias("rank")
        )
    )

    # The label needs no ranking: it is binary, so its ranks are a linear transform with the same correlations.
    ranked = valid_rows
    for name in FEATURE_COLUMNS:
        feature_ranks = ranks.filter(F.col("feature") == name).select(
            F.col("value").alias(name), "rank"
        )
        ranked = (
            lookup_join(ranked, feature_ranks, [name], key_source=valid_rows)
            .drop(name)
            .withColumnRenamed("rank", name)
        )
    spearman = _compute_pairwise_correlations(ranked.select(*columns), "spearman").drop(
        "row_count"
    )
    return _compute_pairwise_correlations(valid_rows, "pearson").join(
        spearman, ["column_a", "column_b"]
    )


def _compute_pairwise_correlations(df: DataFrame, output_column: str) -> DataFrame:
    pairs = [
        F.struct(
            F.lit(x).alias("column_a"),
            F.lit(y).alias("column_b"),
            F.count("*").alias("row_count"),
            _safe_corr(x, y).alias(output_column),
        )
        for x, y in combinations(df.columns, 2)
    ]
    return df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _safe_corr(x: str, y: str) -> Column:
    """Like `F.corr`, but return null for a constant column instead of failing in ANSI mode."""
    both_vary = F.expr(f"min({x}) < max({x}) and min({y}) < max({y})")
    return F.when(
        both_vary,
        F.expr(f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"),
    )
