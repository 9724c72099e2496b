"""Model selection: cross-validated random forest tuning and a gradient-boosted trees challenger."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.features.profiles import build_bin_columns
from shopsignal.functions.totals import is_training_row
from shopsignal.model.registry import PURCHASE_MODEL, FittedModel, Registry
from shopsignal.model.splits import hash_split, md5_bucket, get_train_and_test
from shopsignal.model.training import (
    ForestSettings,
    fit_pipeline,
    require_both_labels,
    roc_auc_by,
    fit_concurrently,
    with_probability,
)
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.workspace import create_literal_df, materialize

_FOLD_RESULT_SCHEMA = (
    "num_trees int, max_depth int, fold_no int, train_rows bigint, test_rows bigint, "
    "roc_auc double, mean_auc double, is_best boolean"
)


def cross_validate(
    features: DataFrame,
    registry: Registry,
    tree_counts: Sequence[int] = (10, 20),
    depths: Sequence[int] = (3, 5, 7),
    folds: int = 3,
    name: str = PURCHASE_MODEL,
) -> DataFrame:
    """Cross-validate a grid of tree counts and depths, record the trials, then refit and register the best model.

    Selects the highest mean ROC AUC; ties go to the smaller forest. Returns one row per combination and fold.
    """
    started_at = datetime.now(timezone.utc)
    fold_no = md5_bucket("user_session", folds).alias("fold_no")
    rows = materialize(
        features.filter(is_training_row()).select(*FEATURE_COLUMNS, "label", fold_no)
    )
    fold_sizes = require_both_labels(rows, "fold_no", range(folds))

    param_grid = sorted(product(tree_counts, depths))
    fold_aucs = _cross_validate_auc(rows, param_grid, folds)
    mean_aucs = {
        params: fmean(fold_aucs[params, fold] for fold in range(folds))
        for params in param_grid
    }
    best_params = max(param_grid, key=mean_aucs.get)

    registry.record_trials(
        "cross_validation",
        [("forest", *params, auc) for params, auc in mean_aucs.items()],
    )
    best_pipeline = fit_pipeline(ForestSettings(*best_params).estimator(), rows)
    registry.register(
        FittedModel(best_pipeline, mean_aucs[best_params], started_at), name
    )
    total_rows = sum(fold_sizes.values())
    results = [
        (
            *params,
            fold,
            total_rows - fold_sizes[fold],
            fold_sizes[fold],
            auc,
            mean_aucs[params],
            params == best_params,
        )
        for (params, fold), auc in sorted(fold_aucs.items())
    ]
    return create_literal_df(features.sparkSession, results, _FOLD_RESULT_SCHEMA)


def _cross_validate_auc(
    rows: DataFrame, param_grid: Sequence[tuple[int, int]], folds: int
) -> dict:
    """Compute the ROC AUC of each (tree count, depth) on each fold, fitting a separate model on the other folds."""
    trials = list(product(param_grid, range(folds)))

    def score_trial(trial_no: int) -> DataFrame:
        params, fold = trials[trial_no]
        is_held_out = F.col("fold_no") == fold
        pipeline = fit_pipeline(
            ForestSettings(*params).estimator(), rows.filter(~is_held_out)
        )
        return with_probability(pipeline, rows.filter(is_held_out)).withColumn(
            "trial_no", F.lit(trial_no)
        )

    scored = reduce(
        DataFrame.union,
        fit_concurrently(rows.sparkSession, score_trial, range(len(trials))),
    )
    return {
        trials[trial_no]: auc
        for (trial_no,), auc in roc_auc_by(scored, "trial_no").items()
    }


def compare_with_boosted_trees(
    features: DataFrame, registry: Registry, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit random forest and GBT models with the same tree count and split, record both, and return test scores.

    Boosting scans its input once per level of every tree. Trees use at most 32 bins per feature, so the
    GBT input is pre-aggregated to one weighted row per bin combination and label instead of one per session.
    """
    train, test = get_train_and_test(hash_split(features.filter(is_training_row())))
    bin_cols = build_bin_columns(train)
    binned_train = materialize(
        train.withColumns(bin_cols).groupBy(*FEATURE_COLUMNS, "label").count()
    )
    gbt = GBTClassifier(
        maxIter=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        weightCol="count",
    )
    rf_model, gbt_model = fit_concurrently(
        features.sparkSession,
        lambda args: fit_pipeline(*args),
        [(settings.estimator(), train), (gbt, binned_train)],
    )

    model_kinds = ["forest", "boosted"]
    predictions = with_probability(
        gbt_model,
        with_probability(rf_model, test, "forest").withColumns(bin_cols),
        "boosted",
    )
    scored = materialize(
        predictions.unpivot(
            ["user_session", "label"], model_kinds, "model_kind", "probability"
        )
    )
    auc_by_group = roc_auc_by(scored, "model_kind")
    auc_by_kind = {kind: auc_by_group.get((kind,)) for kind in model_kinds}
    registry.record_trials(
        "challenger",
        [
            (kind, settings.num_trees, settings.max_depth, auc)
            for kind, auc in auc_by_kind.items()
        ],
    )
    roc_auc = F.coalesce(
        *(F.when(F.col("model_kind") == kind, auc) for kind, auc in auc_by_kind.items())
    )
    return scored.select(
        "user_session",
        "model_kind",
        "label",
        "probability",
        roc_auc.cast("double").alias("roc_auc"),
    )
