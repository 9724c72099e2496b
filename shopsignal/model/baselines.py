"""Interpretable baseline models. Both use log1p-transformed features to reduce skew."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopsignal.errors import JobError, MissingLabelError
from shopsignal.functions.totals import is_training_row
from shopsignal.model.splits import SEED
from shopsignal.model.training import fit_pipeline, fit_concurrently
from shopsignal.operators.ranks import label_counts
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.workspace import create_literal_df

_TERM_SCHEMA = "term string, coefficient double, row_count bigint, mean_log_loss double"
MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-9


def _log_transform_features(features: DataFrame) -> DataFrame:
    log_columns = {
        name: F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURE_COLUMNS
    }
    return features.filter(is_training_row()).withColumns(log_columns)


def fit_logistic_regression(
    features: DataFrame, l2_penalty: float = 0.005, max_steps: int = MAX_NEWTON_STEPS
) -> DataFrame:
    """Return the intercept and weights that minimise mean log loss plus `l2_penalty` times the squared weights.

    Raises `JobError` if Newton's method does not converge within `max_steps` iterations.
    """
    train = _log_transform_features(features)
    if not all(train.agg(*label_counts()).first()):
        raise MissingLabelError("a logistic regression needs sessions of both labels")

    # MLlib halves the L2 penalty and, by default, applies it to standardised weights.
    model = fit_pipeline(
        LogisticRegression(regParam=2 * l2_penalty, standardization=False), train
    ).stages[-1]
    coefficients = np.array([model.intercept, *model.coefficients])

    # L-BFGS stalls a few digits short of the minimum. Refine with Newton's method, which converges quadratically.
    ridge = np.diag([0.0, *[2 * l2_penalty] * len(FEATURE_COLUMNS)])
    for _ in range(max_steps):
        stats = _loss_and_derivatives(train, coefficients.tolist())
        step = np.linalg.solve(
            np.array(stats.hessian) + ridge,
            np.array(stats.gradient) + ridge @ coefficients,
        )
        coefficients -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise JobError(
            f"the logistic regression has not settled after {max_steps} Newton steps"
        )
    names = ("intercept", *FEATURE_COLUMNS)
    results = [
        (name, value, stats.row_count, stats.loss)
        for name, value in zip(names, coefficients.tolist())
    ]
    return create_literal_df(features.sparkSession, results, _TERM_SCHEMA)


def _loss_and_derivatives(df: DataFrame, coefficients: list[float]) -> Row:
    """Compute `row_count` and the mean log `loss` with its `gradient` and `hessian` in a single pass."""
    inputs = [F.lit(1.0), *map(F.col, FEATURE_COLUMNS)]
    margin = F.col("margin")
    probability = F.col("chance")
    label = F.col("label")
    scored = df.withColumn(
        "margin", sum(x * coefficient for x, coefficient in zip(inputs, coefficients))
    )
    curvature = probability * (1 - probability)
    return (
        scored.withColumn("chance", 1 / (1 + F.exp(-margin)))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(
                F.greatest(margin, F.lit(0.0))
                - label * margin
                + F.log1p(F.exp(-F.abs(margin)))
            ).alias("loss"),
            F.array(*(F.avg((probability - label) * x) for x in inputs)).alias(
                "gradient"
            ),
            F.array(
                *(F.array(*(F.avg(curvature * x * y) for y in inputs)) for x in inputs)
            ).alias("hessian"),
        )
        .first()
    )


def segment_sessions(
    features: DataFrame, num_segments: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Cluster sessions on standardised features and return each with its segment's size and purchase rate.

    k-means can converge to a poor local minimum, so it runs `num_restarts` times and the lowest-cost model is kept.
    """
    scaled = _standardise_features(_log_transform_features(features))
    if scaled.isEmpty():
        assigned = scaled.withColumn("segment_no", F.lit(0))
    else:
        estimators = [
            KMeans(k=num_segments, tol=0.01, maxIter=100, seed=SEED + i)
            for i in range(num_restarts)
        ]
        models = fit_concurrently(
            scaled.sparkSession,
            lambda estimator: fit_pipeline(estimator, scaled),
            estimators,
        )
        best_model = min(
            models, key=lambda model: model.stages[-1].summary.trainingCost
        )
        assigned = best_model.transform(scaled).select(
            *scaled.columns, F.col("prediction").alias("segment_no")
        )

    # At most `num_segments` rows, so this is safe to broadcast.
    profiles = assigned.groupBy("segment_no").agg(
        F.struct(*(F.avg(name).alias(name) for name in FEATURE_COLUMNS)).alias(
            "centre"
        ),
        F.count("*").alias("segment_size"),
        F.avg("label").alias("segment_purchase_rate"),
    )
    distance = sum(
        (F.col(name) - F.col("centre")[name]) ** 2 for name in FEATURE_COLUMNS
    )
    return assigned.join(F.broadcast(profiles), "segment_no").select(
        "user_session",
        "segment_no",
        distance.alias("squared_distance"),
        "segment_size",
        "segment_purchase_rate",
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1; a constant feature becomes 0."""
    moments = df.agg(
        *(
            F.struct(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            )
            for name in FEATURE_COLUMNS
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
        }
    )
