"""Point-in-time scoring, backtesting and comparison across a model's version history.

Frequent retraining grows the registry without bound, so forests are loaded in passes of about
`pass_nodes` tree nodes. Each pass is materialized before the next one is loaded.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.totals import has_finite_features, is_training_row
from shopsignal.model.forest import (
    predict_with_selected_forest,
    predicted_purchase,
    predict_probabilities,
)
from shopsignal.model.registry import PURCHASE_MODEL, Registry
from shopsignal.model.scoring import deduplicate_requests
from shopsignal.operators.ranks import compute_roc_auc, score_counts
from shopsignal.sources.workspace import materialize_sequentially

# Forests are serialized to every executor. This many nodes take about 20 MB.
MAX_NODES_PER_PASS = 500_000

# Round scores so that differences caused only by floating-point summation order count as ties.
COMPARISON_DECIMALS = 9

# Each forest adds a score to every row of a batch, so even a tiny one counts as this many nodes.
_MIN_NODES = 2_000

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def score_requests_as_of_arrival(
    requests: DataFrame,
    registry: Registry,
    model_name: str = PURCHASE_MODEL,
    pass_nodes: int = MAX_NODES_PER_PASS,
) -> DataFrame:
    """Score each distinct request with the latest model version as of its `received_at` time."""
    scored = with_point_in_time_prediction(
        deduplicate_requests(requests, "received_at"), registry, model_name, pass_nodes
    )
    return scored.select(
        "request_id",
        "model_version",
        "probability",
        predicted_purchase(F.col("probability")),
    )


def with_point_in_time_prediction(
    requests: DataFrame,
    registry: Registry,
    model_name: str = PURCHASE_MODEL,
    pass_nodes: int = MAX_NODES_PER_PASS,
) -> DataFrame:
    """Add the `model_version` serving at `received_at` and its `probability` (null unless features are finite)."""

    def score_passes() -> Iterator[DataFrame]:
        received_at = F.unix_micros("received_at")
        start = _EARLIEST
        for periods, next_periods in pairwise(
            chain(
                _split_into_passes(
                    _get_serving_periods(registry, model_name), pass_nodes
                ),
                [None],
            )
        ):
            end = next_periods[0].since if next_periods else _LATEST
            yield _score_by_serving_period(
                requests.filter((start <= received_at) & (received_at < end)),
                periods,
                registry,
            )
            start = end

    return materialize_sequentially(score_passes())


def backtest(
    features: DataFrame,
    registry: Registry,
    model_name: str = PURCHASE_MODEL,
    pass_nodes: int = MAX_NODES_PER_PASS,
) -> DataFrame:
    """Evaluate every registered version on a labelled feature table, scanning it once per pass."""
    versions = registry.versions(model_name).select("run_id", "model_version")
    sessions = features.filter(is_training_row())
    passes = _split_into_passes(registry.with_sizes(versions, "run_id"), pass_nodes)
    scored_passes = (_score_with_each_run(sessions, runs, registry) for runs in passes)
    counts = materialize_sequentially(
        score_counts(df, ["run_id"], "probability") for df in scored_passes
    )
    return versions.join(
        compute_classification_metrics(counts, "run_id"), "run_id", "left"
    ).select(
        "run_id",
        "model_version",
        coalesce_zero("scored_count").alias("session_count"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("true_positives", "false_positives")
        ),
        "brier_score",
        "roc_auc",
    )


def compare_version_predictions(
    requests: DataFrame,
    registry: Registry,
    model_name: str = PURCHASE_MODEL,
    pass_nodes: int = MAX_NODES_PER_PASS,
) -> DataFrame:
    """Compare each version's predictions with the previous version's on the same valid requests.

    No labels are needed, so the impact on callers can be measured as soon as a version is registered.
    """
    versions = (
        registry.versions(model_name)
        .groupBy("model_version")
        .agg(F.max("run_id").alias("run_id"))
    )
    passes = _split_into_passes(
        registry.with_sizes(versions, "model_version"), pass_nodes
    )
    valid_requests = deduplicate_requests(requests.filter(has_finite_features()))
    before, after = F.col("before"), F.col("after")
    return materialize_sequentially(
        _score_consecutive_versions(
            valid_requests, [*previous_runs[-1:], *runs], registry
        )
        .groupBy("model_version", "previous_version")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(predicted_purchase(after) > predicted_purchase(before)).alias(
                "newly_predicted"
            ),
            F.count_if(predicted_purchase(after) < predicted_purchase(before)).alias(
                "no_longer_predicted"
            ),
            F.avg(after - before).alias("mean_change"),
            F.avg(F.abs(after - before)).alias("mean_absolute_change"),
        )
        for previous_runs, runs in pairwise(chain([[]], passes))
    )


def compute_classification_metrics(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute true and false positives, Brier score and ROC AUC per `group_col` from `score_counts` output."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    rounded = counts.groupBy(
        group_col, F.round(score, COMPARISON_DECIMALS).alias("score")
    ).agg(F.sum(positives).alias("positives"), F.sum(negatives).alias("negatives"))
    return compute_roc_auc(
        rounded,
        [group_col],
        true_positives=positives * predicted_purchase(score),
        false_positives=negatives * predicted_purchase(score),
        squared_error=positives * (1 - score) ** 2 + negatives * score**2,
    ).select(
        group_col,
        (positives + negatives).alias("scored_count"),
        positives.alias("purchases"),
        "true_positives",
        "false_positives",
        F.try_divide("squared_error", positives + negatives).alias("brier_score"),
        "roc_auc",
    )


def _split_into_passes(runs: Iterable[Row], pass_nodes: int) -> Iterator[list[Row]]:
    """Yield at least one batch of consecutive runs. A forest larger than `pass_nodes` gets its own batch."""
    batch, node_count = [], 0
    for run in runs:
        size = max(run.node_count, _MIN_NODES)
        if batch and node_count + size > pass_nodes:
            yield batch
            batch, node_count = [], 0
        batch.append(run)
        node_count += size
    yield batch


def _get_serving_periods(registry: Registry, model_name: str) -> Iterator[Row]:
    """Yield, in order, each run that was ever the latest version. `since` is its start in epoch microseconds."""
    since = F.unix_micros("registered_at").alias("since")
    versions = (
        registry.versions(model_name)
        .select(since, "model_version", "run_id")
        .filter(F.isnotnull("since"))
    )
    latest = None
    for run in registry.with_sizes(versions, *versions.columns):
        if latest is None or (run.model_version, run.run_id) > (
            latest.model_version,
            latest.run_id,
        ):
            latest = run
            yield run


def _score_by_serving_period(
    requests: DataFrame, periods: Sequence[Row], registry: Registry
) -> DataFrame:
    start_times = F.lit([run.since for run in periods]).cast("array<bigint>")
    forests = registry.forests([run.run_id for run in periods])
    started_count = F.size(
        F.filter(start_times, lambda start: start <= F.unix_micros("received_at"))
    )
    position = F.col("position")
    return requests.withColumn("position", started_count - 1).select(
        *requests.columns,
        _value_at_position([run.model_version for run in periods], "int").alias(
            "model_version"
        ),
        predict_with_selected_forest(
            forests, F.when(has_finite_features() & (position >= 0), position)
        ).alias("probability"),
    )


def _score_with_each_run(
    sessions: DataFrame, runs: Sequence[Row], registry: Registry
) -> DataFrame:
    """Return one row per session and run, with the `label`, the `run_id` and that run's `probability`."""
    scored = sessions.select(
        "label",
        F.posexplode(_run_probabilities(runs, registry)).alias(
            "position", "probability"
        ),
    )
    return scored.withColumn(
        "run_id", _value_at_position([run.run_id for run in runs], "bigint")
    )


def _score_consecutive_versions(
    requests: DataFrame, runs: Sequence[Row], registry: Registry
) -> DataFrame:
    """Return one row per request and pair of consecutive runs, with both versions' probabilities."""
    versions = [run.model_version for run in runs]
    return (
        requests.select(_run_probabilities(runs, registry).alias("scores"))
        .select(
            "scores",
            F.posexplode(F.slice("scores", 2, len(runs))).alias("position", "after"),
        )
        .select(
            _value_at_position(versions[1:], "int").alias("model_version"),
            _value_at_position(versions, "int").alias("previous_version"),
            F.get("scores", F.col("position")).alias("before"),
            "after",
        )
    )


def _run_probabilities(runs: Sequence[Row], registry: Registry) -> Column:
    return (
        predict_probabilities(registry.forests([run.run_id for run in runs]))
        if runs
        else F.array().cast("array<double>")
    )


def _value_at_position(values: list[int], element_type: str) -> Column:
    """Return the element of `values` indexed by the `position` column."""
    return F.get(F.lit(values).cast(f"array<{element_type}>"), F.col("position"))
