"""Tests that compare approximate metrics and fitted calibrations with brute-force reference results."""

import numpy as np
import pytest

from shopsignal.evaluation.comparison import bootstrap_auc
from shopsignal.evaluation.queries import (
    auc_bootstrap_interval,
    recalibrate_scores,
    roc_auc_binned,
)
from shopsignal.evaluation.ranking import compute_binned_auc
from shopsignal.sources.tables import DataFolder
from tests.helpers import (
    assert_same_rows,
    get_dataset_path,
    frame,
    isotonic_fit,
    pairwise_auc,
    run_sql_query,
)


def test_binned_auc_approximates_exact_auc(spark, rough_dir):
    for data_dir in (rough_dir, get_dataset_path("sf0.1")):
        exact = run_sql_query("roc_auc_exact", data_dir).sort_by("run_id").to_pylist()
        binned = roc_auc_binned(spark, data_dir).toArrow().sort_by("run_id").to_pylist()
        assert binned == [pytest.approx(run, abs=0.002) for run in exact]


def test_binned_auc_handles_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=6_000)
    scores = 0.5 + 1e-9 * np.where(rng.random(6_000) < 0.4, 0.5, rng.normal(labels))
    rows = [
        {"run_id": 1, "score": score, "label": label}
        for score, label in zip(scores, labels)
    ]
    auc = compute_binned_auc(frame(spark, "scored_sessions", rows)).first().roc_auc
    assert auc == pytest.approx(pairwise_auc(scores, labels), abs=0.001)


def test_recalibrated_scores_match_isotonic_fit_per_run(spark, rough_dir):
    expected = []
    for run_id, run_df in (
        run_sql_query("known_outcomes", rough_dir).to_pandas().groupby("run_id")
    ):
        counts = run_df.groupby("score")["label"].agg(["size", "sum"])
        fitted_rates = isotonic_fit(counts["sum"], counts["size"] - counts["sum"])
        expected += [
            (run_id, *row, rate) for row, rate in zip(counts.itertuples(), fitted_rates)
        ]
    assert_same_rows(recalibrate_scores(spark, rough_dir), expected)


def test_bootstrap_intervals_match_row_resampling(spark, rough_dir):
    outcomes_by_run = dict(
        iter(run_sql_query("known_outcomes", rough_dir).to_pandas().groupby("run_id"))
    )
    single_block_runs = auc_bootstrap_interval(spark, rough_dir).collect()
    multi_block_runs = bootstrap_auc(
        DataFolder(spark, rough_dir).scored_sessions.read(), block_rows=9
    ).collect()
    assert (
        {run.run_id for run in single_block_runs}
        == {run.run_id for run in multi_block_runs}
        == {1, 2, 99}
    )

    rng = np.random.default_rng(2)
    for run in single_block_runs + multi_block_runs:
        scores, labels = outcomes_by_run[run.run_id][["score", "label"]].to_numpy().T
        assert run[1:4] == (
            labels.sum(),
            len(labels) - labels.sum(),
            pytest.approx(pairwise_auc(scores, labels)),
        )
        resample_indices = rng.integers(len(labels), size=(1_500, len(labels)))
        aucs = [
            pairwise_auc(scores[indices], labels[indices])
            for indices in resample_indices
        ]
        assert (run.auc_low, run.auc_high) == pytest.approx(
            np.percentile(aucs, [2.5, 97.5]), abs=np.std(aucs)
        )


def test_bootstrap_is_independent_of_partitioning(spark, rough_dir):
    scored = DataFolder(spark, rough_dir).scored_sessions.read()
    assert_same_rows(
        bootstrap_auc(scored.repartition(5), block_rows=9),
        bootstrap_auc(scored, block_rows=9).collect(),
    )
