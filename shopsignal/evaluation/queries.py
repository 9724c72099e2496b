"""Model evaluation queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.evaluation.calibration import (
    fit_isotonic_calibration,
    compute_reliability_curve,
)
from shopsignal.evaluation.comparison import bootstrap_auc, compare_runs_pairwise
from shopsignal.evaluation.monitoring import (
    compute_daily_performance,
    compute_daily_request_quality,
    compute_serving_skew,
    compute_weekly_drift,
)
from shopsignal.evaluation.outcomes import (
    evaluate_served_predictions,
    compute_detection_lead_times,
)
from shopsignal.evaluation.ranking import (
    compute_binned_auc,
    compute_confusion_by_threshold,
    compute_curve_points,
    compute_decile_lift,
    compute_exact_auc,
)
from shopsignal.model.registry import Registry
from shopsignal.model.scoring import Scorer
from shopsignal.sources.tables import DataFolder


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return compute_exact_auc(DataFolder(spark, data_dir).scored_sessions.read())


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC from about 1,000 score bins."""
    return compute_binned_auc(DataFolder(spark, data_dir).scored_sessions.read())


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall curve points."""
    return compute_curve_points(DataFolder(spark, data_dir).scored_sessions.read())


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at 19 thresholds."""
    return compute_confusion_by_threshold(
        DataFolder(spark, data_dir).scored_sessions.read()
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's purchase count and lift by score decile."""
    return compute_decile_lift(DataFolder(spark, data_dir).scored_sessions.read())


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with observed purchase rates."""
    return compute_reliability_curve(DataFolder(spark, data_dir).scored_sessions.read())


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's scores to purchase rates with isotonic regression."""
    return fit_isotonic_calibration(DataFolder(spark, data_dir).scored_sessions.read())


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's ROC AUC."""
    return bootstrap_auc(DataFolder(spark, data_dir).scored_sessions.read())


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the sessions that both scored."""
    return compare_runs_pairwise(DataFolder(spark, data_dir).scored_sessions.read())


def daily_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model version's daily volume and performance."""
    scored = DataFolder(spark, data_dir).scored_sessions.read()
    return compute_daily_performance(scored, Registry(spark, data_dir).runs())


def request_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day that cannot be scored or have impossible feature values."""
    return compute_daily_request_quality(DataFolder(spark, data_dir).requests.read())


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in request features relative to the training table."""
    data = DataFolder(spark, data_dir)
    return compute_weekly_drift(data.requests.read(), data.labeled_sessions.read())


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request features with point-in-time features computed from stored events."""
    data = DataFolder(spark, data_dir)
    return compute_serving_skew(data.requests.read(), data.events.read())


def served_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's served predictions against purchases in the following hour."""
    data = DataFolder(spark, data_dir)
    return evaluate_served_predictions(
        data.requests.read(), data.events.read(), Registry(spark, data_dir)
    )


def purchase_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per day that the latest model would have detected before their purchase."""
    return compute_detection_lead_times(
        DataFolder(spark, data_dir).events.read(),
        Scorer.latest(Registry(spark, data_dir)),
    )
