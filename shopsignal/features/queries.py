"""Entry points for running feature and profiling jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.features.point_in_time import (
    build_features_before_purchase,
    build_running_features,
    user_history,
)
from shopsignal.features.profiles import (
    estimate_bin_edges,
    correlations,
    compute_auc_by_feature,
    summarize_by_label,
)
from shopsignal.features.sessions import (
    build_features_by_visit,
    build_deduplicated_features,
)
from shopsignal.features.table import (
    build_feature_table,
    merge_events,
    read_merged_features,
    validate_features,
)
from shopsignal.ingest.messages import decode_messages
from shopsignal.operators.events import session_events
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.workspace import new_folder, new_table


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, one labelled row per session, from the event table."""
    return build_feature_table(
        DataFolder(spark, data_dir).events, new_table(spark, "features")
    )


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature table's rows by label, and fail if it is empty."""
    return validate_features(DataFolder(spark, data_dir).labeled_sessions)


def valid_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select events that have a session id, with their timestamp in epoch seconds."""
    return session_events(DataFolder(spark, data_dir).events.read())


def session_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from stored events, then upsert from the messages still on the topic."""
    data = DataFolder(spark, data_dir)
    table = BatchTable(spark, new_folder(spark, "session-totals"), key=["user_session"])
    merge_events(table, data.events.read(), batch_no=0)
    merge_events(table, decode_messages(data.messages.read()), batch_no=1)
    return read_merged_features(table)


def session_features_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session features from deduplicated events."""
    return build_deduplicated_features(DataFolder(spark, data_dir).events.read())


def session_features_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session features from events before the first purchase to prevent label leakage."""
    return build_features_before_purchase(DataFolder(spark, data_dir).events.read())


def session_running_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative session features as of each distinct event timestamp."""
    return build_running_features(DataFolder(spark, data_dir).events.read())


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per visit, using a 30-minute inactivity timeout instead of the supplied session ids."""
    return build_features_by_visit(DataFolder(spark, data_dir).events.read())


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user history features as of the start of each session."""
    return user_history(DataFolder(spark, data_dir).events.read())


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature for purchasing and non-purchasing sessions."""
    return summarize_by_label(DataFolder(spark, data_dir).labeled_sessions.read())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations across the features and the label."""
    return correlations(DataFolder(spark, data_dir).labeled_sessions.read())


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC as a baseline for models."""
    return compute_auc_by_feature(DataFolder(spark, data_dir).labeled_sessions.read())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of the 32 quantile bins used to discretise each feature for tree training."""
    return estimate_bin_edges(DataFolder(spark, data_dir).labeled_sessions.read())
