"""Train the purchase random forest and evaluate it on held-out sessions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from shopsignal.errors import MissingLabelError
from shopsignal.functions.totals import is_training_row
from shopsignal.model.forest import predicted_purchase
from shopsignal.model.registry import PURCHASE_MODEL, FittedModel, Registry
from shopsignal.model.splits import SEED, TEST, TRAIN, random_split, get_train_and_test
from shopsignal.operators.ranks import label_counts, compute_roc_auc, score_counts
from shopsignal.schemas import FEATURE_COLUMNS

# Saves MLlib a pass to infer the class count, which would also be just one if the data had no purchases.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_CONCURRENT_FITS = 6


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    MLlib's classifier merges sibling leaves that predict the same class. When purchases are the minority class
    in nearly every leaf, this prunes entire trees to their root. `keep_all_leaves` trains regression trees
    on the 0/1 label instead, which choose the same splits and preserve each leaf's purchase rate.
    """

    num_trees: int = 20
    max_depth: int = 5
    seed: int = SEED
    keep_all_leaves: bool = False

    def estimator(self) -> Estimator:
        forest_cls = (
            RandomForestRegressor if self.keep_all_leaves else RandomForestClassifier
        )
        return forest_cls(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and the train/test split used to fit and evaluate it."""

    model: FittedModel
    split: DataFrame
    train_rows: int
    test_rows: int

    def scored_sessions(self) -> DataFrame:
        """Return every session with its split, the model's prediction and the held-out `roc_auc`."""
        return with_probability(self.model.pipeline, self.split).select(
            "user_session",
            "label",
            "split_name",
            "probability",
            predicted_purchase(F.col("probability")),
            F.lit(self.model.roc_auc).alias("roc_auc"),
        )


def fit_pipeline(estimator: Estimator, rows: DataFrame) -> PipelineModel:
    """Fit a pipeline of a `VectorAssembler` and `estimator`, so the model accepts the four raw feature columns."""
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    if estimator.hasParam("labelCol"):
        rows = rows.withMetadata("label", _BINARY_LABEL_METADATA)
    return Pipeline(stages=[assembler, estimator]).fit(rows)


def fit_concurrently(spark: SparkSession, fit: Callable, arguments: Sequence) -> list:
    """Call `fit` on each argument concurrently, so executors stay busy between the jobs of any one fit."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


def with_probability(
    pipeline: PipelineModel, rows: DataFrame, name: str = "probability"
) -> DataFrame:
    """Add the predicted purchase probability. A null or NaN feature fails the job."""
    scored_df = pipeline.transform(rows)
    is_classifier = pipeline.stages[-1].hasParam("probabilityCol")
    probability = (
        vector_to_array(F.col("probability"))[1]
        if is_classifier
        else F.col("prediction")
    )
    return scored_df.select(*rows.columns, probability.alias(name))


def roc_auc_by(scored_df: DataFrame, *keys: str) -> dict[tuple, float | None]:
    """Collect the exact ROC AUC of `probability` for a small number of groups, such as cross-validation folds."""
    auc_df = compute_roc_auc(score_counts(scored_df, keys, "probability"), keys)
    return {tuple(row[key] for key in keys): row.roc_auc for row in auc_df.collect()}


def held_out_auc(scored_test_df: DataFrame) -> float | None:
    return roc_auc_by(scored_test_df, "split_name").get((TEST,))


def require_both_labels(rows: DataFrame, column: str, groups: Sequence) -> dict:
    """Return the row count for each `column` value in `groups`; raise if any group is missing a label."""
    counts = {
        row[column]: row for row in rows.groupBy(column).agg(*label_counts()).collect()
    }
    for part in groups:
        if part not in counts or not (
            counts[part].positives and counts[part].negatives
        ):
            raise MissingLabelError(
                f"the rows with {column} = {part} do not hold both labels"
            )
    return {part: counts[part].positives + counts[part].negatives for part in groups}


def train_forest(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> TrainingResult:
    """Train a random forest on a random 80% of the usable sessions and evaluate it on the other 20%."""
    started_at = datetime.now(timezone.utc)
    split_df = random_split(features.filter(is_training_row()), seed=settings.seed)
    input_df = split_df.select(*FEATURE_COLUMNS, "label", "split_name").persist()
    try:
        counts = require_both_labels(input_df, "split_name", (TRAIN, TEST))
        train_df, test_df = get_train_and_test(input_df)
        pipeline = fit_pipeline(settings.estimator(), train_df)
        roc_auc = held_out_auc(with_probability(pipeline, test_df))
    finally:
        input_df.unpersist()
    return TrainingResult(
        FittedModel(pipeline, roc_auc, started_at),
        split_df,
        counts[TRAIN],
        counts[TEST],
    )


def train_and_register(
    features: DataFrame,
    registry: Registry,
    settings: ForestSettings = ForestSettings(),
    name: str = PURCHASE_MODEL,
) -> TrainingResult:
    """Train a random forest and register it as the next version of `name`. Failed runs are also recorded."""
    started_at = datetime.now(timezone.utc)
    try:
        training_result = train_forest(features, settings)
    except Exception:
        registry.record_unregistered(
            name, started_at, settings.num_trees, settings.max_depth
        )
        raise
    registry.register(training_result.model, name)
    return training_result
