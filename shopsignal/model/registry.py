"""Model registry that tracks training runs and registered model versions."""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopsignal.errors import JobError, NoModelError
from shopsignal.model.forest import Forest
from shopsignal.schemas import NODE_SCHEMA, RUN_SCHEMA, TRIAL_SCHEMA
from shopsignal.sources import files
from shopsignal.sources.tables import Table
from shopsignal.sources.workspace import create_literal_df, new_folder

log = logging.getLogger(__name__)

# The name under which the purchase model is registered and looked up.
PURCHASE_MODEL = "PurchasePredictionModel"

# Runs are recorded under this experiment unless another is specified.
DEFAULT_EXPERIMENT = "ecommerce_purchase_prediction"

_PIPELINES_DIR = "pipelines"


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline (assembler and random forest) with its run metadata."""

    pipeline: PipelineModel
    roc_auc: float | None
    started_at: datetime


@dataclass(frozen=True)
class Registry:
    """A file-based registry of saved pipelines and the `model_runs`, `forest_nodes` and `model_trials` tables.

    Storage is append-only. The run record is written last, so partially written runs are never visible.
    If concurrent runs register the same version, the higher run ID takes precedence. New runs are recorded
    under `experiment`.
    """

    spark: SparkSession
    path: str
    experiment: str = DEFAULT_EXPERIMENT

    def runs(self) -> DataFrame:
        """Return all runs. Failed runs and rejected candidates have a null version."""
        table = self._runs()
        return (
            table.read()
            if table.exists()
            else create_literal_df(self.spark, [], RUN_SCHEMA)
        )

    def trials(self) -> DataFrame:
        """Return all experiment trials, with their hyperparameters and ROC AUC."""
        return self._trials().read()

    def versions(self, model_name: str = PURCHASE_MODEL) -> DataFrame:
        return self.runs().where(
            (F.col("model_name") == model_name) & F.isnotnull("model_version")
        )

    def latest(self, model_name: str = PURCHASE_MODEL) -> Row:
        """Return the run with the model's highest version, or raise `NoModelError` if there is none."""
        run = (
            self.versions(model_name)
            .orderBy(F.desc("model_version"), F.desc("run_id"))
            .first()
        )
        if run is None:
            raise NoModelError(
                f"no version of {model_name} is registered in {self.path}"
            )
        return run

    def with_sizes(self, runs: DataFrame, *sort_cols: str) -> Iterator[Row]:
        """Iterate lazily over `runs`, ordered by `sort_cols`, adding the `node_count` of each run's forest."""
        if not self._nodes().exists():
            return (
                runs.withColumn("node_count", F.lit(0))
                .orderBy(*sort_cols)
                .toLocalIterator()
            )
        sizes = (
            self._nodes().read().groupBy("run_id").agg(F.count("*").alias("node_count"))
        )
        return (
            runs.join(sizes, "run_id", "left")
            .fillna({"node_count": 0})
            .orderBy(*sort_cols)
            .toLocalIterator()
        )

    def forests(self, run_ids: Sequence[int]) -> list[Forest]:
        """Load forests into driver memory, in `run_ids` order. Use `with_sizes` to check their size first."""
        if not run_ids:
            return []
        nodes = (
            self._nodes()
            .read()
            .where(F.col("run_id").isin(list(run_ids)))
            .toArrow()
            .to_pandas()
        )
        nodes_by_run = dict(iter(nodes.groupby("run_id")))
        if missing := set(run_ids) - set(nodes_by_run):
            raise NoModelError(
                f"{self.path} holds no forest for runs {sorted(missing)}"
            )
        return [Forest.from_nodes(nodes_by_run[run_id]) for run_id in run_ids]

    def forest(self, run: Row) -> Forest:
        return self.forests([run.run_id])[0]

    def pipeline(self, run: Row) -> PipelineModel:
        """Load the run's saved MLlib pipeline, which takes the four unassembled feature columns as input."""
        path = self._pipeline_path(run.model_name, run.model_version, run.run_id)
        if not files.exists(self.spark, path):
            raise NoModelError(f"there is no saved pipeline at {path}")
        return PipelineModel.load(path)

    def register(self, model: FittedModel, model_name: str = PURCHASE_MODEL) -> int:
        """Save a model as the next version of `model_name`, record its run, and return the version."""
        version = (
            self.versions(model_name).agg(F.max("model_version")).first()[0] or 0
        ) + 1
        run_id = time.time_ns()
        path = self._pipeline_path(model_name, version, run_id)
        model.pipeline.save(path)
        forest = model.pipeline.stages[-1]
        (forest_path,) = files.matching(self.spark, f"{path}/stages/*{forest.uid}")
        nodes = _read_saved_nodes(self.spark, forest, forest_path)
        self._nodes().append(
            nodes.select(F.lit(run_id).cast("bigint").alias("run_id"), "*")
        )

        params = (forest.getOrDefault("numTrees"), forest.getOrDefault("maxDepth"))
        run = (
            run_id,
            model_name,
            version,
            model.started_at,
            datetime.now(timezone.utc),
            *params,
            model.roc_auc,
        )
        self._record(run)
        log.info(
            "Registered version %d of %s, with ROC-AUC %s",
            version,
            model_name,
            model.roc_auc,
        )
        return version

    def record_unregistered(
        self,
        model_name: str,
        started_at: datetime,
        num_trees: int,
        max_depth: int,
        roc_auc: float | None = None,
    ) -> None:
        """Record a run that failed or whose model will not be served, without assigning a version."""
        self._record(
            (
                time.time_ns(),
                model_name,
                None,
                started_at,
                None,
                num_trees,
                max_depth,
                roc_auc,
            )
        )

    def record_trials(
        self, experiment: str, trials: Sequence[tuple[str, int, int, float | None]]
    ) -> None:
        """Record (model type, tree count, depth, ROC AUC) for models fitted only for comparison."""
        now = datetime.now(timezone.utc)
        rows = [(experiment, *trial, now) for trial in trials]
        self._trials().append(create_literal_df(self.spark, rows, TRIAL_SCHEMA))

    def fork(self, path: str) -> "Registry":
        """Create a registry at `path` with a copy of this registry's runs and forests."""
        if files.exists(self.spark, path):
            raise JobError(f"{path} already exists")
        fork = replace(self, path=path)
        for source, target in (
            (self._nodes(), fork._nodes()),
            (self._runs(), fork._runs()),
        ):
            if source.exists():
                target.append(source.read())
        return fork

    def own_paths(self) -> list[str]:
        """Return the paths managed by the registry. Its directory may also contain other tables."""
        return [
            self._runs().path,
            self._nodes().path,
            self._trials().path,
            f"{self.path}/{_PIPELINES_DIR}",
        ]

    def _record(self, run: tuple) -> None:
        self._runs().append(
            create_literal_df(self.spark, [(*run, self.experiment)], RUN_SCHEMA)
        )

    def _runs(self) -> Table:
        return Table(self.spark, f"{self.path}/model_runs.parquet", RUN_SCHEMA)

    def _nodes(self) -> Table:
        return Table(self.spark, f"{self.path}/forest_nodes.parquet", NODE_SCHEMA)

    def _trials(self) -> Table:
        return Table(self.spark, f"{self.path}/model_trials.parquet", TRIAL_SCHEMA)

    def _pipeline_path(self, model_name: str, version: int, run_id: int) -> str:
        return f"{self.path}/{_PIPELINES_DIR}/{model_name}/{version}/{run_id}"


def get_latest_versions(runs: DataFrame) -> DataFrame:
    """Return run counts and latest-version metadata for each model name."""
    metadata = F.struct(
        "model_version",
        "run_id",
        "registered_at",
        "num_trees",
        "max_depth",
        "logged_auc",
    )
    return (
        runs.groupBy("model_name")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.isnull("model_version")).alias("failed_runs"),
            F.max(F.when(F.isnotnull("model_version"), metadata)).alias("latest"),
        )
        .select("model_name", "run_count", "failed_runs", "latest.*")
    )


def extract_forest(spark: SparkSession, pipeline: PipelineModel) -> Forest:
    """Extract the forest from a fitted pipeline. MLlib exposes tree nodes only through the saved model."""
    forest = pipeline.stages[-1]
    path = new_folder(spark, "forest")
    forest.save(path)
    return Forest.from_nodes(
        _read_saved_nodes(spark, forest, path).toArrow().to_pandas()
    )


def _read_saved_nodes(spark: SparkSession, forest: Model, path: str) -> DataFrame:
    """Read the MLlib forest saved at `path` as node table rows, without `run_id`."""
    node = F.col("nodeData")
    stats = node.impurityStats
    # A classifier stores a weight per class; a regressor stores the total weight and the label sum.
    weight_0 = (
        stats[0]
        if isinstance(forest, RandomForestClassificationModel)
        else stats[0] - stats[1]
    )
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree_no"),
        node.id.alias("node_no"),
        node.split.featureIndex.alias("feature_index"),
        F.coalesce(F.get(node.split.leftCategoriesOrThreshold, 0), F.lit(0.0)).alias(
            "threshold"
        ),
        node.leftChild.alias("left_no"),
        node.rightChild.alias("right_no"),
        weight_0.alias("weight_0"),
        stats[1].alias("weight_1"),
    )
