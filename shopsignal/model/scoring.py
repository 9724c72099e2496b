"""Score prediction requests and sessions with registered models."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopsignal.functions.totals import has_finite_features
from shopsignal.model.forest import (
    Forest,
    feature_contributions,
    predicted_purchase,
    probability,
)
from shopsignal.model.registry import PURCHASE_MODEL, Registry
from shopsignal.model.training import with_probability
from shopsignal.schemas import FEATURE_COLUMNS

# Feature contribution column names, in the same order as FEATURE_COLUMNS.
_CONTRIBUTION_COLUMNS = ("from_views", "from_carts", "from_value", "from_duration")


class Scorer:
    """Scores batch or streaming DataFrames with one registered model version."""

    def __init__(self, registry: Registry, run: Row):
        self.run = run
        self._probability = probability(registry.forest(run))

    @classmethod
    def latest(cls, registry: Registry, model_name: str = PURCHASE_MODEL) -> "Scorer":
        return cls(registry, registry.latest(model_name))

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add `model_version`, `probability` and `predicted_purchase` to feature rows."""
        return self._with_answer(sessions, self._probability)

    def answer(self, requests: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `passthrough_cols` and each request's prediction, which is null unless its features are finite."""
        scored = self._with_answer(
            requests, F.when(has_finite_features(), self._probability)
        )
        return scored.select(
            *passthrough_cols, "model_version", "probability", "predicted_purchase"
        )

    def _with_answer(self, df: DataFrame, probability_col: Column) -> DataFrame:
        scored = df.withColumns(
            {
                "model_version": F.lit(self.run.model_version),
                "probability": probability_col,
            }
        )
        return scored.select("*", predicted_purchase(F.col("probability")))


def deduplicate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Select distinct `request_id`, `extra_cols` and features, since the request log contains duplicates."""
    return requests.select("request_id", *extra_cols, *FEATURE_COLUMNS).distinct()


def score_with_latest_version(
    requests: DataFrame, registry: Registry, model_name: str = PURCHASE_MODEL
) -> DataFrame:
    """Score each distinct request with the latest model version."""
    return Scorer.latest(registry, model_name).answer(
        deduplicate_requests(requests), "request_id"
    )


def explain_requests(requests: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each valid request's probability into the base rate and per-feature contributions."""
    contributions = F.col("parts")
    return (
        deduplicate_requests(requests.filter(has_finite_features()))
        .withColumn("parts", feature_contributions(forest))
        .select(
            "request_id",
            F.lit(forest.base_rate()).alias("base_value"),
            *(
                contributions[i].alias(name)
                for i, name in enumerate((*_CONTRIBUTION_COLUMNS, "probability"))
            ),
        )
    )


def score_with_pipelines(
    requests: DataFrame, pipelines: dict[str, PipelineModel]
) -> DataFrame:
    """Return `request_id`, `is_valid` and one probability column per pipeline, named after its key."""
    # MLlib rejects invalid features, so score those requests with zeros and null out their results afterwards.
    is_valid = F.col("is_valid")
    df = deduplicate_requests(requests).withColumn("is_valid", has_finite_features())
    df = df.withColumns(
        {name: F.when(is_valid, F.col(name)).otherwise(0.0) for name in FEATURE_COLUMNS}
    )
    for name, pipeline in pipelines.items():
        df = with_probability(pipeline, df, f"_{name}")
    return df.select(
        "request_id",
        is_valid,
        *(F.when(is_valid, F.col(f"_{name}")).alias(name) for name in pipelines),
    )
