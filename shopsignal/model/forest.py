"""Convert saved random forests to column expressions, so scoring needs no join or shuffle.

A single forest of typical size compiles to nested conditionals that run in the JVM. Larger forests, multiple
forests and feature contributions would take too long to compile, so they are evaluated in Arrow UDFs instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.columns import double_sql
from shopsignal.schemas import FEATURE_COLUMNS

_MAX_COMPILED_NODES = 3_000
_MAX_COMPILED_DEPTH = 30


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as flat node arrays. A leaf has feature -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    purchase_rate: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "Forest":
        """Build a forest from its rows in the node table, given in any order."""
        nodes = nodes.sort_values(["tree_no", "node_no"])
        index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        children = np.column_stack(
            [
                index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", side]]))
                for side in ("left_no", "right_no")
            ]
        )
        feature = nodes["feature_index"].to_numpy(np.intp)
        leaves = np.flatnonzero(feature < 0)
        children[leaves] = leaves[:, None]
        return cls(
            roots=np.flatnonzero(nodes["node_no"] == 0),
            feature=feature,
            threshold=nodes["threshold"].to_numpy(),
            children=children,
            purchase_rate=(
                nodes["weight_1"] / (nodes["weight_0"] + nodes["weight_1"])
            ).to_numpy(),
        )

    def base_rate(self) -> float:
        """Return the baseline prediction: the mean purchase rate of the root nodes."""
        return float(self.purchase_rate[self.roots].mean())

    def levels(self) -> list[np.ndarray]:
        """Return the indices of the split nodes at each depth."""
        levels, nodes = [], self.roots
        while (split_nodes := nodes[self.feature[nodes] >= 0]).size:
            levels.append(split_nodes)
            nodes = self.children[split_nodes].ravel()
        return levels

    def credits(self) -> np.ndarray:
        """Return each feature's cumulative contribution to the purchase rate from the root to each node."""
        contributions = np.zeros((len(self.feature), len(FEATURE_COLUMNS)))
        for parents in self.levels():
            for children in self.children[parents].T:
                contributions[children] = contributions[parents]
                contributions[children, self.feature[parents]] += (
                    self.purchase_rate[children] - self.purchase_rate[parents]
                )
        return contributions


def predicted_purchase(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. Nulls are preserved."""
    return (probability > 0.5).cast("int").alias("predicted_purchase")


def probability(forest: Forest) -> Column:
    """Return the mean leaf purchase rate across trees, or null if any feature is null or NaN."""
    if (
        len(forest.feature) > _MAX_COMPILED_NODES
        or len(forest.levels()) > _MAX_COMPILED_DEPTH
    ):
        mean_rate = predict_probabilities([forest])[0]
    else:
        mean_rate = compile_forest_expression(forest, FEATURE_COLUMNS)

    # The lambda also excludes this projection from whole-stage codegen, which would put all trees
    # in one method too large for the JIT compiler and run about eight times slower.
    features = F.array(*(F.col(name).cast("double") for name in FEATURE_COLUMNS))
    return F.when(
        F.forall(features, lambda value: value.isNotNull() & ~F.isnan(value)), mean_rate
    )


def compile_forest_expression(forest: Forest, feature_cols: Sequence[str]) -> Column:
    """Compile the forest to nested conditionals on `feature_cols` that compute the mean leaf purchase rate."""
    return F.expr(
        _sum_sql([_tree_sql(forest, root, feature_cols) for root in forest.roots])
    ) / len(forest.roots)


def predict_probabilities(forests: Sequence[Forest]) -> Column:
    """Return an array with one probability per forest. Features must not be null or NaN."""
    evaluators = [
        _make_forest_evaluator(forest, forest.purchase_rate) for forest in forests
    ]
    return _apply_matrix_udf(
        lambda batch: np.column_stack([evaluate(batch) for evaluate in evaluators])
    )


def predict_with_selected_forest(
    forests: Sequence[Forest], forest_index: Column
) -> Column:
    """Return the probability from the forest at `forest_index`, or null if the index is null."""
    evaluators = [
        _make_forest_evaluator(forest, forest.purchase_rate) for forest in forests
    ]

    def evaluate_selected(batch: np.ndarray) -> np.ndarray:
        probabilities = np.zeros((len(batch), 1))
        for index, evaluate in enumerate(evaluators):
            mask = batch[:, -1] == index
            if mask.any():
                probabilities[mask, 0] = evaluate(batch[mask])
        return probabilities

    return F.when(
        forest_index.isNotNull(), _apply_matrix_udf(evaluate_selected, forest_index)[0]
    )


def feature_contributions(forest: Forest) -> Column:
    """Return an array of per-feature contributions, followed by the predicted probability."""
    return _apply_matrix_udf(
        _make_forest_evaluator(
            forest, np.column_stack([forest.credits(), forest.purchase_rate])
        )
    )


def _tree_sql(forest: Forest, node: int, feature_cols: Sequence[str]) -> str:
    if forest.feature[node] < 0:
        return double_sql(forest.purchase_rate[node])
    left, right = (
        _tree_sql(forest, child, feature_cols) for child in forest.children[node]
    )
    return f"if({feature_cols[forest.feature[node]]} <= {double_sql(forest.threshold[node])}, {left}, {right})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum, so nesting stays shallow even with many trees."""
    middle = len(terms) // 2
    return (
        f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"
        if middle
        else terms[0]
    )


def _make_forest_evaluator(
    forest: Forest, node_values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that averages `node_values` over the leaves each feature row reaches.

    The closure captures only plain array data, so executors can run it without this package installed.
    """
    roots = forest.roots
    feature = forest.feature
    threshold = forest.threshold
    children = forest.children.ravel()
    depth = len(forest.levels())

    def evaluate(batch: np.ndarray) -> np.ndarray:
        values = batch.ravel()
        row_offsets = np.arange(len(batch)) * batch.shape[1]
        total = 0.0
        for root in roots:
            nodes = np.full(len(batch), root)
            for _ in range(depth):
                nodes = children[
                    2 * nodes
                    + (values[row_offsets + feature[nodes]] > threshold[nodes])
                ]
            total = total + node_values[nodes]
        return total / len(roots)

    return evaluate


def _apply_matrix_udf(
    matrix_fn: Callable[[np.ndarray], np.ndarray], *extra_cols: Column
) -> Column:
    """Apply `matrix_fn` to Arrow batches of the feature columns followed by `extra_cols`."""

    @F.arrow_udf("array<double>")
    def walk_forest(*columns: pa.Array) -> pa.Array:
        result = matrix_fn(
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
        )
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return walk_forest(
        *(
            column.cast("double")
            for column in (*map(F.col, FEATURE_COLUMNS), *extra_cols)
        )
    )
