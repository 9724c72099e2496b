"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and a
path of n nodes converges in about log n iterations.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.lookup import salted_join
from shopsignal.sources.workspace import Scratch


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has the columns `high` and `low`, with `high` greater than `low`.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges.distinct())
        steps = cycle((_large_star, _small_star))
        while not _is_star_forest(edges):
            edges = scratch.replace(edges, next(steps)(edges))
        return scratch.keep(edges).select(
            F.col("high").alias("node"), F.col("low").alias("root")
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(_symmetrize_edges(edges), "node", "neighbour")
    larger_neighbours = edges_with_min.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("high"), F.least("least", "node").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges, "high", "low")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    return salted_join(
        edges,
        edges.groupBy(node_col).agg(F.min(neighbour_col).alias("least")),
        [node_col],
    )
