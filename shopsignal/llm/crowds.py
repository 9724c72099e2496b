"""Collapse dense clusters of near-duplicate vectors into single nodes, so links are counted, not materialized.

A *point* is a distinct vector, and its `weight` is the number of rows with that vector. By the triangle inequality,
points within half the threshold angle of a centroid are all linked to each other. The neighbour search then
only has to find nodes close enough to a cluster's boundary, which are compared with all of its points
in blocks. Cluster assignment affects the cost, but not which pairs count as links.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal.llm.projection_trees import map_leaves
from shopsignal.llm.vector_blocks import (
    BLOCK_ROWS,
    EDGE_SCHEMA,
    Block,
    cosines_to_angles,
    normalize_vectors,
)
from shopsignal.operators.lookup import salted_join
from shopsignal.sources.workspace import Scratch

# Each pass can collapse a whole leaf into one node, so four are enough for billions of points.
_PASSES = 4
# Upper bound on the angular error from rounding a centroid to single precision.
_ANGLE_ERROR = 1e-6

_LINK_COUNT_SCHEMA = (
    "point bigint, node bigint, crowd bigint, n_links bigint, cosine double"
)


def build_dense_clusters(
    points: DataFrame, threshold: float, min_weight: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and the points with their assigned `node`. A node's ID is its smallest point ID.

    Each node has a `vector`, a `weight` and a `radius`, which is 0 unless the node is a cluster.
    """
    assignments = points.withColumn("node", F.col("point"))
    nodes = assignments.select("node", "vector", F.lit(0.0).alias("radius"), "weight")
    previous_checkpoints = []
    schema = to_arrow_schema(
        nodes.withColumn("crowd", F.lit(None).cast("bigint")).schema
    )
    for tree_id in range(_PASSES):
        merged = scratch.store(
            map_leaves(
                nodes, [tree_id], partial(_merge_leaf, threshold, min_weight), schema
            )
        )
        node_to_cluster = merged.where(F.isnotnull("crowd")).select("node", "crowd")
        if node_to_cluster.isEmpty():
            scratch.release(merged)
            break
        with_cluster = salted_join(assignments, node_to_cluster, ["node"], "left")
        assignments = scratch.store(
            with_cluster.withColumn("node", F.coalesce("crowd", "node")).drop("crowd")
        )
        scratch.release(*previous_checkpoints)
        nodes = merged.where(F.isnull("crowd")).drop("crowd")
        previous_checkpoints = [merged, assignments]
    return nodes, assignments


def verify_candidate_links(
    candidates: DataFrame,
    nodes: DataFrame,
    assignments: DataFrame,
    threshold: float,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links among `candidates`, and each `point` with its `node` and `n_links` (linked rows).

    Candidates and links are node pairs listed in both directions. A link's cosine is that of its closest points.
    """
    endpoints = nodes.select(
        "node",
        F.struct((F.col("radius") > 0).alias("is_crowd"), "weight", "node").alias(
            "own"
        ),
    )
    pairs = salted_join(candidates, endpoints, ["node"])
    pairs = scratch.store(
        salted_join(
            pairs,
            endpoints.toDF("neighbour", "other"),
            ["neighbour"],
            key_source=candidates,
        )
    )
    singleton_pairs = pairs.where(~F.col("own.is_crowd") & ~F.col("other.is_crowd"))
    points_with_nodes = salted_join(
        assignments.select("point", "node"), endpoints, ["node"]
    )
    link_counts = points_with_nodes.select(
        "point", "node", (F.col("own.weight") - 1).alias("n_links")
    )
    link_counts = link_counts.union(
        singleton_pairs.select("node", "node", "other.weight")
    )
    links = singleton_pairs.select(*EDGE_SCHEMA.names)

    # When both nodes are clusters, the lower-weight one probes the higher-weight one.
    probe_pairs = pairs.where(
        F.col("own.is_crowd") & (F.col("own") > F.col("other"))
    ).select("node", "neighbour")
    if not probe_pairs.isEmpty():
        cluster_link_counts = _count_cluster_links(
            probe_pairs.toDF("crowd", "node"), assignments, threshold, scratch
        )
        cluster_links = (
            cluster_link_counts.where(F.col("node") != F.col("crowd"))
            .groupBy("node", "crowd")
            .agg(F.max("cosine"))
        )
        link_counts = link_counts.union(
            cluster_link_counts.select(*link_counts.columns)
        )
        links = links.union(cluster_links).union(
            cluster_links.select("crowd", "node", "max(cosine)")
        )
    return links, link_counts.groupBy("point", "node").agg(
        F.sum("n_links").alias("n_links")
    )


def _merge_leaf(
    threshold: float, min_weight: int, leaf: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the leaf's nodes with their cluster ID in `crowd` (null if unclustered), then the clusters as new nodes."""
    block = Block.of(leaf)
    weights = leaf["weight"].to_numpy()
    cluster_ids = block.nodes.copy()
    is_unclustered = np.ones(len(leaf), bool)
    clusters = []
    for members, centroid, radius in _find_dense_clusters(
        block, weights, threshold, min_weight
    ):
        cluster_ids[members], is_unclustered[members] = (
            block.nodes[members].min(),
            False,
        )
        clusters.append(
            dict(
                zip(
                    leaf.schema.names,
                    (
                        cluster_ids[members[0]],
                        centroid.tolist(),
                        radius,
                        weights[members].sum(),
                    ),
                )
            )
        )
    yield (
        labelled := leaf.append_column(
            "crowd", pa.array(cluster_ids, mask=is_unclustered)
        )
    )
    if clusters:
        yield pa.RecordBatch.from_pylist(clusters, labelled.schema)


def _find_dense_clusters(
    block: Block, weights: np.ndarray, threshold: float, min_weight: int
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield the row indices, centroid and radius of disjoint clusters built from high-degree nodes' neighbours."""
    adjacency = block.units @ block.units.T >= threshold
    is_unvisited = np.ones(len(weights), bool)
    weighted_degrees = adjacency @ weights
    for seed in np.argsort(-weighted_degrees, kind="stable")[
        : np.count_nonzero(weighted_degrees >= min_weight)
    ]:
        if (
            not is_unvisited[seed]
            or len(neighbours := np.flatnonzero(adjacency[seed] & is_unvisited)) < 2
        ):
            continue
        is_unvisited[neighbours] = False
        centroid = weights[neighbours] @ block.units[neighbours]
        centroid /= np.linalg.norm(centroid)
        bounding_radii = (
            cosines_to_angles(block.units[neighbours] @ centroid)
            + block.radii[neighbours]
            + _ANGLE_ERROR
        )
        is_member = 2 * bounding_radii <= math.acos(threshold)
        if (
            np.count_nonzero(is_member) > 1
            and weights[neighbours[is_member]].sum() >= min_weight
        ):
            yield neighbours[is_member], centroid, bounding_radii[is_member].max()


def _count_cluster_links(
    probe_pairs: DataFrame, assignments: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Compare each cluster with its probe nodes. A task pairs one member `block` with one probe block (`party`)."""
    is_probe = F.col("node") != F.col("crowd")
    with_self_pairs = probe_pairs.union(probe_pairs.select("crowd", "crowd").distinct())
    points = scratch.store(salted_join(assignments, with_self_pairs, ["node"]))
    block_counts = points.groupBy("crowd").agg(
        F.ceil(F.count_if(~is_probe) / BLOCK_ROWS).alias("blocks"),
        F.ceil(F.count_if(is_probe) / BLOCK_ROWS).alias("parties"),
    )

    def assign_blocks(block_count_col: str, should_replicate: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("point"), block_count_col))
        return F.explode(
            F.when(
                should_replicate, F.sequence(F.lit(0), F.col(block_count_col) - 1)
            ).otherwise(hashed_block)
        )

    with_blocks = salted_join(points, block_counts, ["crowd"]).withColumn(
        "block", assign_blocks("blocks", is_probe)
    )
    block_pairs = with_blocks.withColumn(
        "party", assign_blocks("parties", ~is_probe)
    ).groupBy("crowd", "block", "party")
    return scratch.replace(
        points,
        block_pairs.applyInArrow(
            lambda rows: _count_links(threshold, rows), _LINK_COUNT_SCHEMA
        ),
    )


def _count_links(threshold: float, rows: pa.Table) -> pa.Table:
    """Compare probes with cluster members and return each linked point's total neighbour weight and max cosine."""
    unit_vectors = normalize_vectors(rows["vector"].combine_chunks())
    weights = rows["weight"].to_numpy()
    is_probe = rows["node"].to_numpy() != rows["crowd"].to_numpy()
    similarity_matrix = unit_vectors[is_probe] @ unit_vectors[~is_probe].T
    link_counts = np.zeros(len(rows), np.int64)
    max_cosines = np.zeros(len(rows))
    for side_mask, cosines in (
        (is_probe, similarity_matrix),
        (~is_probe, similarity_matrix.T),
    ):
        link_counts[side_mask], max_cosines[side_mask] = (
            cosines >= threshold
        ) @ weights[~side_mask], cosines.max(axis=1, initial=-1)
    link_stats = (
        rows.select(["point", "node", "crowd"])
        .append_column("n_links", [link_counts])
        .append_column("cosine", [max_cosines])
    )
    return link_stats.filter(link_counts > 0)
