"""Find near-duplicate embeddings using NN-descent.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures" (2011). A link is a pair whose cosine similarity meets the threshold.

1. Collapse identical vectors, and dense clusters of near-identical ones (`crowds`), into weighted nodes.
2. Initialise a short neighbour list for each node from random projection trees. Larger tables use more trees.
3. In each iteration, every node with a new neighbour samples its neighbours and is compared with their
   neighbours. A list that fills up with links doubles in capacity, so links are never evicted.
4. Once an iteration finds no new links and barely changes the lists, audit recall against a brute-force search
   on a sample of nodes. If recall is too low, build more trees and resume the descent. The sample grows until
   enough of its nodes have links or it covers all nodes. Links found by the audit are included in the result.

Cost scales with the number of vectors plus the number of links between distinct nodes. A node on the boundary
of a dense cluster is compared with all its members. Sparser links require a larger audit sample: with almost no
links, the audit compares all pairs, since that is the only way to verify that none were missed.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.errors import JobError
from shopsignal.functions.columns import is_finite
from shopsignal.llm.crowds import build_dense_clusters, verify_candidate_links
from shopsignal.llm.projection_trees import map_leaves
from shopsignal.llm.texts import id_column, map_batches
from shopsignal.llm.vector_blocks import (
    BLOCK_ROWS,
    EDGE_SCHEMA,
    NODE_COLUMNS,
    exact_links,
    leaf_neighbours,
    visit_results,
)
from shopsignal.operators.components import find_component_roots
from shopsignal.operators.lookup import salted_join
from shopsignal.sources.workspace import Scratch

log = logging.getLogger(__name__)

# Pairs this close to the threshold may fall on either side of it, depending on floating-point summation order.
_ROUNDING_TOLERANCE = 1e-12
# Up to this many nodes, the configured number of trees is used without scaling.
_SMALL_TABLE_ROWS = 64 * BLOCK_ROWS
# Approximate maximum number of audited nodes held in memory at once.
_AUDIT_BLOCK_SIZE = 8_192
# Neighbour lists have converged once an iteration changes at most this fraction of entries, as in Dong et al.
_CONVERGENCE_THRESHOLD = 0.001


@dataclass(frozen=True)
class DescentSettings:
    """Configuration for NN-descent and its recall audit.

    `threshold` is the minimum cosine similarity for a link. Neighbour lists are initialised with `neighbours`
    entries from `trees` trees. The audit runs a brute-force search for about `audit_size` hash-sampled nodes,
    growing the sample until `linked_probes` of them have links. While their mean recall is below `min_recall`,
    the number of trees is doubled; the job fails after `max_audits` audits. With the defaults, the Chernoff bound
    gives a search with recall below 0.9 less than a 1% chance of passing any audit.
    Clusters of at least `crowd_size` rows with near-identical vectors are collapsed into one node.
    """

    threshold: float = 0.95
    neighbours: int = 8
    trees: int = 8
    audit_size: int = 1_000
    min_recall: float = 0.98
    max_audits: int = 5
    crowd_size: int = 32
    linked_probes: int = 128

    def __post_init__(self):
        counts = (
            self.neighbours,
            self.trees,
            self.audit_size,
            self.max_audits,
            self.linked_probes,
        )
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and neighbours, trees and audits must be at least 1"
            )

    def first_trees(self, node_count: int) -> int:
        """Scale the initial tree count by table size, as each doubling adds a split that may separate a linked pair."""
        collision_probability = 1 - math.acos(self.threshold) / math.pi
        return math.ceil(
            self.trees
            / collision_probability ** math.log2(max(1, node_count / _SMALL_TABLE_ROWS))
        )


@dataclass(frozen=True)
class SimilarityGraph:
    """The links between nodes and the mapping of rows to nodes. All rows in a node are linked to each other.

    `members` has `vec_id`, `node` (the smallest id in that node) and `n_links` (the number of linked rows).
    `links` has `node`, `neighbour` and the `cosine` of their closest vectors, in both directions. `recall` is
    the audited recall: 1 if the audit covered all nodes, or None if there are no links between nodes.
    """

    members: DataFrame
    links: DataFrame
    recall: float | None


def cluster_embeddings(
    embeddings: DataFrame, settings: DescentSettings = DescentSettings()
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and `kept` (true for that id) per `vec_id`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Rows with a null id are dropped. Rows with the same id are deduplicated,
    keeping the greatest valid vector. Empty input produces an empty result.
    """
    graph = build_similarity_graph(embeddings, settings)
    edges = (
        graph.links.filter(F.col("node") > F.col("neighbour"))
        .select("node", "neighbour")
        .toDF("high", "low")
    )
    component = F.coalesce("root", "node")
    return salted_join(
        graph.members, find_component_roots(edges), ["node"], "left"
    ).select(
        "vec_id",
        "n_links",
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def build_similarity_graph(
    embeddings: DataFrame, settings: DescentSettings = DescentSettings()
) -> SimilarityGraph:
    """Build a graph from the `embedding` of each `vec_id`. Cosine similarity is computed in double precision."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_valid = F.forall(embedding, is_finite) & F.exists(
        embedding, lambda value: value != 0
    )
    by_id = embeddings.filter(F.isnotnull("vec_id")).groupBy(id_column("vec_id"))
    with Scratch(embeddings.sparkSession) as scratch:
        vectors = scratch.store(
            by_id.agg(F.max(F.when(is_valid, embedding)).alias("vector"))
        )
        by_vector = vectors.filter(F.isnotnull("vector")).groupBy("vector")
        points = scratch.store(
            by_vector.agg(F.min("vec_id").alias("point"), F.count("*").alias("weight"))
        )
        point = F.coalesce("point", "vec_id").alias("point")
        vectors = scratch.replace(
            vectors,
            salted_join(vectors, points, ["vector"], "left").select("vec_id", point),
        )

        nodes, assignments = build_dense_clusters(
            points, settings.threshold, settings.crowd_size, scratch
        )
        candidates, recall = _NeighbourDescent(
            nodes.select(*NODE_COLUMNS), settings, scratch
        ).run()
        links, degrees = verify_candidate_links(
            candidates, nodes, assignments, settings.threshold, scratch
        )
        members = salted_join(vectors, degrees, ["point"], "left").select(
            "vec_id",
            F.coalesce("node", "vec_id").alias("node"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return SimilarityGraph(
            scratch.keep(scratch.store(members)),
            scratch.keep(scratch.store(links)),
            recall,
        )


@dataclass(frozen=True)
class _NeighbourDescent:
    """Refines a k-NN graph with one row per `node` and `neighbour`. `fresh` marks rows added by the latest update."""

    nodes: DataFrame
    settings: DescentSettings
    scratch: Scratch

    def run(self) -> tuple[DataFrame, float | None]:
        """Return linked node pairs and their audited recall. Pairs involving a dense cluster are only candidates."""
        node_count = self.nodes.count()
        knn_graph = None
        tree_count = 0
        ground_truth, is_exhaustive = self._true_links(node_count)
        is_link = F.col("cosine") >= self.settings.threshold
        for _ in range(self.settings.max_audits):
            tree_ids = range(
                tree_count, max(self.settings.first_trees(node_count), 2 * tree_count)
            )
            knn_graph = self._updated(knn_graph, self._from_trees(tree_ids))
            tree_count = tree_ids.stop
            iteration = 0
            while not (iteration and self._has_settled(knn_graph)):
                knn_graph = self._updated(
                    knn_graph, self._from_visits(knn_graph, iteration)
                )
                iteration = iteration + 1
            recall = _recall(ground_truth, knn_graph)
            log.info(
                "Recall is %s after %d trees and %d rounds of descent",
                recall,
                tree_count,
                iteration,
            )
            audit_passed = (
                is_exhaustive if recall is None else recall >= self.settings.min_recall
            )
            if audit_passed:
                if recall is not None and recall < 1:
                    knn_graph = self._updated(knn_graph, ground_truth)
                    recall = 1.0 if is_exhaustive else recall
                return knn_graph.filter(is_link).select(*EDGE_SCHEMA.names), recall
        raise JobError(
            f"{tree_count} trees do not give a recall of {self.settings.min_recall}"
        )

    def _true_links(self, node_count: int) -> tuple[DataFrame, bool]:
        """Return the ground-truth links of the audit sample, and whether the sample covers all nodes."""
        hash_bucket = F.pmod(F.xxhash64("node"), F.lit(max(1, node_count)))
        ground_truth, start = None, 0
        while True:
            end = start + min(max(start, self.settings.audit_size), _AUDIT_BLOCK_SIZE)
            probes = self.nodes.filter(hash_bucket.between(start, end - 1)).toArrow()
            links = map_batches(
                self.nodes,
                partial(
                    exact_links, probes, self.settings.threshold + _ROUNDING_TOLERANCE
                ),
                EDGE_SCHEMA,
            )
            ground_truth = (
                self.scratch.store(links)
                if ground_truth is None
                else self.scratch.replace(ground_truth, ground_truth.union(links))
            )
            if (
                end >= node_count
                or ground_truth.select("node").distinct().count()
                >= self.settings.linked_probes
            ):
                return ground_truth, end >= node_count
            start = end

    def _has_settled(self, knn_graph: DataFrame) -> bool:
        is_new_link = F.col("fresh") & (F.col("cosine") >= self.settings.threshold)
        new_links, new_entries, total_entries = knn_graph.agg(
            F.count_if(is_new_link), F.count_if("fresh"), F.count("*")
        ).first()
        return not new_links and new_entries <= _CONVERGENCE_THRESHOLD * total_entries

    def _from_trees(self, tree_ids: range) -> DataFrame:
        return map_leaves(
            self.nodes,
            tree_ids,
            partial(leaf_neighbours, self.settings.neighbours),
            EDGE_SCHEMA,
        )

    def _from_visits(self, knn_graph: DataFrame, iteration: int) -> DataFrame:
        """Return neighbours of neighbours that are similar enough to enter a neighbour list.

        Every node with a new entry samples neighbours as pivots. Longer lists yield more candidates per pivot,
        so fewer pivots are sampled.
        """
        threshold = self.settings.threshold
        k = self.settings.neighbours
        by_node = Window.partitionBy("node")
        sample_order = by_node.orderBy(
            F.col("cosine") < threshold,
            F.xxhash64("node", "neighbour", F.lit(iteration)),
        )
        has_new_entry = F.bool_or("fresh").over(by_node)
        is_sampled = F.row_number().over(sample_order) <= F.greatest(
            k * k / F.count("*").over(by_node), F.lit(2)
        )
        cutoff = F.least(F.min("cosine").over(by_node), F.lit(threshold))
        flagged = knn_graph.withColumns(
            {
                "pivot": F.col("neighbour"),
                "bar": cutoff,
                "is_made": has_new_entry & is_sampled,
            }
        )
        probes = flagged.filter("is_made").select("node", "pivot", "bar")

        pivot_neighbours = knn_graph.select(
            F.col("node").alias("pivot"), F.col("neighbour").alias("node")
        )
        pivot_neighbours = pivot_neighbours.join(probes, "pivot", "left_semi")
        block_pairs = self._in_blocks(probes, "visitors", "bar").join(
            self._in_blocks(pivot_neighbours, "hosts"), "pivot"
        )
        return map_batches(
            block_pairs.select("visitors", "hosts"), visit_results, EDGE_SCHEMA
        )

    def _in_blocks(self, df: DataFrame, output_col: str, *extra_cols: str) -> DataFrame:
        """Collect each pivot's nodes and their vectors into arrays of bounded size."""
        block = F.floor(
            (F.row_number().over(Window.partitionBy("pivot").orderBy("node")) - 1)
            / BLOCK_ROWS
        )
        blocks = (
            df.join(self.nodes, "node")
            .withColumn("block", block)
            .groupBy("pivot", "block")
        )
        return blocks.agg(
            F.collect_list(F.struct(*NODE_COLUMNS, *extra_cols)).alias(output_col)
        ).drop("block")

    def _updated(self, knn_graph: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Merge each candidate pair into both nodes' neighbour lists, then truncate each list to its capacity."""
        both_directions = F.stack(
            F.lit(2), "node", "neighbour", "neighbour", "node"
        ).alias("node", "neighbour")
        entries = candidates.select(
            both_directions, "cosine", F.lit(True).alias("fresh")
        )
        if knn_graph is not None:
            entries = entries.unionByName(knn_graph.withColumn("fresh", F.lit(False)))
        deduplicated = entries.groupBy("node", "neighbour").agg(
            F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh")
        )
        by_node = Window.partitionBy("node")
        k = self.settings.neighbours
        link_count = F.count_if(F.col("cosine") >= self.settings.threshold).over(
            by_node
        )
        capacity = F.when(link_count < k, k).otherwise(
            k * F.pow(2, F.floor(F.log2(link_count / k)) + 1)
        )
        within_capacity = (
            F.row_number().over(by_node.orderBy(F.desc("cosine"), "neighbour"))
            <= capacity
        )
        top_neighbours = (
            deduplicated.withColumn("fits", within_capacity).filter("fits").drop("fits")
        )
        return (
            self.scratch.store(top_neighbours)
            if knn_graph is None
            else self.scratch.replace(knn_graph, top_neighbours)
        )


def _recall(ground_truth: DataFrame, knn_graph: DataFrame) -> float | None:
    """Return recall macro-averaged over the audited nodes, so that large clusters do not outweigh pairs."""
    joined = ground_truth.join(knn_graph.drop("cosine"), ["node", "neighbour"], "left")
    return (
        joined.groupBy("node")
        .agg((F.count("fresh") / F.count("*")).alias("share"))
        .agg(F.avg("share"))
        .first()[0]
    )
