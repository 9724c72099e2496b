"""Per-task helpers for vector similarity search: pairwise comparison of bounded-size blocks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 512

# A node represents vectors within angular distance `radius` of its `vector`.
NODE_COLUMNS = ("node", "vector", "radius")
EDGE_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbour": pa.int64(), "cosine": pa.float64()}
)


class Block(NamedTuple):
    """A block of nodes whose vectors have the same dimension."""

    nodes: np.ndarray
    units: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        return cls(
            batch["node"].to_numpy(),
            normalize_vectors(batch["vector"]),
            batch["radius"].to_numpy(),
        )

    def cosines(self, other: "Block") -> np.ndarray:
        """Return an upper bound on cosine similarity for each node pair, exact when both radii are zero."""
        cosines = self.units @ other.units.T
        if self.radii.any() or other.radii.any():
            radius_sums = self.radii[:, None] + other.radii
            has_radius = radius_sums > 0
            cosines[has_radius] = np.cos(
                (cosines_to_angles(cosines[has_radius]) - radius_sums[has_radius]).clip(
                    min=0
                )
            )
        return cosines

    def edges(
        self, other: "Block", cosines: np.ndarray, mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the `EDGE_SCHEMA` columns for the pairs selected by `mask`, excluding self-loops."""
        rows, columns = np.nonzero(mask & (self.nodes[:, None] != other.nodes))
        return [self.nodes[rows], other.nodes[columns], cosines[rows, columns]]


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-dimension vectors into matrix rows. Prescaling avoids overflow and underflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by `vector` dimension, yielding (dimension, rows) pairs."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        yield from ((int(dim), batch.filter(dims == dim)) for dim in np.unique(dims))


def leaf_neighbours(count: int, leaf: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to its `count` nearest neighbours within the leaf."""
    block = Block.of(leaf)
    cosines = block.cosines(block)
    # Take one extra neighbour: each node's nearest is itself, and self-loops are dropped.
    nearest = np.argpartition(-cosines, min(count, len(leaf) - 1), axis=1)[
        :, : count + 1
    ]
    mask = np.zeros(cosines.shape, bool)
    np.put_along_axis(mask, nearest, True, axis=1)
    yield pa.record_batch(block.edges(block, cosines, mask), EDGE_SCHEMA)


def visit_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row's query nodes (`visitors`) with its candidate nodes (`hosts`).

    Yields the pairs that meet the query's similarity threshold (`bar`).
    """
    for batch in batches:
        edges = []
        for block_pair in zip(batch["visitors"], batch["hosts"]):
            query_batch, candidate_batch = (
                pa.RecordBatch.from_struct_array(side.values) for side in block_pair
            )
            queries = Block.of(query_batch)
            candidates = Block.of(candidate_batch)
            cosines = queries.cosines(candidates)
            edges.append(
                queries.edges(
                    candidates,
                    cosines,
                    cosines >= query_batch["bar"].to_numpy()[:, None],
                )
            )
        if edges:
            yield pa.record_batch([*map(np.concatenate, zip(*edges))], EDGE_SCHEMA)


def exact_links(
    probes: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find all edges from `probes` to rows of `batches` with cosine similarity >= `threshold`, by brute force."""
    probes_by_dim = {
        dim: Block.of(rows)
        for dim, rows in group_by_dimension(probes.combine_chunks().to_batches())
    }
    for dim, rows in group_by_dimension(batches):
        for start in range(0, len(rows) if dim in probes_by_dim else 0, BLOCK_ROWS):
            block = Block.of(rows.slice(start, BLOCK_ROWS))
            cosines = probes_by_dim[dim].cosines(block)
            yield pa.record_batch(
                probes_by_dim[dim].edges(block, cosines, cosines >= threshold),
                EDGE_SCHEMA,
            )
