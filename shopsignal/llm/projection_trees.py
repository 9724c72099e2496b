"""Random projection trees that group vectors with similar directions into leaves.

A vector's path encodes which side of each of a tree's hyperplanes it falls on. Leaves are contiguous
slices of the sorted paths, so their size is bounded however skewed the vectors are.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal.llm.texts import map_batches
from shopsignal.llm.vector_blocks import (
    BLOCK_ROWS,
    group_by_dimension,
    normalize_vectors,
)

_NUM_HYPERPLANES = 62
_TREE_PATH_COLUMNS = ("tree", "path")


def map_leaves(
    nodes: DataFrame,
    trees: Sequence[int],
    transform: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `transform` to each leaf of the given trees. A leaf has at most `BLOCK_ROWS` rows of equal `vector` dimension."""
    paths_schema = to_arrow_schema(
        nodes.withColumns(
            dict.fromkeys(_TREE_PATH_COLUMNS, F.lit(0).cast("long"))
        ).schema
    )
    paths = map_batches(nodes, partial(_with_paths, trees), paths_schema)
    sort_keys = "tree", F.size("vector"), "path", "node"
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_paths,
        lambda batches: chain.from_iterable(
            map(transform, _split_into_leaves(batches))
        ),
        schema,
    )


def _with_paths(
    trees: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dimension, batch in group_by_dimension(batches):
        unit_vectors = normalize_vectors(batch["vector"])
        for tree in trees:
            hyperplanes = np.random.default_rng([tree, dimension]).standard_normal(
                (dimension, _NUM_HYPERPLANES)
            )
            paths = (unit_vectors @ hyperplanes > 0) @ 2 ** np.arange(_NUM_HYPERPLANES)
            yield batch.append_column("tree", np.full(len(batch), tree)).append_column(
                "path", paths
            )


def _split_into_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, batch in group_by_dimension(batches):
        nodes = batch.drop_columns([*_TREE_PATH_COLUMNS])
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch["tree"].to_numpy(), prepend=-1, append=-1))
        ):
            for leaf in np.array_split(
                np.arange(start, end), -(-(end - start) // BLOCK_ROWS)
            ):
                yield nodes.slice(leaf[0], len(leaf))
