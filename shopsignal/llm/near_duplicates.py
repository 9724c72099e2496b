"""Find near-duplicates with an exact Jaccard self-join on word shingles, using adaptive prefix filtering.

1. Prefilter on a long, hash-ordered prefix to discard documents with too little overlap to match any other.
2. Deduplicate identical shingle sets. Sort each remaining set by ascending token frequency, and extend
   its prefix for as long as that lowers its estimated cost.
3. Matching sets share a token in their shortest prefixes. Assign each such token to a candidate group (`circle`),
   keyed by a nearby representative set. A set belongs to the groups of its tokens, usually just one.
4. Join one block of a group per task (`prefix_index`), emitting only edges that merge connected components.
5. In groups with multiple blocks, probe every block with the sets still outside the largest component,
   so that no edge between two components is missed.

The cost of a near-duplicate cluster is therefore linear in its size, provided its members match within
their blocks. Each set that remains outside must be compared with the whole cluster, as in any exact join.
Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.prefix_index import PrefixIndex, ceil_fraction, choose_matches
from shopsignal.llm.shared_tokens import count_shared_tokens, map_with_frequencies
from shopsignal.llm.texts import (
    Words,
    rows_to_batches,
    select_id_and_text,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from shopsignal.operators.components import find_component_roots
from shopsignal.operators.lookup import salted_join
from shopsignal.sources.workspace import Scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.75
MAX_MATCHES = 64
BLOCK_TOKENS = 100_000

# Fraction of a matching document's required overlap that is guaranteed to fall within the prefilter prefix.
_PREFILTER_FRACTION = Fraction(1, 12)
_CHUNK_TOKENS = 250_000

_SHINGLE_SETS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "size", "chunk"), pa.int64())
    | {"digest": pa.binary(), "tokens": pa.list_(pa.int64())}
)
_ORDERED_SETS_SCHEMA = pa.schema(
    dict.fromkeys(("set_id", "doc_id", "size", "matches"), pa.int64())
    | {
        "shortest_prefix": pa.int32(),
        "rarity": pa.float32(),
        "tokens": pa.list_(pa.int64()),
    }
)


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    max_matches: int = MAX_MATCHES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    n-grams of `shingle_words` words, or a single shingle of all its words if it is shorter. Two documents
    match if the Jaccard similarity of their sets is at least `threshold`. `max_matches` limits prefix
    extension and `block_tokens` is the approximate number of shingles per block; neither affects the result.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing and get a
    null component. Rows with the same id share their edges. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or max_matches < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and shingles and matches must be at least 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(documents)
    with Scratch(documents.sparkSession) as scratch:
        doc_stats = _prefilter_documents(texts, shingle_words, similarity, scratch)
        candidates = doc_stats.filter("may_link")
        canonical_ids = scratch.store(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        duplicates = salted_join(
            candidates, canonical_ids.toDF("digest", "first"), ["digest"]
        )

        sets = _build_shingle_sets(
            texts.join(canonical_ids, "doc_id", "left_semi"), shingle_words
        ).filter(F.col("size") > 0)
        id_columns = {
            "set_id": F.monotonically_increasing_id(),
            "chunk": F.xxhash64(F.spark_partition_id(), "chunk"),
        }
        sets = scratch.store(sets.withColumns(id_columns))
        sets = scratch.replace(
            sets, _order_tokens_by_frequency(sets, similarity, max_matches)
        )
        assignments = _assign_candidate_groups(sets, block_tokens, scratch)

        edges = _find_similarity_edges(
            _build_within_block_tasks(assignments), sets, similarity, among_hosts=True
        )
        roots = find_component_roots(
            edges.unionByName(_to_canonical_edges(duplicates, "doc_id", "first"))
        )
        if not (
            multi_block_groups := assignments.filter(F.col("blocks") > 1)
        ).isEmpty():
            tasks = _build_cross_component_tasks(
                scratch.store(_with_component(multi_block_groups, roots)), block_tokens
            )
            edges = _find_similarity_edges(tasks, sets, similarity, among_hosts=False)
            roots = find_component_roots(
                edges.unionByName(_to_canonical_edges(roots, "node", "root"))
            )
        clusters = _with_component(scratch.keep(doc_stats), roots)
    return clusters.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns. Rows with a null id are dropped."""
    clusters = cluster_near_duplicates(documents, **options)
    canonical_docs = documents.join(
        clusters.filter(F.col("doc_id") == F.col("component_id")), "doc_id", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc_id"]).select(documents["*"])


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, drop_fraction: Fraction = Fraction(0)
) -> DataFrame:
    """Return the size, digest and sorted hashes of each shingle set, omitting the last `drop_fraction` of the hashes.

    `chunk` groups consecutive sets in a partition into batches small enough to process together.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch in slice_batches(batches):
            sorted_hashes = map(
                np.sort,
                Words.split(pc.ascii_lower(batch["text"])).window_hashes(shingle_words),
            )
            sets = [
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                for hashes in sorted_hashes
            ]
            prefixes = [
                tokens[
                    : len(tokens)
                    - len(tokens) * drop_fraction.numerator // drop_fraction.denominator
                ]
                for tokens in sets
            ]
            offsets = lengths_to_offsets([*map(len, prefixes)])
            digests = [*map(xxhash.xxh3_128_digest, sets)]
            chunks, tokens = (
                base_offset + offsets[:-1]
            ) // _CHUNK_TOKENS, to_list_array(np.concatenate(prefixes), offsets)
            yield pa.record_batch(
                [batch["doc_id"], [*map(len, sets)], chunks, digests, tokens],
                _SHINGLE_SETS_SCHEMA,
            )
            base_offset += offsets[-1]

    return map_batches(texts, shingle_batches, _SHINGLE_SETS_SCHEMA)


def _prefilter_documents(
    texts: DataFrame, shingle_words: int, similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each document's `size` and `digest`, and whether its prefix overlaps others enough to allow a match.

    Matching sets share at least a `similarity` fraction of the larger set, which is more than either prefix omits.
    """
    min_overlap = similarity * _PREFILTER_FRACTION
    prefixes = scratch.store(
        _build_shingle_sets(texts, shingle_words, similarity - min_overlap)
    )
    shared_counts = count_shared_tokens(prefixes.filter(F.isnotnull("doc_id")))
    is_candidate = (
        F.col("n_shared") * min_overlap.denominator
        >= F.col("size") * min_overlap.numerator
    )
    doc_stats = prefixes.join(shared_counts, "doc_id", "left").select(
        "doc_id", "size", "digest", is_candidate.alias("may_link")
    )
    return scratch.replace(prefixes, doc_stats)


def _order_tokens_by_frequency(
    sets: DataFrame, similarity: Fraction, max_matches: int
) -> DataFrame:
    """Return sets with enough overlap to match, with their shared `tokens` rarest first and required prefix `matches`.

    `shortest_prefix` is the prefix length for a single token match. A lower `rarity` means a more representative set.
    """

    def iter_ordered_sets(
        table: pa.Table, all_frequencies: np.ndarray
    ) -> Iterator[tuple]:
        sizes = table["size"].to_numpy()
        id_pairs = zip(table["set_id"].to_pylist(), table["doc_id"].to_pylist())
        bounds = pairwise(lengths_to_offsets(sizes))
        for ids, size, tokens, (start, end) in zip(
            id_pairs, sizes, table["tokens"], bounds
        ):
            frequencies = all_frequencies[start:end]
            shared_count = np.count_nonzero(frequencies > 1)
            if (
                shortest_prefix := shared_count - ceil_fraction(size, similarity) + 1
            ) > 0:
                # Tokens are already sorted by hash, so a stable sort breaks ties consistently across sets.
                order = np.argsort(frequencies, kind="stable")[-shared_count:]
                matches = choose_matches(
                    frequencies[order], size, similarity, max_matches
                )
                yield *ids, size, matches, shortest_prefix, size / frequencies.sum(), tokens.values.to_numpy()[
                    order
                ]

    def order_chunk(table: pa.Table, frequencies: np.ndarray) -> pa.Table:
        return pa.Table.from_batches(
            rows_to_batches(
                iter_ordered_sets(table, frequencies), _ORDERED_SETS_SCHEMA
            ),
            _ORDERED_SETS_SCHEMA,
        )

    return map_with_frequencies(sets.drop("digest"), order_chunk, _ORDERED_SETS_SCHEMA)


def _assign_candidate_groups(
    sets: DataFrame, block_tokens: int, scratch: Scratch
) -> DataFrame:
    """Return one row per set and candidate group (`circle`), with its `block` and the group's number of `blocks`.

    A token's leader is the most representative set containing it, and its group is keyed by the best leader among
    that set's own tokens. This second hop pulls in tokens shared by only a few members of a large cluster.
    """
    member = F.struct(
        "rarity", "set_id", "doc_id", F.size("tokens").alias("weight")
    ).alias("member")
    postings = sets.select(
        member, F.explode(F.slice("tokens", 1, "shortest_prefix")).alias("token")
    )
    leaders = postings.groupBy("token").agg(
        F.min("member").alias("leader"), F.count("*").alias("sets")
    )
    member_leaders = salted_join(postings, leaders.filter(F.col("sets") > 1), ["token"])
    member_leaders = scratch.store(member_leaders.select("member", "leader").distinct())

    groups = (
        member_leaders.groupBy("member").agg(F.min("leader")).toDF("leader", "circle")
    )
    assignments = scratch.replace(
        member_leaders,
        salted_join(member_leaders, groups, ["leader"])
        .select("circle", "member.*")
        .distinct(),
    )
    block_counts = assignments.groupBy("circle").agg(
        _block_count(F.sum("weight"), block_tokens).alias("blocks")
    )
    return scratch.replace(
        assignments,
        salted_join(assignments, block_counts, ["circle"]).withColumn(
            "block", _hash_to_block("blocks")
        ),
    )


def _block_count(token_count: Column, block_tokens: int) -> Column:
    return F.ceil(token_count / block_tokens)


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), block_count_col)


def _explode_block_ids(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _build_comparison_tasks(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Union build-side and probe-side sets into tasks keyed by candidate group, `block` and probe batch (`party`)."""
    columns = (
        F.col("circle.set_id").alias("circle"),
        "block",
        "party",
        "set_id",
        "component_id",
    )
    return build_side.select(*columns, F.lit(False).alias("visits")).union(
        probe_side.select(*columns, F.lit(True))
    )


def _build_within_block_tasks(assignments: DataFrame) -> DataFrame:
    """Build one self-join task per block. Each group's representative probes all its blocks to connect them."""
    representatives = (
        assignments.filter(F.col("blocks") > 1)
        .select("circle", "block", "circle.*")
        .distinct()
    )
    initial_columns = {"party": F.lit(0), "component_id": F.col("doc_id")}
    return _build_comparison_tasks(
        assignments.withColumns(initial_columns),
        representatives.withColumns(initial_columns),
    )


def _build_cross_component_tasks(
    assignments: DataFrame, block_tokens: int
) -> DataFrame:
    """Build tasks that probe each block with all sets outside its group's largest component, in bounded batches."""
    components = assignments.groupBy("circle", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("circle").agg(
        F.max(F.struct("weight", "component_id")).component_id.alias("main"),
        _block_count(F.sum("weight") - F.max("weight"), block_tokens).alias("parties"),
    )
    assignments = salted_join(
        assignments, groups.filter(F.col("parties") > 0), ["circle"]
    )
    probes = assignments.filter(F.col("component_id") != F.col("main")).withColumn(
        "party", _hash_to_block("parties")
    )
    return _build_comparison_tasks(
        assignments.withColumn("party", _explode_block_ids("parties")),
        probes.withColumn("block", _explode_block_ids("blocks")),
    )


def _find_similarity_edges(
    tasks: DataFrame, sets: DataFrame, similarity: Fraction, among_hosts: bool
) -> DataFrame:
    """Return enough edges to connect each probe to its matches. `among_hosts` also self-joins the build side."""

    def join_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("visits", "ascending"), ("rarity", "ascending")])
        build_count = len(table) - pc.sum(table["visits"]).as_py()
        index = PrefixIndex(table, similarity)
        probes = [
            *range(build_count, len(table)),
            *(range(1, build_count) if among_hosts else ()),
        ]
        pairs = [
            (probe, other)
            for probe in probes
            for other in index.link(probe, min(probe, build_count))
        ]
        endpoints = table["doc_id"].to_numpy()[np.array(pairs, np.intp).reshape(-1, 2)]
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    grouped_tasks = tasks.join(sets.hint("merge"), "set_id").groupBy(
        "circle", "block", "party"
    )
    return _to_canonical_edges(
        grouped_tasks.applyInArrow(join_block, "one bigint, other bigint"),
        "one",
        "other",
    )


def _to_canonical_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.filter(F.col(src_col) != F.col(dst_col))
    return edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")
