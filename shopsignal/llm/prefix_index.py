"""Per-task logic for the Jaccard similarity join: choose prefix lengths and join a bounded block of sets.

If two sets share `o` tokens and use the same sort order, their first `m` common tokens fall within the
first `size - o + m` tokens of each. A longer prefix costs more postings, but a pair must then match
`m` times before it is verified. See Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.llm.texts import lengths_to_offsets


def ceil_fraction(count: int | np.ndarray, fraction: Fraction) -> int | np.ndarray:
    return -(-count * fraction.numerator // fraction.denominator)


def choose_matches(
    frequencies: np.ndarray, size: int, similarity: Fraction, max_matches: int
) -> int:
    """Return the number of required prefix matches that minimizes a set's estimated join cost.

    `frequencies` holds the frequencies of the tokens shared with other sets, in ascending order. The
    filtering cost is the number of postings for the prefix. Requiring m matches leaves at most
    postings / m candidates, each of which costs `size` to verify.
    """
    min_overlap = ceil_fraction(size, similarity)
    cumulative_postings = lengths_to_offsets(
        np.concatenate([np.zeros(size - len(frequencies), np.int64), frequencies - 1])
    )
    match_counts = np.arange(1, min(max_matches, min_overlap) + 1)
    filter_costs = cumulative_postings[size - min_overlap + match_counts]
    max_candidates = np.minimum.accumulate(filter_costs // match_counts)
    return int(match_counts[np.argmin(filter_costs + float(size) * max_candidates)])


class PrefixIndex:
    """Inverted index over adaptive set prefixes that tracks connected components as sets are linked.

    Each row of `sets` has a `size`, its required `matches`, a `component_id`, and the `tokens` it shares with
    any other set, rarest first. Tokens unique to the set are omitted and sort before the shared ones.
    """

    def __init__(self, sets: pa.Table, similarity: Fraction):
        self._share = similarity / (1 + similarity)
        self._sizes = sets["size"].to_numpy()
        self._matches = sets["matches"].to_numpy()
        self._components = sets["component_id"].to_numpy().copy()
        self._shared = pc.list_value_length(sets["tokens"]).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._shared)[:-1]
        distinct_tokens, self._tokens = np.unique(
            pc.list_flatten(sets["tokens"]).to_numpy(), return_inverse=True
        )
        self._is_held = np.zeros(len(distinct_tokens), bool)

        self._listed = (
            self._shared - ceil_fraction(self._sizes, similarity) + self._matches
        )
        prefix_positions = _concat_ranges(self._starts, self._listed)
        order = np.argsort(self._tokens[prefix_positions])
        self._owners = np.repeat(np.arange(len(sets)), self._listed)[order]
        self._rooms = (self._starts + self._shared)[self._owners] - prefix_positions[
            order
        ]
        self._lists = np.searchsorted(
            self._tokens[prefix_positions[order]], np.arange(len(distinct_tokens) + 1)
        )

    def link(self, probe: int, end: int) -> Iterator[int]:
        """Link `probe` to similar sets before index `end`, yielding one set index per newly merged component."""
        min_overlap = ceil_fraction(self._sizes + self._sizes[probe], self._share)
        is_eligible = (self._components != self._components[probe]) & (
            min_overlap <= self._shared.clip(max=self._shared[probe])
        )
        is_eligible[end:] = False
        if not is_eligible.any():
            return
        candidates = np.flatnonzero(
            is_eligible & self._match_often_enough(probe, min_overlap)
        )
        similar = candidates[
            self._overlaps(probe, candidates) >= min_overlap[candidates]
        ]
        merged_components, first_indices = np.unique(
            self._components[similar], return_index=True
        )
        self._components[np.isin(self._components, merged_components)] = (
            self._components[probe]
        )
        yield from similar[first_indices]

    def _match_often_enough(self, probe: int, min_overlap: np.ndarray) -> np.ndarray:
        """Return a mask of sets with enough prefix matches, counting only those where `min_overlap` is still reachable."""
        prefix = self._tokens[self._starts[probe] :][: self._listed[probe]]
        lengths = self._lists[prefix + 1] - self._lists[prefix]
        postings = _concat_ranges(self._lists[prefix], lengths)
        candidates = self._owners[postings]
        min_matches = self._matches.clip(max=self._matches[probe])
        remaining_tokens = np.minimum(
            self._rooms[postings],
            np.repeat(self._shared[probe] - np.arange(len(prefix)), lengths),
        )
        return (
            np.bincount(
                candidates[remaining_tokens > (min_overlap - min_matches)[candidates]],
                minlength=len(min_overlap),
            )
            >= min_matches
        )

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[self._starts[probe] :][: self._shared[probe]]
        self._is_held[probe_tokens] = True
        in_probe = self._is_held[
            self._tokens[
                _concat_ranges(self._starts[candidates], self._shared[candidates])
            ]
        ]
        self._is_held[probe_tokens] = False
        return np.diff(
            lengths_to_offsets(in_probe)[lengths_to_offsets(self._shared[candidates])]
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
