"""Per-task helpers for repeated substring detection: minimizer-based splitting and suffix array scans.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004), and
Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from shopsignal.llm.texts import HASH_MULTIPLIER

_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_RANKED_BYTES = 8


@dataclass(frozen=True)
class Anchoring:
    """Selects a content-defined anchor (minimizer) for each sliding window of `window` bytes.

    The anchor is `anchor_length` bytes long and starts within the window's first `places` bytes.
    """

    window: int
    places: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Size anchors to at least a third of the window, so that unrelated texts rarely share one."""
        if window < 2:
            raise ValueError("a repeat must be at least two bytes long")
        return cls(window, 2 ** ((2 * window // 3).bit_length() - 1))

    @property
    def anchor_length(self) -> int:
        return self.window - self.places + 1

    def cut(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, anchor start) for each piece, a maximal run of windows with the same anchor."""
        start, anchor = 0, -1
        for offset in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            anchors = offset + self._anchor_starts(
                data[offset : offset + _BLOCK_WINDOWS + self.window - 1]
            )
            boundaries = np.flatnonzero(
                anchors != np.concatenate([[anchor], anchors[:-1]])
            )
            for next_start, next_anchor in zip(
                (offset + boundaries).tolist(), anchors[boundaries].tolist()
            ):
                if next_start:
                    yield start, next_start + self.window - 1, anchor
                start, anchor = next_start, next_anchor
        if anchor >= 0:
            yield start, len(data), anchor

    def _anchor_starts(self, data: bytes) -> np.ndarray:
        """Return each window's anchor offset: the leftmost candidate whose leading bytes have the minimum hash."""
        count = len(data) - self.anchor_length + 1
        ngrams = np.ndarray(count, "<u8", data + bytes(_RANKED_BYTES), strides=1)
        ignored_bits = np.uint64(8 * max(0, _RANKED_BYTES - self.anchor_length))
        minima = (
            (ngrams << ignored_bits) * HASH_MULTIPLIER & ~_POSITION_MASK
        ) | np.arange(count, dtype=np.uint64)
        for step in range(self.places.bit_length() - 1):
            minima = np.minimum(minima[: -(2**step)], minima[2**step :])
        return (minima & _POSITION_MASK).view(np.int64)


class Piece(NamedTuple):
    """A distinct piece of text, with its anchor offset (`lead`) and corpus occurrence count (`copies`)."""

    data: bytes
    lead: int
    copies: int


class Suffix(NamedTuple):
    data: bytes
    piece_no: int
    start: int


class Interval(NamedTuple):
    """An LCP interval: the sorted strings at ranks [`first`, `end`) share a prefix of `length` bytes."""

    length: int
    first: int
    end: int


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix (LCP) in bytes."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def lcp_intervals(
    sorted_strings: Sequence[bytes], min_length: int
) -> Iterator[Interval]:
    """Yield the LCP interval tree's nodes with a prefix of at least `min_length` bytes, in post-order."""
    lcp_array = [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1]
    stack: list[tuple[int, int]] = []
    for rank, lcp in enumerate(lcp_array):
        first = rank
        while stack and stack[-1][0] > lcp:
            length, first = stack.pop()
            yield Interval(length, first, rank + 1)
        if lcp >= min_length and (not stack or stack[-1][0] < lcp):
            stack.append((lcp, first))


def find_maximal_repeats(
    pieces: Sequence[Piece], min_length: int
) -> Iterator[tuple[list[Suffix], list[Interval]]]:
    """Yield suffix array ranges and their maximal repeats for pieces that share an anchor.

    Every LCP interval is a right-maximal repeat. It is also left-maximal if the bytes preceding its
    suffixes are not all equal. The start of a piece counts as a unique sentinel.
    """
    for suffixes in _suffix_ranges(pieces, min_length):
        preceding = [
            pieces[i].data[start - 1] if start else -1 - rank
            for rank, (_, i, start) in enumerate(suffixes)
        ]
        changes = list(
            accumulate(
                (left != right for left, right in pairwise(preceding)), initial=0
            )
        )
        intervals = lcp_intervals([suffix.data for suffix in suffixes], min_length)
        yield suffixes, [
            interval
            for interval in intervals
            if changes[interval.end - 1] > changes[interval.first]
        ]


def _suffix_ranges(pieces: Sequence[Piece], min_length: int) -> Iterator[list[Suffix]]:
    """Yield sorted groups of suffixes at which a maximal repeat can start.

    A repeat has its anchor at the same offset in every occurrence, so it starts where the pieces diverge
    when read backwards from the anchor. Two copies of a piece are enough to represent any number of duplicates.
    """
    reversed_prefixes = sorted(
        (piece.data[: piece.lead][::-1], i)
        for i, piece in enumerate(pieces)
        for _ in range(min(piece.copies, 2))
    )
    for lcp, first, end in lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes], 0
    ):
        starts = (
            (i, pieces[i].data, pieces[i].lead - lcp)
            for _, i in reversed_prefixes[first:end]
        )
        suffixes = [
            Suffix(data[start:], i, start)
            for i, data, start in starts
            if len(data) - start >= min_length
        ]
        if len(suffixes) > 1:
            yield sorted(suffixes)
