"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

_Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[_Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is
    matched. Each remaining gap is aligned the same way, since more words are unique within a smaller
    range. A gap without anchors falls back to matching its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        left_unique, right_unique = _unique_word_positions(
            left, left_range
        ), _unique_word_positions(right, right_range)
        anchors = longest_increasing_subsequence(
            [
                (i, right_unique[word])
                for word, i in left_unique.items()
                if word in right_unique
            ]
        )
        if anchors := anchors or _match_prefix_and_suffix(
            left, right, left_range, right_range
        ):
            matches += anchors
            for before, after in pairwise(
                [
                    (left_range.start - 1, right_range.start - 1),
                    *anchors,
                    (left_range.stop, right_range.stop),
                ]
            ):
                if all(
                    gap := (
                        range(before[0] + 1, after[0]),
                        range(before[1] + 1, after[1]),
                    )
                ):
                    gaps.append(gap)
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[_Pair]) -> list[_Pair]:
    """Return a longest subsequence strictly increasing in the second element, using patience sorting."""
    pile_tops, predecessors = [], []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[i]: i for i in positions if counts[words[i]] == 1}


def _match_prefix_and_suffix(
    left: Sequence[str], right: Sequence[str], left_range: range, right_range: range
) -> list[_Pair]:
    min_len, prefix_len, suffix_len = min(len(left_range), len(right_range)), 0, 0
    while (
        prefix_len < min_len
        and left[left_range[prefix_len]] == right[right_range[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and left[left_range[-1 - suffix_len]] == right[right_range[-1 - suffix_len]]
    ):
        suffix_len += 1
    return [
        (left_range[i], right_range[i])
        for i in (*range(prefix_len), *range(-suffix_len, 0))
    ]
