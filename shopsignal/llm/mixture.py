"""Allocate tokens from weighted queues to context windows using deficit round-robin scheduling.

Each round fills one window. Each queue in turn is credited with its share of the remaining capacity, is allocated
the integer part of that credit, and carries the fraction forward as its deficit (Shreedhar and Varghese, "Efficient
fair queueing using deficit round robin", 1995). The last queue gets all remaining capacity, so windows have no gaps.

Credits are exact fractions, so several rounds produce the same deficits as a single round of their combined
length. Each task can therefore compute its initial deficits independently of the preceding tasks.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Allocation(NamedTuple):
    """A span of `length` tokens starting at index `first` of a queue, placed at `offset` in window `sequence_id`."""

    queue: int
    first: int
    length: int
    sequence_id: int
    offset: int


@dataclass(frozen=True)
class _Phase:
    """An output range with a fixed set of active queues. `served` counts each queue's previously allocated tokens."""

    start: int
    end: int
    queues: list[int]
    weights: list[int]
    served: list[int]


class Schedule:
    """An allocation schedule for queues with the given `token_counts` and positive integer `weights`.

    When a queue is exhausted, its capacity is redistributed to the others by weight, so every token is allocated.
    """

    def __init__(
        self, token_counts: Sequence[int], weights: Sequence[int], window_size: int
    ):
        self.window = window_size
        self.windows = -(-sum(token_counts) // window_size)
        self._phases: list[_Phase] = []
        remaining, start = list(token_counts), 0
        while any(remaining):
            # Put the highest-weight queue last, as it is least affected by the other queues' rounding errors.
            queues = sorted(
                (queue for queue, count in enumerate(remaining) if count),
                key=weights.__getitem__,
            )
            active_weights = [weights[queue] for queue in queues]
            length = _max_round_capacity(
                active_weights, [remaining[queue] for queue in queues]
            )
            served = [token_counts[queue] - remaining[queue] for queue in queues]
            self._phases.append(
                _Phase(start, start + length, queues, active_weights, served)
            )
            for queue, allocated in zip(
                queues, _allocate_round(length, active_weights, [0] * len(queues))
            ):
                remaining[queue] -= allocated
            start += length

    def turns(self, start_window: int, end_window: int) -> Iterator[Allocation]:
        """Yield the allocations for windows in the range [start_window, end_window)."""
        for phase in self._phases:
            position = max(phase.start, start_window * self.window)
            end = min(phase.end, end_window * self.window)
            if position >= end:
                continue
            deficits = [0] * len(phase.queues)
            skipped_counts = _allocate_round(
                position - phase.start, phase.weights, deficits
            )
            served = [
                initial + skipped
                for initial, skipped in zip(phase.served, skipped_counts)
            ]
            while position < end:
                capacity = min(self.window - position % self.window, end - position)
                for i, allocated in enumerate(
                    _allocate_round(capacity, phase.weights, deficits)
                ):
                    if allocated:
                        yield Allocation(
                            phase.queues[i],
                            served[i],
                            allocated,
                            *divmod(position, self.window)
                        )
                        served[i] += allocated
                        position += allocated


def split_allocation(
    allocation: Allocation, queues: Sequence[int], token_counts: Sequence[int]
) -> Iterator[Allocation]:
    """Split a pool's allocation among its `queues` by `token_counts`, independently of other allocations."""
    deficits = [0] * len(queues)
    offset = allocation.offset
    served = _allocate_round(allocation.first, token_counts, deficits)
    for queue, start, allocated in zip(
        queues, served, _allocate_round(allocation.length, token_counts, deficits)
    ):
        if allocated:
            yield Allocation(queue, start, allocated, allocation.sequence_id, offset)
            offset += allocated


def _allocate_round(
    capacity: int, weights: Sequence[int], deficits: list[int]
) -> list[int]:
    """Return each queue's share of `capacity` in tokens. Updates `deficits` (fraction numerators) in place."""
    allocated_counts = []
    remaining_weight = sum(weights)
    for i, weight in enumerate(weights):
        allocated, deficits[i] = divmod(
            deficits[i] + capacity * weight, remaining_weight
        )
        allocated_counts.append(allocated)
        capacity -= allocated
        remaining_weight -= weight
    return allocated_counts


def _max_round_capacity(weights: Sequence[int], remaining: Sequence[int]) -> int:
    """Return the largest capacity that can be filled without exceeding any queue's remaining tokens."""

    def exceeds_remaining(capacity: int) -> bool:
        return any(
            allocated > available
            for allocated, available in zip(
                _allocate_round(capacity, weights, [0] * len(remaining)), remaining
            )
        )

    return bisect_left(range(sum(remaining) + 1), True, key=exceeds_remaining) - 1
