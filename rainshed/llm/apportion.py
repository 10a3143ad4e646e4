"""Weighted budget allocation using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction
from math import ceil

_HALF = Fraction(1, 2)


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), budget * weights[index] / remaining_weight
        )
        budget -= shares[index]
        remaining_weight -= weights[index]
    return shares


def allocate_sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate seats by highest quotient, votes / (2 * allocated + 1), with ties broken by index.

    Guaranteed seats are allocated up front, so the running time does not depend on the number of
    seats. Increasing the number of seats never reduces any allocation.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    guaranteed_seats = Fraction(max(0, seats - ceil(len(votes) / 2)))
    allocated = [ceil(vote * guaranteed_seats / total_votes - _HALF) for vote in votes]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index]) / (2 * allocated[index] + 1), index

    heap = [make_heap_entry(index) for index in range(len(votes))]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        _, best_index = heap[0]
        allocated[best_index] += 1
        heapq.heapreplace(heap, make_heap_entry(best_index))
    return allocated
