"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The running time depends on the number of distinct sizes, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Maps each size to the number of pieces of that size in a bin.
Pattern = dict[int, int]

_TOLERANCE = 1e-9
# Column generation converges slowly near the optimum. Stopping early still covers all demand.
_MAX_PRICING_ROUNDS = 100


def choose_patterns(
    demand: Mapping[int, int], capacity: int, gap: float = 5e-4
) -> list[tuple[Pattern, int]]:
    """Return (pattern, bin count) pairs that exactly meet the demand for each size.

    The LP relaxation is solved to within one bin or the relative ``gap`` of its optimum, then
    rounded down. The residual demand, less than one bin per size, is packed largest first.
    """
    if any(not 1 <= size <= capacity for size in demand):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    residual, solution = +Counter(demand), []

    def apply_pattern(pattern: Pattern, max_bins: float) -> None:
        bins = int(min(max_bins, *(residual[size] // n for size, n in pattern.items())))
        if bins:
            solution.append((pattern, bins))
            residual.subtract({size: n * bins for size, n in pattern.items()})

    for pattern, bins in solve_lp_relaxation(residual, capacity, gap):
        apply_pattern(pattern, bins + 1e-6)
    while residual := +residual:
        apply_pattern(_pack_largest_first(residual, capacity), np.inf)
    return solution


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int, gap: float
) -> list[tuple[Pattern, float]]:
    """Minimise the bin count with fractional pattern usage, using the revised simplex method."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    quantities = np.array([demand[size] for size in sizes.tolist()], float)
    basis, usage = _greedy_basis(sizes, quantities, capacity)
    inverse = _invert_matrix(basis.T)
    lower_bound = sizes @ quantities / capacity

    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        columns = list(_find_improving_patterns(sizes, dual_prices, capacity))
        if columns:
            lower_bound = max(lower_bound, usage.sum() / (dual_prices @ columns[0]))
        for column in columns:
            _pivot_if_improving(column, basis, inverse, usage)
        if not columns or usage.sum() - lower_bound <= max(1, gap * lower_bound):
            break

    return [
        (dict(zip(sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist())), bins)
        for pattern, bins in zip(basis, usage.tolist())
        if bins > _TOLERANCE
    ]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination, as NumPy's threaded solver can hang after a fork."""
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for i in range(size):
        pivot_index = i + np.abs(augmented[i:, i]).argmax()
        augmented[[i, pivot_index]] = augmented[[pivot_index, i]]
        pivot_row = augmented[i] / augmented[i, i]
        rows = np.flatnonzero(augmented[:, i])
        augmented[rows] -= np.outer(augmented[rows, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, size:].copy()


def _greedy_basis(
    sizes: np.ndarray, quantities: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis. Each pattern exhausts one size, so they are linearly independent."""
    residual, basis, usage = dict(zip(sizes.tolist(), quantities.tolist())), [], []
    while residual:
        pattern = _pack_largest_first(residual, capacity)
        bins, limiting_size = min(
            (residual[size] / n, size) for size, n in pattern.items()
        )
        residual |= {
            size: max(0.0, residual[size] - bins * n) for size, n in pattern.items()
        }
        del residual[limiting_size]
        basis.append([pattern.get(size, 0) for size in sizes.tolist()])
        usage.append(bins)
    return np.array(basis), np.array(usage)


def _find_improving_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the best pattern containing each size if its reduced cost is negative, best first.

    A single dynamic programming table for the unbounded knapsack problem covers all sizes.
    """
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for free_space in range(sizes[0], capacity + 1):
        num_fitting = sizes.searchsorted(free_space, "right")
        candidates = (
            best_value[free_space - sizes[:num_fitting]] + dual_prices[:num_fitting]
        )
        best_index = candidates.argmax()
        if candidates[best_index] > 0:
            best_value[free_space], last_piece[free_space] = (
                candidates[best_index],
                best_index,
            )

    values = dual_prices + best_value[capacity - sizes]
    for piece in np.argsort(-values, kind="stable")[
        : np.count_nonzero(values > 1 + _TOLERANCE)
    ]:
        pattern = np.zeros(len(sizes), int)
        free_space = capacity
        while piece >= 0:
            pattern[piece] += 1
            free_space -= sizes[piece]
            piece = last_piece[free_space]
        yield pattern


def _pivot_if_improving(
    pattern: np.ndarray, basis: np.ndarray, inverse: np.ndarray, usage: np.ndarray
) -> None:
    """Pivot in place if the pattern still has a negative reduced cost after earlier pivots."""
    nonzero = np.flatnonzero(pattern)
    direction = (inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
    if direction.sum() <= 1 + _TOLERANCE:
        return
    candidates = np.flatnonzero(direction > 1e-7)
    leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
    step = usage[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    changed_rows = np.flatnonzero(np.abs(direction) > 1e-13)
    inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
    np.maximum(usage - step * direction, 0, out=usage)
    basis[leaving], inverse[leaving], usage[leaving] = pattern, pivot_row, step


def _pack_largest_first(demand: Mapping[int, float], free_space: int) -> Pattern:
    pattern = {}
    for size in sorted(demand, reverse=True):
        if count := min(max(1, int(demand[size])), free_space // size):
            pattern[size] = count
            free_space -= count * size
    return pattern
