"""Plan which lengths to pack into a window, and how often, using only the length histogram.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Its cost depends on the window size, not the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

type Recipe = tuple[int, ...]

_UPDATE_BATCH_SIZE = 64


def plan_packing(histogram: Mapping[int, int], window: int) -> Counter[Recipe]:
    """Return the number of sequences per combination of lengths, using every piece exactly once."""
    counts = np.zeros(window + 1)
    counts[list(histogram)] = list(histogram.values())
    combinations = find_exact_fits(counts > 0)
    repeats = solve_repeats(combinations, counts)

    plan, remaining = Counter(), Counter(histogram)
    floored = np.floor(repeats)
    for targets in (floored, np.round(repeats) - floored):
        for index in np.flatnonzero(targets):
            recipe = tuple(int(length) for length in combinations[index] if length)
            num_sequences = min(
                int(targets[index]), *(remaining[n] // recipe.count(n) for n in recipe)
            )
            plan[recipe] += num_sequences
            for length in recipe:
                remaining[length] -= num_sequences
    return plan + pack_best_fit(+remaining, window)


def select_fullest_sequences(
    plan: Counter[Recipe], window: int, max_padding: float
) -> Counter[Recipe]:
    """Keep as many of the fullest sequences as the plan's tokens can fill within `max_padding`.

    Enough sequences are always kept to hold every token, so a small plan may exceed `max_padding`.
    """
    total_tokens = sum(sum(recipe) * count for recipe, count in plan.items())
    if total_tokens >= (1 - max_padding) * window * plan.total():
        return plan
    remaining = max(
        -(-total_tokens // window), int(total_tokens / window / (1 - max_padding))
    )
    selected = Counter()
    for recipe in sorted(plan, key=lambda recipe: (-sum(recipe), recipe)):
        selected[recipe] = min(plan[recipe], remaining)
        remaining -= selected[recipe]
    return +selected


def find_exact_fits(length_mask: np.ndarray) -> np.ndarray:
    """Return all ways to fill the window with up to three lengths in `length_mask`, zero-padded."""
    window = len(length_mask) - 1
    is_usable = np.concatenate([[True], length_mask[1:]])
    lengths = np.flatnonzero(is_usable)
    first, second = (
        grid.ravel() for grid in np.meshgrid(lengths, lengths[lengths <= window // 2])
    )
    third = window - first - second
    is_descending = (first >= second) & (second >= third) & (third >= 0)
    fits = np.column_stack([first, second, third])[is_descending]
    return fits[is_usable[fits[:, 2]]]


def solve_repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize squared error against `counts`.

    Uses the Lawson-Hanson active-set method. Its solution has no more combinations than there are
    lengths, which keeps the rounding error small. The inverse Gram matrix of the basis is updated
    incrementally as combinations enter and leave.
    """
    repeats = np.zeros(len(combinations))
    basis = np.zeros(0, int)
    inverse_gram = _BufferedSymmetricMatrix(len(counts))
    first, second, third = np.ascontiguousarray(combinations.T)

    def count_pieces(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            combinations[indices].ravel(), np.repeat(weights, 3), len(counts)
        )
        histogram[0] = 0
        return histogram

    for _ in range(4 * len(counts) if len(combinations) else 0):
        residual = counts - count_pieces(basis, repeats[basis])
        neg_gradient = residual[first] + residual[second] + residual[third]
        entering = neg_gradient.argmax(keepdims=True)
        column = count_pieces(entering, np.ones(1))
        size = len(basis)
        gram_column = column[combinations[basis]].sum(axis=1)
        nonzero = np.flatnonzero(gram_column)
        coefficients = gram_column[nonzero] @ inverse_gram.rows(nonzero)[:, :size]
        schur_complement = column @ column - gram_column @ coefficients
        # An improvement of less than half a piece would be lost to rounding.
        if neg_gradient[entering] < 0.5 or schur_complement < 1e-9:
            break
        basis = np.append(basis, entering)
        coefficients = np.append(coefficients, -1)
        inverse_gram.add(coefficients, 1 / schur_complement)

        step = -coefficients * neg_gradient[entering] / schur_complement
        while (infeasible := repeats[basis] + step < 0).any():
            ratios = np.where(
                infeasible, repeats[basis] / np.where(infeasible, -step, 1), np.inf
            )
            leaving, last = ratios.argmin(), len(basis) - 1
            repeats[basis] += ratios[leaving] * step
            repeats[basis[leaving]] = 0
            pivot_row = inverse_gram.rows(leaving)[: last + 1]
            step = (1 - ratios[leaving]) * (
                step - pivot_row * step[leaving] / pivot_row[leaving]
            )
            inverse_gram.add(pivot_row, -1 / pivot_row[leaving])
            inverse_gram.move(last, leaving)
            basis[leaving], step[leaving] = basis[last], step[last]
            basis, step = basis[:last], step[:last]
        repeats[basis] += step
    return repeats


def pack_best_fit(histogram: Mapping[int, int], window: int) -> Counter[Recipe]:
    """Pack pieces using best-fit decreasing, filling identical sequences in bulk."""
    by_capacity: dict[int, Counter[Recipe]] = defaultdict(Counter)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity.get(capacity)
                ),
                window,
            )
            recipe, num_sequences = (
                by_capacity[capacity].popitem() if capacity < window else ((), count)
            )
            per_sequence = min(capacity // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            if recipe and num_filled < num_sequences:
                by_capacity[capacity][recipe] = num_sequences - num_filled
            by_capacity[capacity - per_sequence * length][
                recipe + (length,) * per_sequence
            ] += num_filled
            count -= num_filled * per_sequence
    return Counter(
        {recipe: n for recipes in by_capacity.values() for recipe, n in recipes.items()}
    )


class _BufferedSymmetricMatrix:
    """A symmetric matrix that buffers rank-one updates and applies them in one matrix product."""

    def __init__(self, size: int):
        self._matrix = np.zeros((size, size))
        self._vectors = np.zeros((_UPDATE_BATCH_SIZE, size))
        self._scales: list[float] = []

    def rows(self, index: int | slice | np.ndarray) -> np.ndarray:
        pending = self._vectors[: len(self._scales)]
        return self._matrix[index] + (pending[:, index].T * self._scales) @ pending

    def add(self, vector: np.ndarray, scale: float) -> None:
        """Add `scale` times the outer product of `vector` with itself to the top-left block."""
        if len(self._scales) == _UPDATE_BATCH_SIZE:
            self._matrix, self._scales = self.rows(slice(None)), []
            self._vectors[:] = 0
        self._vectors[len(self._scales), : len(vector)] = vector
        self._scales.append(scale)

    def move(self, source: int, target: int) -> None:
        """Copy the `source` row and column to `target`, then zero out `source`."""
        for values in (self._matrix, self._matrix.T, self._vectors.T):
            values[target] = values[source]
            values[source] = 0
