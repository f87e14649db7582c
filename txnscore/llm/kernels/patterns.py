"""Bin packing over a length histogram. The cost depends on the bin capacity, not on the number of items.

Implements the method of Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import numpy as np

# A pattern lists the item lengths in one bin, and a plan pairs each pattern with its repeat count.
Plan = list[tuple[tuple[int, ...], int]]

# Convergence tolerance: the solver stops when no pattern would pack this many more items.
_MIN_GAIN = 0.25
# Rare patterns can use up short items needed elsewhere, so also try zeroing repeat counts below these thresholds.
_MIN_REPEATS = (0.5, 1.0, 1.5, 3.0)


def plan_bins(histogram: np.ndarray) -> Plan:
    """Build a plan that packs exactly `histogram[n]` items of each length `n`. The last index is the bin capacity."""
    patterns = exact_fit_patterns(histogram)
    selected, repeats = fit_repeats(patterns, histogram.astype(float))
    plans = [
        _round_to_plan(
            histogram, patterns[selected], np.where(repeats < threshold, 0, repeats)
        )
        for threshold in _MIN_REPEATS
    ]
    return min(plans, key=count_bins)


def count_bins(plan: Plan) -> int:
    """Return the total number of bins in a plan."""
    return sum(repeats for _, repeats in plan)


def _round_to_plan(
    histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray
) -> Plan:
    """Round repeat counts to integers, capped by the available items, and pack the remainder by best fit."""
    remaining, plan = histogram.astype(np.int64), []
    for index in np.argsort(-repeats, kind="stable"):
        pattern = patterns[index][patterns[index] > 0]
        lengths, items_per_bin = np.unique(pattern, return_counts=True)
        n_bins = min(
            round(repeats[index]), int((remaining[lengths] // items_per_bin).min())
        )
        if n_bins:
            plan.append((tuple(pattern.tolist()), n_bins))
            remaining[lengths] -= n_bins * items_per_bin
    return plan + best_fit(remaining)


def exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all patterns of up to three observed lengths that fill a bin exactly, each descending and zero-padded."""
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    second, third = (
        grid.ravel()
        for grid in np.meshgrid(
            np.flatnonzero(is_available), np.flatnonzero(is_available)
        )
    )
    patterns = np.column_stack([capacity - second - third, second, third])
    patterns = patterns[(patterns[:, 0] >= second) & (second >= third)]
    return patterns[is_available[patterns[:, 0]]]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve non-negative least squares (Lawson-Hanson active set) and return pattern indices and repeat counts.

    The solution has no more patterns than there are lengths, so rounding affects few items. `basis` maps the
    selected patterns to orthonormal combinations of them, and is updated whenever one is added or removed.
    """
    size = len(histogram)
    slots = [np.ascontiguousarray(slot) for slot in patterns.T]
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    basis = np.zeros((size, size))
    for _ in range(10 * size if len(patterns) else 0):
        residual = histogram - np.bincount(
            patterns[selected].ravel(), np.repeat(repeats, len(slots)), size
        )
        residual[0] = 0
        gains = sum(residual[slot] for slot in slots)
        entering_idx = gains.argmax()
        n_selected = len(selected)
        column = np.bincount(patterns[entering_idx], minlength=size)
        column[0] = 0
        dot_products = column[patterns[selected]].sum(axis=1)
        projection = (
            dot_products[dot_products > 0]
            @ basis[np.flatnonzero(dot_products), :n_selected]
        )
        orthogonal_norm_sq = column @ column - projection @ projection
        if gains[entering_idx] < _MIN_GAIN or orthogonal_norm_sq < 1e-9:
            break
        basis[n_selected, :n_selected] = 0
        basis[: n_selected + 1, n_selected] = np.append(
            -(basis[:n_selected, :n_selected] @ projection), 1
        ) / np.sqrt(orthogonal_norm_sq)
        selected = np.append(selected, entering_idx)
        repeats = np.append(repeats, 0)
        optimum = repeats + basis[: n_selected + 1, n_selected] * gains[
            entering_idx
        ] / np.sqrt(orthogonal_norm_sq)
        while (negative := np.flatnonzero(optimum < 0)).size:
            step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
            leaving_idx = negative[step_sizes.argmin()]
            repeats = np.maximum(0, repeats + step_sizes.min() * (optimum - repeats))
            optimum = _remove_from_basis(
                basis[: len(selected), : len(selected)], optimum, leaving_idx
            )
            for values in (selected, repeats, optimum):
                values[leaving_idx] = values[-1]
            selected = selected[:-1]
            repeats = repeats[:-1]
            optimum = optimum[:-1]
        repeats = optimum
    return selected, repeats


def _remove_from_basis(
    basis: np.ndarray, optimum: np.ndarray, leaving_idx: int
) -> np.ndarray:
    """Remove a pattern from `basis` in place and return the updated optimum.

    A Householder reflection clears the pattern's row, which is then replaced by the last row.
    """
    row = basis[leaving_idx].copy()
    optimum = optimum - basis @ row * (optimum[leaving_idx] / (row @ row))
    row[-1] += np.copysign(np.linalg.norm(row), row[-1])
    basis -= np.outer(basis @ row, row * (2 / (row @ row)))
    basis[leaving_idx] = basis[-1]
    return optimum


def best_fit(histogram: np.ndarray) -> Plan:
    """Pack items using best-fit decreasing, filling identical bins in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: list[Plan] = [[] for _ in range(capacity)]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if bins_by_space[free_space]
                ),
                capacity,
            )
            pattern, n_available = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            n_filled = min(n_available, remaining // items_per_bin)
            bins_by_space[free_space - items_per_bin * length].append(
                (pattern + (length,) * items_per_bin, n_filled)
            )
            if pattern and n_filled < n_available:
                bins_by_space[free_space].append((pattern, n_available - n_filled))
            remaining -= n_filled * items_per_bin
    return [entry for entries in bins_by_space for entry in entries]
