"""Centred sums of squares and cross-products for all column pairs in a batch, using matrix multiplication."""

from typing import NamedTuple

import numpy as np


class PairMoments(NamedTuple):
    """Pairwise statistics as square matrices. Entry [a, b] describes column a over rows where a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def pair_moments(values: np.ndarray) -> PairMoments:
    """Compute the count, mean, centred sums of squares and cross-products, and range for each pair of matrix rows."""
    finite = np.isfinite(values)
    indicators = finite.astype(float)
    min_input = np.where(finite, values, np.inf)
    max_input = np.where(finite, values, -np.inf)

    # Shift each column by a typical value to keep the sums numerically stable when values are far from zero.
    origin = np.array(
        [
            [np.median(row[mask][:101]) if mask.any() else 0.0]
            for row, mask in zip(values, finite)
        ]
    )
    shifted = np.where(finite, values - origin, 0.0)
    n = indicators @ indicators.T
    sums = shifted @ indicators.T
    means = sums / np.maximum(n, 1)

    # Complete rows contribute equally to every pair, so only incomplete rows need a per-pair reduction.
    is_complete = finite.all(axis=0)
    pair_masks = finite[:, ~is_complete]

    def reduce_pairwise(reducer, filled, identity):
        complete_result = reducer(filled, axis=1, where=is_complete, initial=identity)
        candidates = np.column_stack([complete_result, filled[:, ~is_complete]])
        return np.column_stack(
            [
                reducer(candidates[:, np.append(True, mask)], axis=1)
                for mask in pair_masks
            ]
        )

    return PairMoments(
        n=n,
        mean=origin + means,
        squares=(shifted * shifted) @ indicators.T - sums * means,
        products=shifted @ shifted.T - sums * means.T,
        low=reduce_pairwise(np.min, min_input, np.inf),
        high=reduce_pairwise(np.max, max_input, -np.inf),
    )


def merge_pair_moments(first: PairMoments, second: PairMoments) -> PairMoments:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    n = first.n + second.n
    second_weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    weighted_delta = first.n * second_weight * delta
    return PairMoments(
        n=n,
        mean=first.mean + second_weight * delta,
        squares=first.squares + second.squares + weighted_delta * delta,
        products=first.products + second.products + weighted_delta * delta.T,
        low=np.minimum(first.low, second.low),
        high=np.maximum(first.high, second.high),
    )
