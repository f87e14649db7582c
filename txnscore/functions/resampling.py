"""Poisson bootstrap: each row gets a Poisson-distributed weight per resample (Hanley and MacGibbon, 2006)."""

import math

import numpy as np

_ROWS_PER_CHUNK = 128
_DRAW_BITS = 16


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each possible random draw to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(
        cdf, (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    ).astype(np.uint8)


def bootstrap_sums(
    row_seeds: np.ndarray, terms: np.ndarray, resamples: int
) -> np.ndarray:
    """Compute the column sums of a (rows, terms) matrix for each resample. Resample 0 is the original sample.

    A row's weights come from the SplitMix64 stream of its seed, so they are independent of the other rows.
    """
    poisson_table = _poisson_quantiles()
    offsets = np.arange(
        1, math.ceil(resamples * _DRAW_BITS / 64) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    sums = np.zeros((terms.shape[1], resamples))
    for start in range(0, len(terms), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        bits = row_seeds[row_slice, None].view(np.uint64) + offsets
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        draws = (bits ^ bits >> 31).view(np.uint16)[:, :resamples]
        sums += terms[row_slice].T @ poisson_table.take(draws).astype(float)
    return np.vstack([terms.sum(axis=0), sums.T])
