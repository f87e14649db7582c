"""A mergeable column sketch with exact moments, exact min/max and evenly spaced quantiles.

Approximating values by k such quantiles introduces a CDF error of at most 1 / (2k), as does each merge
(Shi and Schaeffer's regular sampling, 1992). The sketch is deterministic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnscore.functions.batches import flatten_lists

SKETCH_SCHEMA = "n bigint, mean double, squares double, min_value double, max_value double, quantiles array<double>"


def sketch_values(values: np.ndarray, size: int) -> dict[str, object]:
    """Build a sketch of a non-empty array with `size` quantiles, or all values if there are fewer than `size`."""
    ordered, mean = np.sort(values), values.mean()
    return {
        "n": len(values),
        "mean": mean,
        "squares": np.square(values - mean).sum(),
        "min_value": ordered[0],
        "max_value": ordered[-1],
        "quantiles": (
            ordered
            if len(values) <= size
            else ordered[(_quantile_levels(size) * len(values)).astype(int)]
        ),
    }


def merge_sketches(sketches: pa.Table, size: int) -> dict[str, object]:
    """Merge sketches into a single sketch with exactly `size` quantiles."""
    n, means, squares = (sketches[name].to_numpy() for name in ("n", "mean", "squares"))
    values = flatten_lists(sketches["quantiles"])
    sizes = pc.list_value_length(sketches["quantiles"]).to_numpy()
    order = np.argsort(values)
    ranks = np.cumsum(np.repeat(n / sizes, sizes)[order])
    mean = np.average(means, weights=n)
    return {
        "n": n.sum(),
        "mean": mean,
        "squares": squares.sum() + n @ np.square(means - mean),
        "min_value": sketches["min_value"].to_numpy().min(),
        "max_value": sketches["max_value"].to_numpy().max(),
        "quantiles": values[
            order[
                np.searchsorted(ranks, _quantile_levels(size) * ranks[-1], side="right")
            ]
        ],
    }


def _quantile_levels(size: int) -> np.ndarray:
    return (np.arange(size) + 0.5) / size
