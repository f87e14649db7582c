"""Executor-side array operations for ranking scores: building, re-splitting and merging sorted runs."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnscore.functions.batches import flatten_lists

CLASS_NAMES = ("normal", "fraud")

RUN_SCHEMA = "column_no int, range_no int, lane int, " + ", ".join(
    f"{name}_values array<double>, {name}_repeats array<bigint>, {name}_above bigint, {name}_total bigint"
    for name in CLASS_NAMES
)
CORNER_SCHEMA = "column_no int, threshold double, " + ", ".join(
    f"{name} bigint, {name}_upto bigint, {name}_total bigint, {name}_sum double"
    for name in CLASS_NAMES
)


class Tally(NamedTuple):
    """Value counts for one class, in ascending order of value.

    `total` is the class's overall count and `above` is the number of values greater than those listed here.
    """

    values: np.ndarray
    repeats: np.ndarray
    above: int
    total: int

    @classmethod
    def of_scores(cls, scores: np.ndarray) -> "Tally":
        """Compute value counts for all scores in a chunk."""
        return cls(*np.unique(scores, return_counts=True), 0, len(scores))

    @classmethod
    def of_runs(cls, runs: pa.Table, class_name: str) -> "Tally":
        """Merge one class's value counts across runs that cover the same range."""
        values, inverse = np.unique(
            flatten_lists(runs[f"{class_name}_values"]), return_inverse=True
        )
        counts = np.bincount(
            inverse, flatten_lists(runs[f"{class_name}_repeats"])
        ).astype(np.int64)
        return cls(
            values,
            counts,
            *(
                runs[f"{class_name}_{suffix}"].to_numpy().sum()
                for suffix in ("above", "total")
            ),
        )


def split_into_runs(
    column_no: int,
    normal: np.ndarray,
    fraud: np.ndarray,
    edges: np.ndarray,
    stride: int = 1,
    lane: int = 0,
) -> pa.RecordBatch:
    """Split scores into one sorted run per `stride` ranges, holding each class's distinct values and their counts.

    Ranges are delimited by `edges`. Each run also records how many of the chunk's values lie above it. Summing
    that over all chunks gives a range its global rank offset without reading the other ranges.
    """
    tallies = dict(zip(CLASS_NAMES, map(Tally.of_scores, (normal, fraud))))
    return _build_run_batch(
        column_no, np.arange(0, len(edges) + 1, stride), lane % stride, tallies, edges
    )


def merge_and_split_runs(
    runs: pa.Table, edges: np.ndarray, stride: int, output_stride: int
) -> pa.Table:
    """Merge runs that cover the same `stride` ranges, then split the result into runs of `output_stride` ranges."""
    column_no, range_start, lane = (
        runs[name][0].as_py() for name in ("column_no", "range_no", "lane")
    )
    starts = np.arange(
        range_start, min(range_start + stride, len(edges) + 1), output_stride
    )
    tallies = {name: Tally.of_runs(runs, name) for name in CLASS_NAMES}
    return pa.table(
        _build_run_batch(column_no, starts, lane % output_stride, tallies, edges)
    )


def _build_run_batch(
    column_no: int,
    starts: np.ndarray,
    lane: int,
    tallies: Mapping[str, Tally],
    edges: np.ndarray,
) -> pa.RecordBatch:
    starts = starts.astype(np.int32)
    fields = {
        "column_no": np.full_like(starts, column_no),
        "range_no": starts,
        "lane": np.full_like(starts, lane),
    }
    for name, (values, counts, n_above, total) in tallies.items():
        offsets = np.concatenate(
            [
                [0],
                np.searchsorted(values, edges[starts[1:] - 1], side="right"),
                [len(values)],
            ]
        )
        fields[f"{name}_values"] = pa.ListArray.from_arrays(offsets, values)
        fields[f"{name}_repeats"] = pa.ListArray.from_arrays(offsets, counts)
        fields[f"{name}_above"] = (
            n_above + counts.sum() - np.append(0, np.cumsum(counts))[offsets[1:]]
        )
        fields[f"{name}_total"] = np.full(len(starts), total)
    return pa.RecordBatch.from_pydict(fields)


def merge_runs(runs: pa.Table) -> pa.Table:
    """Merge all runs of a range into one row per distinct fraud value and one per interval of only normal values."""
    values = {name: flatten_lists(runs[f"{name}_values"]) for name in CLASS_NAMES}
    fraud_edges = np.append(np.unique(values["fraud"]), np.inf)
    thresholds = np.full(2 * len(fraud_edges), np.inf)
    fields = {
        "column_no": np.full(len(thresholds), runs["column_no"][0].as_py(), np.int32),
        "threshold": thresholds,
    }
    for name in CLASS_NAMES:
        edge_indices = np.searchsorted(fraud_edges, values[name])
        counts = flatten_lists(runs[f"{name}_repeats"])
        bin_indices = 2 * edge_indices + (fraud_edges[edge_indices] == values[name])
        np.minimum.at(thresholds, bin_indices, values[name] + 0.0)
        bin_counts = np.bincount(bin_indices, counts, len(thresholds)).astype(np.int64)
        fields[name] = bin_counts
        fields[f"{name}_upto"] = (
            runs[f"{name}_above"].to_numpy().sum() + np.cumsum(bin_counts[::-1])[::-1]
        )
        fields[f"{name}_total"] = np.full(
            len(thresholds), runs[f"{name}_total"].to_numpy().sum()
        )
        fields[f"{name}_sum"] = np.bincount(
            bin_indices, values[name] * counts, len(thresholds)
        ).astype(float)
    return pa.table(fields).filter(thresholds < np.inf)
