"""Properties of the NumPy routines that run inside tasks. They must not depend on how rows fall into batches."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txnscore.functions.batches import chunks
from txnscore.functions.pair_moments import merge_pair_moments, pair_moments
from txnscore.functions.sketch import merge_sketches, sketch_values
from txnscore.functions.sorted_runs import (
    split_into_runs,
    merge_runs,
    merge_and_split_runs,
)

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
dirty_values = st.sampled_from([0.1, 3.0, -7.5, math.nan, math.inf])
scores = st.one_of(st.sampled_from([0.0, -0.0, 1.0, 2.0]), st.floats(-1e6, 1e6))


def test_chunks_keep_all_rows_and_stay_bounded():
    rows = pa.table({"doubles": [[float(number), None] for number in range(70)]})
    found = list(chunks(rows.to_batches(10), max_values=50))

    assert [chunk.shape for chunk in found] == [(2, 30), (2, 30), (2, 10)]
    np.testing.assert_array_equal(np.hstack(found), [range(70), [math.nan] * 70])


def test_four_times_the_rows_of_a_partition_take_no_more_memory():
    batch = pa.record_batch(
        {"doubles": pa.ListArray.from_arrays(np.arange(10_001) * 32, np.ones(320_000))}
    )

    def peak_bytes(n_batches: int) -> int:
        tracemalloc.start()
        try:
            assert (
                sum(chunk.sum() for chunk in chunks([batch] * n_batches))
                == 320_000 * n_batches
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak_bytes(100) < 1.1 * peak_bytes(25) < 64 << 20


@deterministic_settings
@pytest.mark.parametrize("stride", [1, 2, 3])
@given(
    st.lists(st.tuples(st.lists(scores), st.lists(scores)), min_size=1, max_size=4),
    st.lists(scores, max_size=6),
)
def test_merged_runs_count_exactly_at_every_threshold(stride, pieces, edges):
    edges = np.unique(edges)
    runs = pa.Table.from_batches(
        split_into_runs(0, *map(np.array, piece), edges, stride, lane)
        for lane, piece in enumerate(pieces)
    )
    if stride > 1:
        groups = runs["range_no"].to_numpy() + runs["lane"].to_numpy()
        runs = pa.concat_tables(
            merge_and_split_runs(runs.filter(groups == own), edges, stride, 1)
            for own in set(groups)
        )
    ranges = (
        runs.filter(runs["range_no"].to_numpy() == number)
        for number in range(len(edges) + 1)
    )
    corners = pa.concat_tables(map(merge_runs, ranges)).to_pandas()

    for name, values in zip(("normal", "fraud"), map(np.concatenate, zip(*pieces))):
        assert corners[name].sum() == len(values)
        assert corners[f"{name}_sum"].sum() == pytest.approx(values.sum(), abs=1e-6)
        assert (corners[f"{name}_total"] == len(values)).all()
        assert corners[f"{name}_upto"].tolist() == [
            (values >= threshold).sum() for threshold in corners.threshold
        ]
    assert {value for _, fraud in pieces for value in fraud} <= set(corners.threshold)


@deterministic_settings
@given(
    st.lists(st.lists(scores, min_size=1, max_size=60), min_size=1, max_size=5),
    st.integers(1, 25),
)
def test_a_merged_sketch_is_off_by_at_most_one_step(pieces, size):
    merged = merge_sketches(
        pa.Table.from_pylist(
            [sketch_values(np.array(piece), size) for piece in pieces]
        ),
        size,
    )
    values = np.concatenate(pieces)

    assert (merged["n"], merged["min_value"], merged["max_value"]) == (
        len(values),
        values.min(),
        values.max(),
    )
    assert merged["squares"] == pytest.approx(
        values.var() * len(values), rel=1e-9, abs=1e-6
    )
    for point in values:
        assert (
            abs((merged["quantiles"] <= point).mean() - (values <= point).mean())
            <= 1 / size + 1e-12
        )


@deterministic_settings
@given(st.lists(st.tuples(dirty_values, dirty_values), max_size=20), st.integers(0, 20))
def test_pair_moments_use_the_rows_where_both_values_are_finite(rows, cut):
    values = np.array(rows).reshape(-1, 2).T
    moments = merge_pair_moments(
        pair_moments(values[:, :cut]), pair_moments(values[:, cut:])
    )
    a, b = values[:, np.isfinite(values).all(axis=0)]

    assert moments.n[0, 1] == len(a)
    if len(a):
        assert (moments.low[0, 1], moments.high[1, 0]) == (a.min(), b.max())
        assert moments.squares[0, 1] == pytest.approx(a.var() * len(a), abs=1e-9)
        assert moments.products[0, 1] == pytest.approx(
            (a - a.mean()) @ (b - b.mean()), abs=1e-9
        )
