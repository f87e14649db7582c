"""Deterministic random splits.

Rows are assigned to subsets by a seeded hash of their key, so assignments are stable across file layouts and task
retries. No split shuffles or persists the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    get,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    when,
)

from txnscore.functions.draws import random_bits, uniform
from txnscore.functions.numeric import is_finite
from txnscore.operators.prepare import filter_labelled
from txnscore.schema import CLASSES, KEY, LABEL, TIME

SPLIT_SEED = 12345
VALIDATION_SEED = 54321
TRAIN_RATIO = 0.7

TRAIN = "train"
TEST = "test"
SPLIT_NAMES = (TRAIN, TEST)

_LOWEST_DRAW = -(1 << 63)
_HIGHEST_DRAW = (1 << 63) - 1
# A histogram bin is 2^8 times narrower than its distance from the nearest estimated cut point.
_HISTOGRAM_PRECISION_BITS = 8

SubsetId = str | int


@dataclass(frozen=True)
class Split:
    """A DataFrame split into subsets, with exact row counts per subset and class."""

    rows: DataFrame
    column: str
    counts: Mapping[tuple[SubsetId, int], int]

    def part(self, subset: SubsetId) -> DataFrame:
        """Return the rows in the given subset."""
        return self.rows.filter(col(self.column) == subset)

    def without(self, subset: SubsetId) -> DataFrame:
        """Return the rows in all subsets except the given one."""
        return self.rows.filter(col(self.column) != subset)

    def size(self, subset: SubsetId | None = None) -> int:
        """Return the labelled row count for the given subset, or for all subsets if omitted."""
        return sum(
            count
            for (subset_id, _), count in self.counts.items()
            if subset is None or subset_id == subset
        )

    def has_both_classes(self, *subsets: SubsetId) -> bool:
        """Return whether every given subset contains both normal and fraud rows."""
        return all(
            self.counts[subset, class_no] > 0
            for subset in subsets
            for class_no in CLASSES
        )


def with_random_split(
    df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SPLIT_SEED,
    key: str = KEY,
    split_col: str = "side",
) -> DataFrame:
    """Assign each row independently to 'train' with probability `train_ratio`, and otherwise to 'test'."""
    return df.withColumn(
        split_col,
        when(
            uniform(seed, key) < float(_to_exact_fraction(train_ratio)), TRAIN
        ).otherwise(TEST),
    )


def holdout_split(
    df: DataFrame,
    train_ratio: float,
    seed: int = VALIDATION_SEED,
    key: str = KEY,
    label: str = LABEL,
) -> Split:
    """Assign a random `holdout_side` to each labelled row independently and count the resulting subsets."""
    split_df = with_random_split(
        filter_labelled(df, label), train_ratio, seed, key, "holdout_side"
    )
    return _build_split(split_df, "holdout_side", label)


def split_by_time(df: DataFrame, cutoff: float, label: str = LABEL) -> Split:
    """Set `side` to 'train' for labelled rows before `cutoff`, else 'test'. Rows without a finite time are dropped."""
    subset = when(col(TIME) < cutoff, TRAIN).otherwise(TEST)
    return _build_split(
        filter_labelled(df, label).filter(is_finite(TIME)).withColumn("side", subset),
        "side",
        label,
    )


def split_by_class(
    df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SPLIT_SEED,
    key: str = KEY,
    label: str = LABEL,
) -> Split:
    """Stratify by class: `side` is 'train' for exactly floor(train_ratio * n) of a class's n rows, else 'test'."""
    ratio = _to_exact_fraction(train_ratio)

    def get_subset_sizes(n: int) -> list[int]:
        return [int(ratio * n), n - int(ratio * n)]

    return _stratify_exact(df, "side", SPLIT_NAMES, get_subset_sizes, seed, key, label)


def stratified_folds(
    df: DataFrame,
    n_folds: int,
    seed: int = VALIDATION_SEED,
    key: str = KEY,
    label: str = LABEL,
) -> Split:
    """Distribute each class evenly across folds (zero-based `fold_no`); remainder rows go to the first folds."""
    if n_folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {n_folds}")

    def get_fold_sizes(n: int) -> list[int]:
        return [(n + n_folds - 1 - fold) // n_folds for fold in range(n_folds)]

    return _stratify_exact(
        df, "fold_no", range(n_folds), get_fold_sizes, seed, key, label
    )


def _to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio to the exact fraction of its decimal form; in floating point, 0.7 * 90 is just below 63."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {ratio}")
    return Fraction(str(ratio))


def _build_split(split_df: DataFrame, split_col: str, label: str) -> Split:
    counts = {(subset, class_no): 0 for subset in SPLIT_NAMES for class_no in CLASSES}
    counts |= {
        (subset, class_no): n
        for subset, class_no, n in split_df.groupBy(split_col, label).count().collect()
    }
    return Split(split_df, split_col, counts)


class _HistogramBin(NamedTuple):
    """The row count of one class for hashes in the interval [start, start + width)."""

    start: int
    width: int
    n_rows: int


class _CutPoint(NamedTuple):
    """The exact or estimated hash value at which a subset of a class begins."""

    draw: int
    is_exact: bool


def _stratify_exact(
    df: DataFrame,
    split_col: str,
    subsets: Sequence[SubsetId],
    get_subset_sizes: Callable[[int], list[int]],
    seed: int,
    key: str,
    label: str,
) -> Split:
    """Split each class into subsets of exact sizes, in order of the seeded key hash.

    Instead of ranking the rows, this searches for the hash values at the subset boundaries. Hashes are uniform, so
    these cut points can be estimated closely and then refined with a histogram that is finest around the estimates.
    A small table usually converges in one scan, and any table in two or three.
    """
    df = filter_labelled(df, label)
    key_hash = random_bits(seed, key)
    estimates = {
        _LOWEST_DRAW + offset
        for offset in accumulate(get_subset_sizes(_HIGHEST_DRAW - _LOWEST_DRAW)[:-1])
    }
    for _ in range(64 // _HISTOGRAM_PRECISION_BITS):
        counts, cut_points = {}, []
        for class_no, bins in _build_histograms(df, label, key_hash, estimates).items():
            subset_sizes = get_subset_sizes(sum(hist_bin.n_rows for hist_bin in bins))
            counts |= {
                (subset, class_no): size for subset, size in zip(subsets, subset_sizes)
            }
            cut_points += [
                (class_no, _find_cut_point(bins, offset))
                for offset in accumulate(subset_sizes[:-1])
            ]
        if all(cut.is_exact for _, cut in cut_points):
            subset_index = sum(
                ((col(label) == class_no) & (key_hash >= cut.draw)).cast("int")
                for class_no, cut in cut_points
            )
            return Split(
                df.withColumn(split_col, get(lit(list(subsets)), subset_index)),
                split_col,
                counts,
            )
        estimates = {cut.draw for _, cut in cut_points}
    raise ValueError(f"an exact split needs a different {key} in every row")


def _build_histograms(
    df: DataFrame, label: str, key_hash: Column, estimates: set[int]
) -> dict[int, list[_HistogramBin]]:
    """Return each class's sorted, non-empty bins: at most 64 * 2^8 per estimate, regardless of the row count.

    The distance between a hash and an estimate is the number of bits after their common prefix, so bins never overlap.
    """
    xor_distances = [
        shiftrightunsigned(col("draw").bitwiseXOR(estimate), 1)
        for estimate in sorted(estimates)
    ]
    distance_bits = length(F.bin(array_min(array(*xor_distances))))
    bin_counts = (
        df.select(label, key_hash.alias("draw"))
        .withColumn(
            "width_bits", greatest(distance_bits - _HISTOGRAM_PRECISION_BITS, lit(0))
        )
        .groupBy(label, "width_bits", expr("shiftright(draw, width_bits)"))
        .count()
        .collect()
    )
    return {
        class_no: sorted(
            _HistogramBin(prefix << bits, 1 << bits, count)
            for bin_class, bits, prefix, count in bin_counts
            if bin_class == class_no
        )
        for class_no in CLASSES
    }


def _find_cut_point(bins: Sequence[_HistogramBin], row_offset: int) -> _CutPoint:
    """Interpolate the cut point preceded by `row_offset` rows. It is exact if it falls on a bin boundary."""
    for hist_bin in bins:
        if row_offset < hist_bin.n_rows:
            return _CutPoint(
                hist_bin.start + hist_bin.width * row_offset // hist_bin.n_rows,
                is_exact=row_offset == 0,
            )
        row_offset -= hist_bin.n_rows
    return _CutPoint(_HIGHEST_DRAW, is_exact=True)
