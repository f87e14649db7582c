"""Split texts into fragments by minimizer and find maximal repeats across fragments.

The LCP (longest common prefix) interval traversal of the enhanced suffix array follows Abouelhoda, Kurtz and
Ohlebusch (2004).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txnscore.llm.kernels.text import Texts, mix64, concat_ranges

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIERS = mix64(np.arange(64, dtype=np.uint64)) | np.uint64(1)

# Sentinel for a set of suffixes with no common preceding byte.
_DIVERSE = -1


class Fragments(NamedTuple):
    """Runs of consecutive windows that share the same minimizer n-gram (the anchor)."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


class Occurrences(NamedTuple):
    """Locations of repeats. Occurrences of the same repeat are stored contiguously and share a repeat id."""

    repeats: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def split_into_fragments(texts: Texts, window_size: int, gram_size: int) -> Fragments:
    """Assign every window of `window_size` bytes to exactly one fragment.

    Identical windows get the same anchor but never share a fragment.
    """
    n_windows = max(0, len(texts.data) - window_size + 1)
    chunks = [np.zeros((3, 0), np.int64)]
    for offset in range(0, n_windows, _CHUNK_SIZE):
        hashes = _gram_hashes(
            texts.data[offset : offset + _CHUNK_SIZE + window_size - 1], gram_size
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(window_size - gram_size + 1):
            sort_keys = np.minimum(sort_keys[:-shift], sort_keys[shift:])
        run_starts = np.flatnonzero(np.append(True, sort_keys[1:] != sort_keys[:-1]))
        minimizer_pos = (sort_keys[run_starts] & _POSITION_MASK).view(np.int64)
        chunks.append(
            np.vstack(
                [
                    offset + run_starts,
                    offset + minimizer_pos,
                    mix64(hashes[minimizer_pos]).view(np.int64),
                ]
            )
        )
    runs = np.hstack(chunks)
    run_starts, minimizer_pos, anchors = runs[:, np.diff(runs[1], prepend=-1) != 0]

    text_ids = texts.owners(minimizer_pos)
    starts = np.maximum(run_starts, texts.bounds[text_ids])
    ends = np.minimum(
        np.append(run_starts, n_windows)[1:],
        texts.bounds[text_ids + 1] - window_size + 1,
    )
    return Fragments(
        *(
            arr[starts < ends]
            for arr in (
                anchors,
                text_ids,
                starts - texts.bounds[text_ids],
                ends - starts,
            )
        )
    )


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to `length` by repeatedly merging it with a shifted copy."""
    return [
        min(1 << bit, length - (1 << bit)) for bit in range((length - 1).bit_length())
    ]


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for shift, multiplier in zip(_doubling_shifts(gram_size), _HASH_MULTIPLIERS):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes * _HASH_MULTIPLIERS[-1]


def maximal_repeats(
    fragments: Texts, has_duplicates: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of every maximal repeat of at least `min_length` bytes.

    A repeat is maximal if extending it would lose an occurrence. `has_duplicates` marks fragments that represent
    several identical copies and are therefore repeats in their entirety.
    """
    sizes = np.diff(fragments.bounds)
    counts = sizes - min_length + 1
    duplicate_ids = np.flatnonzero(has_duplicates)
    fragment_ids = np.concatenate(
        [np.repeat(np.arange(len(sizes)), counts), duplicate_ids]
    )
    starts = np.concatenate(
        [concat_ranges(np.zeros_like(counts), counts), np.zeros_like(duplicate_ids)]
    )
    order, lcp = _enhanced_suffix_array(fragments, fragment_ids, starts)
    lcp[lcp < min_length] = 0
    prev_bytes = fragments.data[fragments.bounds[fragment_ids] + starts - 1].astype(
        np.int16
    )
    prev_bytes = np.where(starts > 0, prev_bytes, _DIVERSE)[order]

    # Skip top-level intervals whose suffixes all share a preceding byte: they contain no left-diverse interval.
    interval_ids = np.cumsum(lcp == 0)
    is_diverse = (lcp > 0) & (
        (prev_bytes != np.roll(prev_bytes, 1)) | (prev_bytes == _DIVERSE)
    )
    scan_mask = np.isin(interval_ids, interval_ids[is_diverse], kind="table")
    lows, highs, lengths = _left_diverse_intervals(
        lcp[scan_mask].tolist(), prev_bytes[scan_mask].tolist()
    )

    repeat_ids = np.repeat(np.arange(len(lows)), highs - lows)
    suffix_ids = order[scan_mask][concat_ranges(lows, highs - lows)]
    repeat_ids, suffix_ids = (
        arr[suffix_ids < counts.sum()] for arr in (repeat_ids, suffix_ids)
    )
    return Occurrences(
        repeat_ids, fragment_ids[suffix_ids], starts[suffix_ids], lengths[repeat_ids]
    )


def _enhanced_suffix_array(
    fragments: Texts, fragment_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and the LCP array (each suffix's common prefix length with its predecessor)."""
    sizes = np.diff(fragments.bounds)
    width = sizes.max() + 1
    padded = np.zeros((len(sizes), starts.max() + width), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = fragments.data
    suffix_view = sliding_window_view(padded, width, axis=1)
    lengths = sizes[fragment_ids] - starts
    order = np.lexsort(
        [lengths, suffix_view[fragment_ids, starts].view(f"S{width}").ravel()]
    )

    suffixes = suffix_view[fragment_ids[order], starts[order]]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


def _left_diverse_intervals(lcp: list[int], prev_bytes: list[int]) -> np.ndarray:
    """Traverse the LCP interval tree bottom-up and return the start, end and depth of each left-diverse interval."""
    intervals, stack = [], [[0, 0, _DIVERSE]]
    for end, (depth, prev_byte) in enumerate(zip([*lcp[1:], 0], prev_bytes), 1):
        start = end - 1
        while depth < stack[-1][0]:
            popped_depth, start, popped_prev_byte = stack.pop()
            if popped_prev_byte != prev_byte:
                prev_byte = _DIVERSE
            if prev_byte == _DIVERSE:
                intervals.append((start, end, popped_depth))
        if depth > stack[-1][0]:
            stack.append([depth, start, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = _DIVERSE
    return np.array(intervals, np.int64).reshape(-1, 3).T
