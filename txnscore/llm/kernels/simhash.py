"""Detect benchmark items in texts using SimHash fingerprints of sliding word windows.

The Hamming radius search uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): two fingerprints
within `radius` bits differ by at most `radius // 4` bits in one of their four blocks.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnscore.llm.kernels.text import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    shingle_hashes,
)

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_BLOCK_OFFSETS = np.arange(_BLOCKS, dtype=np.int32) * _BLOCK_VALUES
# These limits keep a window's total weight within the 16-bit counters.
_MAX_WORD_WEIGHT, _MAX_WINDOW = 6, 4096
_CHUNK_SIZE = 1 << 13
# Longer windows match more fingerprints, so each lookup batch is limited to about this many words in total.
_LOOKUP_WORDS = 1 << 18
# Excerpts with fewer words than this could be common phrases.
_MIN_PASSAGE_WORDS = 13


class WeightedWords(NamedTuple):
    """Hashed alphanumeric words, weighted by length because longer words tend to be rarer."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "WeightedWords":
        words = texts.runs(texts.is_letter() | texts.between("0", "9"))
        return cls(
            words.hashes(),
            np.clip(words.lengths - 2, 1, _MAX_WORD_WEIGHT),
            words.bounds,
        )

    def shingles(self, start: int, end: int, size: int) -> dict[int, int]:
        """Map each distinct shingle hash in a word range to the total weight of its words."""
        hashes = shingle_hashes(self.hashes[start:end], size)
        prefix_sums = lengths_to_offsets(self.weights[start:end])
        return dict(
            zip(
                hashes.tolist(),
                (prefix_sums[-len(hashes) :] - prefix_sums[: len(hashes)]).tolist(),
            )
        )


def _weighted_jaccard(left: dict[int, int], right: dict[int, int]) -> float:
    intersection = sum(left[shingle] for shingle in left.keys() & right.keys())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


class _SimHashPrefixSums:
    """Prefix sums of weighted per-bit votes, so any window's SimHash takes a single subtraction."""

    def __init__(self, words: WeightedWords, low: int, high: int):
        hashes = words.hashes[low:high]
        weights = words.weights[low:high]
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights.astype(np.uint8)[:, None], out=bits)
        votes[1:] = bits
        # Sum four counters at once as a uint64. Carries between them cancel when the prefix sums are subtracted.
        self._sums = np.cumsum(votes.view(np.uint64), axis=0)
        self._totals = lengths_to_offsets(weights)
        self._low = low

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = starts - self._low
        ends = ends - self._low
        votes = (self._sums.take(ends, 0) - self._sums.take(starts, 0)).view(np.uint16)
        thresholds = ((self._totals[ends] - self._totals[starts]) // 2).astype(
            np.uint16
        )
        return np.packbits(votes > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.int32)
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._members = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = lengths_to_offsets(
            np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)
        self._occupied = np.diff(self._bounds) > 0
        self._fingerprints = fingerprints
        self._radius = radius

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius, once per matching block."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._occupied.take(keys))
        starts = self._bounds[keys[hits]]
        counts = self._bounds[keys[hits] + 1] - starts
        query_ids = np.repeat(hits // _BLOCKS, counts)
        candidate_ids = self._members[concat_ranges(starts, counts)]
        in_radius = (
            np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
            <= self._radius
        )
        return query_ids[in_radius], candidate_ids[in_radius]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + _BLOCK_OFFSETS).ravel()


def _window_size(n_words: int) -> int:
    """Return the largest standard window size for which an item of `n_words` has at least `size / 6` windows."""
    size = 1
    while (next_size := math.ceil(size * 1.25)) + math.ceil(next_size / 6) - 1 <= min(
        n_words, _MAX_WINDOW
    ):
        size = next_size
    return size


def _excerpts(line_bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the word indices of excerpts that identify a quoted item even when some of its lines are missing.

    These are the shortest runs of lines with at least `_MIN_PASSAGE_WORDS` words, and the first line joined to
    the last.
    """
    bounds = np.unique(line_bounds)
    if len(bounds) < 3:
        return
    for line, end in enumerate(
        np.searchsorted(bounds, bounds[:-1] + _MIN_PASSAGE_WORDS)
    ):
        if end < len(bounds) and bounds[end] - bounds[line + 1] < _MIN_PASSAGE_WORDS:
            yield np.arange(bounds[line], bounds[end])
    outer_lengths = np.diff(bounds)[[0, -1]]
    if outer_lengths.max() < _MIN_PASSAGE_WORDS <= outer_lengths.sum():
        yield concat_ranges(bounds[[0, -2]], outer_lengths)


def _passages(items: Texts) -> tuple[WeightedWords, list[int]]:
    """Return the words of all passages (full items first, then excerpts) and the item index of each passage."""
    splits = np.union1d(items.bounds, np.flatnonzero(items.data == ord("\n")))
    lines = WeightedWords.of(Texts(items.data, splits))
    line_bounds = [
        lines.bounds[first : last + 1]
        for first, last in pairwise(np.searchsorted(splits, items.bounds))
    ]
    passages = [
        (item_id, np.arange(offsets[0], offsets[-1]))
        for item_id, offsets in enumerate(line_bounds)
    ]
    passages += [
        (item_id, excerpt)
        for item_id, offsets in enumerate(line_bounds)
        for excerpt in _excerpts(offsets)
    ]
    word_ids = np.concatenate([np.arange(0), *(indices for _, indices in passages)])
    bounds = lengths_to_offsets(np.array([len(indices) for _, indices in passages]))
    return WeightedWords(lines.hashes[word_ids], lines.weights[word_ids], bounds), [
        item_id for item_id, _ in passages
    ]


class ItemIndex:
    """SimHash index of benchmark items and their excerpts, with one fingerprint per sliding window."""

    def __init__(
        self, items: Texts, radius: int, shingle_words: int, min_similarity: float
    ):
        words, self._item_of = _passages(items)
        self._passages = words
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._shingles = np.unique(shingle_hashes(words.hashes, shingle_words))
        lengths = np.diff(words.bounds)
        sizes = np.array(
            [_window_size(length) if length else 0 for length in lengths], np.int64
        )
        prefix_sums = _SimHashPrefixSums(words, 0, len(words.hashes))
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            counts = np.where(sizes == size, lengths - size + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            passage_ids = np.repeat(np.arange(len(counts)), counts)
            index = HammingIndex(
                prefix_sums.fingerprints(starts, starts + size), radius
            )
            self._by_size[size] = (
                index,
                passage_ids,
                starts - words.bounds[passage_ids],
                lengths[passage_ids].max(),
            )

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, word offset, similarity) for the best verified match per text and item.

        Excerpt matches count only when the text doesn't match the full item.
        """
        words = WeightedWords.of(texts)
        full_matches = {}
        partial_matches = {}
        for (text_id, passage_id), candidates in groupby(
            sorted(set(self._candidates(words))), itemgetter(0, 1)
        ):
            item_id = self._item_of[passage_id]
            if (text_id, item_id) not in full_matches and (
                verified := self._verified(words, passage_id, candidates)
            ):
                (full_matches if passage_id == item_id else partial_matches).setdefault(
                    (text_id, item_id), []
                ).extend(verified)
        for (text_id, item_id), verified in (full_matches | partial_matches).items():
            start, similarity = max(sorted(verified), key=itemgetter(1))
            yield text_id, item_id, start - int(words.bounds[text_id]), similarity

    def _verified(
        self, words: WeightedWords, passage_id: int, candidates: Iterable[tuple]
    ) -> list[tuple[int, float]]:
        """Return (start, similarity) for each candidate whose similarity to the passage meets the threshold."""
        size = self._shingle_words
        target = self._passages.shingles(
            *self._passages.bounds[passage_id : passage_id + 2], size
        )
        scored = (
            (start, _weighted_jaccard(target, words.shingles(start, end, size)))
            for _, _, start, end in candidates
        )
        return [
            (start, similarity)
            for start, similarity in scored
            if similarity >= self._min_similarity
        ]

    def _candidates(self, words: WeightedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, passage index, start, end) for fingerprint matches, aligning each span to its passage."""
        distances = self._gaps(words)
        lengths = np.maximum(np.diff(self._passages.bounds), self._shingle_words)
        # A match shares a shingle with its passage, so all its words are within one passage length of a shared shingle.
        word_ids = np.flatnonzero(distances < lengths.max(initial=0))
        filtered = WeightedWords(
            words.hashes[word_ids],
            words.weights[word_ids],
            np.searchsorted(word_ids, words.bounds),
        )
        for low in range(0, len(word_ids) if self._by_size else 0, _CHUNK_SIZE):
            prefix_sums = _SimHashPrefixSums(
                filtered, low, low + _CHUNK_SIZE + max(self._by_size)
            )
            chunk = word_ids[low : low + _CHUNK_SIZE]
            for size, (
                index,
                passage_lookup,
                offsets,
                max_length,
            ) in self._by_size.items():
                for text_ids, starts, ends in self._windows(
                    words.bounds, chunk[distances[chunk] < max_length], size
                ):
                    query_ids, match_ids = index.near(
                        prefix_sums.fingerprints(
                            *np.searchsorted(word_ids, [starts, ends])
                        )
                    )
                    text_ids = text_ids[query_ids]
                    passage_ids = passage_lookup[match_ids]
                    starts = starts[query_ids] - offsets[match_ids]
                    text_starts = words.bounds[text_ids]
                    text_ends = words.bounds[text_ids + 1]
                    starts = np.maximum(
                        np.minimum(starts, text_ends - lengths[passage_ids]),
                        text_starts,
                    )
                    candidates = np.vstack(
                        [
                            text_ids,
                            passage_ids,
                            starts,
                            np.minimum(starts + lengths[passage_ids], text_ends),
                        ]
                    )
                    _, unique_indices = np.unique(
                        starts * len(lengths) + passage_ids, return_index=True
                    )
                    yield from zip(*candidates[:, unique_indices].tolist())

    def _gaps(self, words: WeightedWords) -> np.ndarray:
        """Return each word's distance to the nearest start of an indexed shingle, or text shorter than a shingle."""
        lengths = np.diff(words.bounds)
        positions = np.arange(len(words.hashes))
        is_seed = np.repeat(lengths < self._shingle_words, lengths)
        is_indexed = pc.is_in(
            pa.array(shingle_hashes(words.hashes, self._shingle_words)),
            pa.array(self._shingles),
        )
        is_seed[: len(is_indexed)] |= is_indexed.to_numpy(zero_copy_only=False)
        prev_seed = np.maximum.accumulate(np.where(is_seed, positions, -np.inf))
        next_seed = np.minimum.accumulate(np.where(is_seed, positions, np.inf)[::-1])[
            ::-1
        ]
        return np.minimum(positions - prev_seed, next_seed - positions)

    def _windows(
        self, bounds: np.ndarray, starts: np.ndarray, size: int
    ) -> list[np.ndarray]:
        """Return (text index, start, end) for windows of `size` words, split into lookup batches.

        A shorter text counts as a single window if it has at least half that many words.
        """
        text_ids = np.searchsorted(bounds, starts, "right") - 1
        text_starts = bounds[text_ids]
        text_ends = bounds[text_ids + 1]
        is_valid = (starts + size <= text_ends) | (starts == text_starts) & (
            2 * (text_ends - text_starts) >= size
        )
        if size < _window_size(self._shingle_words):
            is_valid &= text_ends - text_starts < self._shingle_words
        windows = np.vstack([text_ids, starts, np.minimum(starts + size, text_ends)])[
            :, is_valid
        ]
        batch_size = _LOOKUP_WORDS // size
        return [
            windows[:, low : low + batch_size]
            for low in range(0, windows.shape[1], batch_size)
        ]
