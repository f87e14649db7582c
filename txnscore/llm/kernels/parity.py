"""Word shingle sets, their parity sketches, and similarity matching within small batches of sets.

Each shingle flips the sketch bit indexed by its hash. Shared shingles flip the same bits, so the Hamming distance
between two sketches is at most the size of their sets' symmetric difference. The full sketch has 2^64 bits and
is stored as the sorted positions of its set bits. It is partitioned into blocks for the pigeonhole join, and
XOR-folded to a few bits per shingle for the Hamming distance filter.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from txnscore.llm.kernels.text import Texts, lengths_to_offsets, mix64, shingle_hashes

# Below this threshold, sets could differ in more blocks than they occupy and would be joined on empty blocks.
MIN_SIMILARITY_PERCENT = 60
# The smallest size bands use enough blocks to give each shingle its own.
_SMALL_BANDS, _SMALL_BAND_BITS = 6, 20


class Sets(NamedTuple):
    """A batch of shingle sets. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "Sets":
        """Build one shingle set per text, lowercasing A to Z and splitting words on ASCII whitespace."""
        words = texts.lowered().runs(~texts.is_space())
        shingles_by_text = [
            np.sort(shingle_hashes(word_hashes, shingle_words))
            for word_hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        hashes = np.concatenate(shingles_by_text)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingles_by_text])
        unique_indices = _run_starts(hashes, offsets)
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    def members(self, index: int) -> np.ndarray:
        """Return the shingle hashes of the set at `index`."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def overlap(self, first: int, second: int) -> tuple[int, int]:
        """Return the intersection size and union size of two sets."""
        pair = self.members(first), self.members(second)
        intersection_size = len(np.intersect1d(*pair, assume_unique=True))
        return intersection_size, sum(map(len, pair)) - intersection_size


def _run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def blocks_needed(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return how many blocks each set needs to guarantee that one matches a block of any similar set.

    The two columns are for the set's own size band and the band below. Bands double in size, and a pair is joined
    in the band of its smaller set. The count is 0 where no match is possible.
    """
    lower_band_max = (1 << np.maximum(_size_band(sizes), 0)) - 1
    smaller_sizes = np.column_stack(
        [
            sizes,
            np.where(100 * lower_band_max >= threshold_pct * sizes, lower_band_max, 0),
        ]
    )
    return np.where(
        smaller_sizes > 0, smaller_sizes * (100 - threshold_pct) // threshold_pct + 1, 0
    )


def block_keys(
    sets: Sets, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the band offset (0 = own, 1 = below) with each block's set index, join key and `blocks_needed`.

    A key hashes the band, the block index and the block's bits. Empty blocks are used only if a set has too few
    non-empty ones. The lowest-numbered are taken first so that two such sets choose consistently.
    """
    sizes = np.diff(sets.bounds)
    for band_offset, n_required in enumerate(blocks_needed(sizes, threshold_pct).T):
        bands = np.maximum(_size_band(sizes) - band_offset, 0)
        block_bits = np.where(
            bands < _SMALL_BANDS,
            _SMALL_BAND_BITS,
            bands + _extra_block_bits(threshold_pct),
        )
        active_sizes = np.where(n_required > 0, sizes, 0)
        hashes = sets.hashes[np.repeat(n_required > 0, sizes)]
        offsets = lengths_to_offsets(active_sizes)
        blocks = (
            hashes >> np.repeat(64 - block_bits, active_sizes).view(np.uint64)
        ).view(np.int64)
        block_starts = _run_starts(blocks, offsets)
        n_occupied = np.diff(np.searchsorted(block_starts, offsets))
        set_indices = np.repeat(np.arange(len(sizes)), n_occupied)
        blocks = blocks[block_starts]
        block_hashes = np.bitwise_xor.reduceat(mix64(hashes), block_starts)
        for set_idx in np.flatnonzero(n_occupied < n_required):
            empty_blocks = np.setdiff1d(
                np.arange(n_required[set_idx]), blocks[set_indices == set_idx]
            )[: n_required[set_idx] - n_occupied[set_idx]]
            set_indices = np.append(set_indices, np.full(len(empty_blocks), set_idx))
            blocks = np.append(blocks, empty_blocks)
            block_hashes = np.append(
                block_hashes, np.zeros(len(empty_blocks), np.uint64)
            )
        join_keys = block_hashes ^ mix64(
            (blocks << 6 | bands[set_indices]).view(np.uint64)
        )
        yield band_offset, set_indices, join_keys.view(np.int64), n_required[
            set_indices
        ]


def _extra_block_bits(threshold_pct: int) -> int:
    """Return how many times to double a band's block count so its sets occupy 25% more blocks than required."""
    load_factors = (2 / (1 << bits) for bits in range(8))
    return next(
        bits
        for bits, load in enumerate(load_factors)
        if -math.expm1(-load) / load > 1.25 * (100 / threshold_pct - 1)
    )


def merge_groups(sets: Sets, groups: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Merge groups that contain similar sets, keeping the smallest group id, and return each set's group.

    Only sets in different groups are compared. Candidates are filtered by their folded sketches and then verified
    exactly, nearest first.
    """
    groups = groups.copy()
    sketches = folded_sketches(sets)
    for set_idx in range(1, len(groups)):
        for candidate in _filter_candidates(
            sets,
            sketches,
            set_idx,
            np.flatnonzero(groups[:set_idx] != groups[set_idx]),
            threshold_pct,
        ):
            if groups[candidate] != groups[set_idx]:
                intersection_size, union_size = sets.overlap(set_idx, candidate)
                if 100 * intersection_size >= threshold_pct * union_size:
                    target_group, source_group = sorted(groups[[set_idx, candidate]])
                    groups[groups == source_group] = target_group
    return groups


def find_similar_pairs(
    sets: Sets, threshold_pct: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (lower index, higher index, intersection size, union size) for pairs that meet the Jaccard threshold."""
    sketches = folded_sketches(sets)
    for set_idx in range(1, len(sketches)):
        for candidate in _filter_candidates(
            sets, sketches, set_idx, np.arange(set_idx), threshold_pct
        ):
            intersection_size, union_size = sets.overlap(set_idx, candidate)
            if 100 * intersection_size >= threshold_pct * union_size:
                yield candidate, set_idx, intersection_size, union_size


def _filter_candidates(
    sets: Sets,
    sketches: np.ndarray,
    set_idx: int,
    candidates: np.ndarray,
    threshold_pct: int,
) -> list[int]:
    """Return the candidates that pass the size and Hamming distance filters, nearest first."""
    sizes = np.diff(sets.bounds)
    hamming = np.bitwise_count(sketches[candidates] ^ sketches[set_idx]).sum(
        axis=1, dtype=np.int64
    )
    min_difference = np.maximum(hamming, np.abs(sizes[candidates] - sizes[set_idx]))
    may_match = (100 + threshold_pct) * min_difference <= (100 - threshold_pct) * (
        sizes[candidates] + sizes[set_idx]
    )
    return candidates[may_match][np.argsort(hamming[may_match])].tolist()


def folded_sketches(sets: Sets) -> np.ndarray:
    """XOR-fold the sketches to a common width of about eight bits per shingle, as rows of 64-bit words."""
    sizes = np.diff(sets.bounds)
    width = math.ceil(sizes.mean() / 8) + 1
    word_indices, bit_indices = np.divmod(
        sets.hashes % np.uint64(64 * width), np.uint64(64)
    )
    sketches = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(
        sketches,
        np.repeat(np.arange(len(sizes)) * width, sizes) + word_indices.view(np.int64),
        1 << bit_indices,
    )
    return sketches.reshape(-1, width)
