"""Text batches stored as contiguous byte arrays, with vectorized word hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process about this many bytes at a time to keep temporary arrays small. A longer text gets its own slice.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


class Texts(NamedTuple):
    """Concatenated UTF-8 texts. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return self.between("\t", "\r") | (self.data == ord(" "))

    def is_letter(self) -> np.ndarray:
        """Return a byte mask of ASCII letters and non-ASCII characters, except Latin-1 symbols and U+2000 to U+2FFF."""
        mask = np.append(
            self.between("a", "z") | self.between("A", "Z") | (self.data >= 0x80),
            [False, False],
        )
        for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
            mask[np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(size)] = (
                False
            )
        return mask[:-2]

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> "Words":
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(
            self.data, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )


class Words(NamedTuple):
    """Non-empty spans of `data`. The words of text `i` have indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian uint64."""
        return leading_bytes(_uint64_windows(self.data)[self.starts], self.lengths)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        sums = mix64(self.heads()) + self.lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(self.lengths > 8)
        if len(long_word_ids):
            n_extra_chunks = (self.lengths[long_word_ids] - 1) // 8
            word_ids = np.repeat(long_word_ids, n_extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
            chunks = leading_bytes(
                _uint64_windows(self.data)[self.starts[word_ids] + offsets],
                self.lengths[word_ids] - offsets,
            )
            sums[long_word_ids] += np.add.reduceat(
                mix64(mix64(chunks) + offsets.view(np.uint64)),
                lengths_to_offsets(n_extra_chunks)[:-1],
            )
        return mix64(sums)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def leading_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Truncate little-endian integers to their first `n_bytes` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of `size` consecutive words. Shorter non-empty input forms a single shingle."""
    size = max(1, min(size, len(word_hashes)))
    n_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text. A longer text gets its own slice."""
    bounds = Texts.of(texts).bounds
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_row_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], max_bytes)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
