"""Encode texts to token ids with the `tokenizers` library."""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from txnscore.llm.kernels.text import (
    Texts,
    lengths_to_offsets,
    byte_class,
    concat_ranges,
    slice_batches,
)

_BATCH_BYTES = 1 << 21
_CHUNKS_PER_CALL = 32
_MAX_CACHE_BYTES = 1 << 24

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_MAYBE_SPACE = byte_class(bytes(range(0x21)) + _UNICODE_SPACE_LEAD_BYTES)


class Vocabulary(NamedTuple):
    """Serialized tokenizer sent to tasks. `token_bytes` holds each token's size if chunked encoding is supported."""

    definition: str
    largest_id: int
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer from a JSON file with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(np.int32)
        return cls(
            tokenizer.to_str(),
            max(sizes),
            token_bytes if _splits_at_words(tokenizer) else None,
        )


class CachingEncoder:
    """Encoder that caches repeated words and produces exactly the same ids as the underlying tokenizer.

    A byte-level tokenizer never merges across the start of a word, so a text can be encoded chunk by chunk.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core, and each tokenizer thread would hold its own cache indefinitely.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._token_bytes = vocabulary.token_bytes
        if self._token_bytes is not None:
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        splits = _chunk_bounds(texts)
        chunks = Texts(texts.data, splits).to_arrow().dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, texts.bounds)],
        )

    def _encode_each(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data.tobytes()
        ids = array("I")
        bounds = [0]
        for start, end in pairwise(texts.bounds.tolist()):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [data[start:end].decode()], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            bounds.append(len(ids))
        return np.array(ids, np.uint32), np.array(bounds)

    def _forget(self) -> None:
        self._chunks, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, int),
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )

        # A chunk that starts a word can safely follow any other, so several are concatenated per tokenizer call.
        # Token byte lengths then recover the chunk boundaries.
        new_chunks = Texts.of(cache_misses)
        is_call_start = ~np.append(_word_starts(new_chunks.data), False)[
            new_chunks.bounds
        ]
        is_call_start[::_CHUNKS_PER_CALL] = True
        ids, _ = self._encode_each(
            Texts(new_chunks.data, new_chunks.bounds[is_call_start])
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), new_chunks.bounds
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._bounds = np.concatenate([self._bounds[:-1], self._bounds[-1] + bounds])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose added tokens can't span a chunk boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return not (
        any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" ,.\n")
            for token in added_tokens
        )
        or any(tokenizer.token_to_id(byte) is None for byte in ByteLevel.alphabet())
        or model.dropout
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that can't start a whitespace character."""
    is_word_start = np.zeros(len(data), bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_positions] = ~_MAYBE_SPACE[data[space_positions + 1]]
    return is_word_start


def _chunk_bounds(texts: Texts) -> np.ndarray:
    """Return byte offsets that are token boundaries regardless of the wider context."""
    data = texts.data
    is_boundary = np.append(_word_starts(data), False)
    is_boundary[1:-1] |= texts.between("a", "z")[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    single_newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    single_newlines = single_newlines[
        texts.between("!", "~")[single_newlines - 1]
        & ~_MAYBE_SPACE[data[single_newlines + 1]]
    ]
    is_boundary[
        np.concatenate([single_newlines, single_newlines + 1, texts.bounds])
    ] = True
    return np.flatnonzero(is_boundary)


def encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches of `doc_id` and `text`, appending `eos_id` to each document.

    Yields (document ids, token ids, token offsets) for each slice of a batch.
    """
    encoder = None
    for batch in slice_batches(batches, _BATCH_BYTES):
        encoder = encoder or CachingEncoder(vocabulary)
        ids, bounds = encoder.encode(Texts.of(batch["text"]))
        yield batch["doc_id"], np.insert(ids, bounds[1:], eos_id), bounds + np.arange(
            len(bounds)
        )
    # The Python worker is reused by later stages, and the allocators would otherwise retain the encoder's memory.
    del encoder
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ids_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack token id sequences into a binary column of little-endian unsigned 32-bit integers."""
    return Texts(ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds).to_arrow()
