"""Tokenize each distinct word once by splitting texts at guaranteed pre-token boundaries and caching the results."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taktline.llm.arrays import flatten, list_array
from taktline.llm.words import (
    between,
    binary_array,
    is_ascii_letter_or_digit,
    packed,
    text_bytes,
    unpack_segments,
)

# The pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NEW_CHUNKS_PER_BATCH = 2048


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that are definitely followed by non-whitespace."""
    # Multi-byte UTF-8 whitespace starts with the byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (data > ord(" ")) & (data != 0xC2) & ~between(data, "\xe1", "\xe3")
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    return is_start


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without changing their ``SPLIT_PATTERN`` matches, and return the chunks and per-text offsets.

    A match always starts at a space followed by non-whitespace, and always ends where an ASCII letter or digit is
    followed by a non-alphanumeric ASCII character. Omitting a boundary is harmless, so ambiguous ones are skipped.
    """
    data, text_offsets = text_bytes(texts)
    is_alnum = is_ascii_letter_or_digit(data)
    is_boundary = word_starts(data)
    is_boundary[1:-1] |= is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """A per-worker cache of token IDs by chunk, limited to ``limit_bytes`` between batches."""

    def __init__(self, limit_bytes: int = 48 * 2**20):
        self.limit_bytes = limit_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, encode_chunks: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token IDs of each text, calling ``encode_chunks`` only for cache misses."""
        chunks, text_offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._places(
            dict_encoded.dictionary.cast(pa.string()), encode_chunks
        )
        ids, chunk_offsets = unpack_segments(
            packed(*flatten(self._ids.take(cache_indices))).take(dict_encoded.indices),
            np.int32,
        )
        self._shrink()
        return list_array(ids, chunk_offsets[text_offsets])

    def _places(self, unique_chunks: pa.Array, encode_chunks: Callable) -> np.ndarray:
        """Encode and cache any missing chunks, and return the cache index of every chunk."""
        input_indices = (
            pc.index_in(self._chunks, value_set=unique_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        new_chunks = unique_chunks.take(misses)
        batches = (
            new_chunks.slice(start, _NEW_CHUNKS_PER_BATCH)
            for start in range(0, len(new_chunks), _NEW_CHUNKS_PER_BATCH)
        )
        encoded_batches = [encode_chunks(batch) for batch in batches]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        return cache_indices

    def _shrink(self) -> None:
        """Evict the newer half until the cache fits its limit, since frequent words tend to be cached early."""
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._ids.nbytes > self.limit_bytes
        ):
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
