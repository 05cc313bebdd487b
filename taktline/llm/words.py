"""Vectorized word tokenization and hashing for batches of text, without allocating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from taktline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    scramble,
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


class Spans(NamedTuple):
    """Byte ranges in a batch, such as words. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        windows = np.ndarray(len(self.data), "<i8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = scramble(
            windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )

        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) >> 3
        offsets = concat_ranges(1, extra_chunk_counts) << 3
        span_idx = np.repeat(long_spans, extra_chunk_counts)
        chunks = windows[self.starts[span_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[span_idx] - offsets, mode="clip"
        )
        np.add.at(hash_sums, span_idx, combine_hashes(scramble(chunks), offsets))
        return combine_hashes(hash_sums, lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into binary values, which Spark transfers as opaque bytes."""
    return binary_array(values.view(np.uint8), offsets * values.itemsize)


def unpack_segments(
    segments: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(segments)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_ascii_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return between(data | np.uint8(32), "a", "z") | between(data, "0", "9")


def spans_where(mask: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        data,
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(texts: pa.Array) -> Spans:
    """Split each text into words on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    return spans_where(~is_space(data), data, offsets)


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, positions: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at ``positions`` in a sliding window per text: (0, 1, 2) gives trigrams, (0, 2) skip-grams.

    Returns the hashes and their offsets. Texts shorter than the window produce no hashes.
    """
    windows_per_text = np.maximum(np.diff(offsets) - positions[-1], 0)
    num_windows = max(len(hashes) - positions[-1], 0)
    window_hashes = combine_hashes(
        *(hashes[pos : pos + num_windows] for pos in positions)
    )
    return window_hashes[
        concat_ranges(offsets[:-1], windows_per_text)
    ], lengths_to_offsets(windows_per_text)


def distinct_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, their occurrence counts and the new offsets."""
    hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
