"""NumPy helpers for a batch of documents stored as one flat array, with ``offsets`` marking each document's start."""

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa

# The first three primes of XXH64.
_P1, _P2, _P3 = map(
    np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
)
# Small enough for a few arrays of this length to fit in a per-core CPU cache.
_CHUNK_SIZE = 2**14


def in_pieces(work: Callable[..., np.ndarray]) -> Callable[..., np.ndarray]:
    """Decorate an element-wise function to process its first array in chunks, keeping intermediates in CPU cache."""

    @wraps(work)
    def wrapper(values: np.ndarray, *args: object) -> np.ndarray:
        if values.ndim != 1 or len(values) <= _CHUNK_SIZE:
            return work(values, *args)
        first_result = work(values[:_CHUNK_SIZE], *args)
        results = np.empty(len(values), first_result.dtype)
        results[:_CHUNK_SIZE] = first_result
        for start in range(_CHUNK_SIZE, len(values), _CHUNK_SIZE):
            results[start : start + _CHUNK_SIZE] = work(
                values[start : start + _CHUNK_SIZE], *args
            )
        return results

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Integer sums wrap around at 64 bits."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor``. In NumPy, division by a constant is several times faster than modulo."""
    return values - values // divisor * divisor


def argsort_groups(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ``argsort`` and the offsets of the sorted groups. Optimized for small non-negative integers."""
    group_ids = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0)))
    order = np.argsort(group_ids, kind="stable")
    return order, run_offsets(group_ids.take(order))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


@in_pieces
def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to 64-bit integers, so every input bit affects every output bit."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 33)
    bits *= _P2
    bits ^= bits >> 29
    bits *= _P3
    bits ^= bits >> 32
    return bits.view(np.int64)


def _sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Replace the low bits of each hash with its index, and return the sorted values and the index bitmask."""
    index_mask = 2 ** len(hashes).bit_length() - 1
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(index_mask))
    packed.sort()
    return packed, index_mask


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes. A fast presort by high bits and index leaves them nearly sorted."""
    order, index_mask = _sort_with_indices(hashes)
    ties = _ties(order, index_mask)
    order &= index_mask
    is_sorted = (hashes.take(order[ties]) <= hashes.take(order[ties + 1])).all()
    return order if is_sorted else order[np.argsort(hashes[order], kind="stable")]


def _ties(packed: np.ndarray, index_mask: int) -> np.ndarray:
    """Return the positions where a value equals the next one, ignoring the ``index_mask`` bits."""
    return np.flatnonzero((packed[:-1] ^ packed[1:]).view(np.uint64) <= index_mask)


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that duplicate an earlier key, and the index of each one's first occurrence.

    Only keys with tied hashes are gathered and compared, which avoids most of the work when duplicates are rare.
    """
    packed, index_mask = _sort_with_indices(keys * _P1.view(np.int64))
    ties = _ties(packed, index_mask)
    runs = run_offsets(ties - np.arange(len(ties)))
    dup_idx = packed[1:].take(ties) & index_mask
    first_idx = np.repeat(packed.take(ties[runs[:-1]]) & index_mask, np.diff(runs))
    collisions = np.flatnonzero(keys.take(dup_idx) != keys.take(first_idx))
    if not len(collisions):
        return dup_idx, first_idx
    _, unique_idx, inverse = np.unique(
        keys[dup_idx[collisions]], return_index=True, return_inverse=True
    )
    first_idx[collisions] = dup_idx[collisions][unique_idx][inverse]
    return dup_idx[dup_idx != first_idx], first_idx[dup_idx != first_idx]


def combine_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    for other in others:
        hashes = hashes * _P1.view(np.int64)
        hashes += other
    return scramble(hashes)
