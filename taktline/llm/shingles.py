"""Row blocks of the document-by-shingle incidence matrix, and block-by-block multiplication."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taktline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from taktline.llm.words import distinct_per_text, split_words, hash_windows

# Columns that contribute to more than this many output cells are batched together and multiplied as dense matrices.
_SPARSE_CELLS = 1024
_COLUMNS_PER_BATCH = 2048


class IncidenceMatrix(NamedTuple):
    """A binary CSR matrix. Row ``i`` has ones at the sorted, distinct ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> IncidenceMatrix:
        """Build a matrix whose columns are the 64-bit hashes of ASCII-lowercased ``width``-word shingles.

        Shorter texts are padded to one shingle; texts with no words have no shingles.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        columns, _, offsets = distinct_per_text(
            *hash_windows(
                hashes, lengths_to_offsets(lengths + padding), tuple(range(width))
            )
        )
        return cls(columns, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return a 128-bit digest per row as two 64-bit arrays. Identical rows have identical digests."""
        return [
            segment_sums(self.columns, self.offsets),
            segment_sums(combine_hashes(self.columns, 1), self.offsets),
        ]

    def transposed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an inverted index: the distinct columns, their row indices, and the offsets into those indices."""
        order = np.argsort(self.columns)
        columns = self.columns[order]
        offsets = run_offsets(columns)
        return (
            columns[offsets[:-1]],
            offsets_to_segment_ids(self.offsets)[order],
            offsets,
        )

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count the columns shared by each pair of rows by multiplying this matrix by the transpose of ``other``."""
        left_index = self.transposed()
        right_index = left_index if other is self else other.transposed()
        _, *shared_indices = np.intersect1d(
            left_index[0], right_index[0], assume_unique=True, return_indices=True
        )
        left, right = (
            _Columns(rows, offsets[idx], np.diff(offsets)[idx])
            for (_, rows, offsets), idx in zip(
                (left_index, right_index), shared_indices
            )
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        is_sparse = left.lengths * right.lengths <= _SPARSE_CELLS
        for indices, multiply in (
            (np.flatnonzero(is_sparse), _sparse_product),
            (np.flatnonzero(~is_sparse), _dense_product),
        ):
            for start in range(0, len(indices), _COLUMNS_PER_BATCH):
                batch_indices = indices[start : start + _COLUMNS_PER_BATCH]
                counts += multiply(
                    left.only(batch_indices), right.only(batch_indices), counts.shape
                )
        return counts


class _Columns(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def only(self, indices: np.ndarray) -> _Columns:
        return _Columns(self.rows, self.starts[indices], self.lengths[indices])

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the nonzero entries."""
        return self.rows[concat_ranges(self.starts, self.lengths)], np.repeat(
            np.arange(len(self.starts)), self.lengths
        )


def _sparse_product(
    left: _Columns, right: _Columns, shape: tuple[int, int]
) -> np.ndarray:
    left_rows, columns = left.entries()
    right_rows, entry_indices = right.only(columns).entries()
    return np.bincount(
        left_rows[entry_indices] * shape[1] + right_rows, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _dense_product(
    left: _Columns, right: _Columns, shape: tuple[int, int]
) -> np.ndarray:
    matrices = [
        np.zeros((num_rows, len(left.starts)), np.float32) for num_rows in shape
    ]
    matrices[0][left.entries()] = matrices[1][right.entries()] = 1
    return (matrices[0] @ matrices[1].T).astype(np.int64)
