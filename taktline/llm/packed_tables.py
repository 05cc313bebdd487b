"""Numeric tables with roughly one record per word of a corpus, packed many records to a Spark row.

Stored one per row, these records would be several times larger than their source text in every shuffle. A packed row
holds one task's records for one bucket in columnar form. Spark filters, shuffles and stores packed rows like any
others, and tasks read them as blocks of NumPy columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    argsort_groups,
    in_pieces,
    find_duplicate_keys,
    run_offsets,
    scramble,
)
from taktline.llm.tasks import Columns, map_batches
from taktline.llm.words import packed, unpack_segments
from taktline.operators.joins import estimated_bytes
from taktline.operators.stacking import union_by_name

_BLOCK_BYTES = 2**22
_STORED_BYTES_PER_TASK = 12 * 2**20

type Block = dict[str, np.ndarray]
type Layout = dict[str, PlainEncoding | Small | Split16Encoding]


@dataclass(frozen=True)
class PlainEncoding:
    """Stores raw fixed-width values of dtype ``kind``."""

    kind: str
    pieces = 1

    def split(
        self, values: np.ndarray, offsets: np.ndarray, order: np.ndarray | None = None
    ) -> list[pa.Array]:
        return [
            packed(_reorder(np.ascontiguousarray(values, self.kind), order), offsets)
        ]

    def join(self, values: pa.Array) -> np.ndarray:
        return unpack_segments(values, self.kind)[0]


@dataclass(frozen=True)
class Small:
    """Encodes 64-bit integers that mostly fit the narrow unsigned dtype ``kind``.

    The dtype's maximum is a sentinel for values stored in a separate overflow column.
    """

    kind: str
    pieces = 2

    def split(
        self, values: np.ndarray, offsets: np.ndarray, order: np.ndarray | None = None
    ) -> list[pa.Array]:
        narrow = np.empty(len(values), self.kind)
        np.minimum(
            values.view(np.uint64),
            np.iinfo(self.kind).max,
            out=narrow,
            casting="unsafe",
        )
        narrow = _reorder(narrow, order)
        overflow_indices = self._set_aside(narrow)
        overflow = values.take(
            overflow_indices if order is None else order.take(overflow_indices)
        )
        return [
            packed(narrow, offsets),
            packed(overflow, np.searchsorted(overflow_indices, offsets)),
        ]

    def join(self, narrow: pa.Array, overflow: pa.Array) -> np.ndarray:
        narrow = unpack_segments(narrow, self.kind)[0]
        values = narrow.astype(np.int64)
        values[self._set_aside(narrow)] = unpack_segments(overflow, np.int64)[0]
        return values

    def _set_aside(self, narrow: np.ndarray) -> np.ndarray:
        return np.flatnonzero(narrow == np.iinfo(self.kind).max)


class Split16Encoding:
    """Splits 64-bit integers into four 16-bit columns. The high-order ones compress well for sorted or small values."""

    pieces = 4

    def split(
        self, values: np.ndarray, offsets: np.ndarray, order: np.ndarray | None = None
    ) -> list[pa.Array]:
        parts = _reorder(values, order).view(np.uint16)
        return [packed(parts[n::4].copy(), offsets) for n in range(4)]

    def join(self, *parts: pa.Array) -> np.ndarray:
        return (
            np.stack([unpack_segments(part, np.uint16)[0] for part in parts], axis=1)
            .ravel()
            .view(np.int64)
        )


def _reorder(values: np.ndarray, order: np.ndarray | None) -> np.ndarray:
    """Apply ``order`` if given. Call this after downcasting a column, so that more of it fits in the CPU cache."""
    return values if order is None else values.take(order)


def size_of(block: Block) -> int:
    return len(next(iter(block.values())))


def take(block: Block, indices: np.ndarray) -> Block:
    """Select records by index array or boolean mask."""
    indices = np.flatnonzero(indices) if indices.dtype == bool else indices
    return {name: values.take(indices) for name, values in block.items()}


def concatenate(blocks: Iterable[Block]) -> Block:
    blocks = list(blocks)
    if len(blocks) == 1:
        return blocks[0]
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


@in_pieces
def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((scramble(values).view(np.uint64) >> 32) * np.uint64(buckets) >> 32).view(
        np.int64
    )


def sum_by_key(block: Block, keys: np.ndarray, sum_cols: Sequence[str]) -> Block:
    """Return the first record for each key, in block order, with the 64-bit columns ``sum_cols`` summed per key."""
    duplicate_indices, first_indices = find_duplicate_keys(keys)
    totals = {name: block[name].copy() for name in sum_cols}
    for values in totals.values():
        np.add.at(values, first_indices, values.take(duplicate_indices))
    is_first = np.ones(len(keys), bool)
    is_first[duplicate_indices] = False
    return take(block | totals, is_first)


def sum_blocks_by_key(
    blocks: Iterable[Block],
    key_func: Callable[[Block], np.ndarray],
    sum_cols: Sequence[str],
) -> Block:
    """Apply ``sum_by_key`` across one or more blocks. Memory use grows only with the number of distinct keys."""
    buffer: list[Block] = []

    def merge() -> Block:
        block = concatenate(buffer)
        buffer.clear()
        return sum_by_key(block, key_func(block), sum_cols)

    for block in blocks:
        if len(buffer) > 2 and sum(map(size_of, buffer)) >= 2 * size_of(buffer[0]):
            buffer.append(merge())
        buffer.append(block)
    return merge()


def _columns(layout: Layout) -> list[str]:
    return [
        f"{name}_{n}"
        for name, encoding in layout.items()
        for n in range(encoding.pieces)
    ]


def _unpack(batch: pa.RecordBatch, layout: Layout) -> Block:
    return {
        name: encoding.join(*(batch[column] for column in _columns({name: encoding})))
        for name, encoding in layout.items()
    }


def _empty_block(layout: Layout) -> Block:
    return _unpack(pa.record_batch(dict.fromkeys(_columns(layout), [b""])), layout)


@dataclass(frozen=True)
class Blocks:
    """A lazy stream of blocks, produced by applying ``read`` to each partition of ``rows``.

    No data is passed back to Spark until ``frame`` or ``pack``.
    """

    rows: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]]
    batch_bytes: int = _BLOCK_BYTES

    def map(self, func: Callable[[Block], Block]) -> Blocks:
        read = self.read
        return replace(self, read=lambda batches: map(func, read(batches)))

    def where(self, condition: Callable[[Block], np.ndarray]) -> Blocks:
        return self.map(lambda block: take(block, condition(block)))

    def frame(self, schema: str) -> DataFrame:
        """Return a DataFrame with one row per record."""
        read = self.map(lambda block: list(block.values())).read
        return map_batches(self.rows, read, schema, self.batch_bytes)

    def pack(
        self, layout: Layout, bucket_col: str = "bucket", buckets: int | None = None
    ) -> PackedTable:
        """Hash-partition records into ``buckets`` by ``bucket_col``. Without ``buckets``, it holds the bucket id."""

        def pack_block(block: Block) -> Columns:
            bucket_ids = (
                bucket_of(block[bucket_col], buckets) if buckets else block[bucket_col]
            )
            order, offsets = argsort_groups(bucket_ids)
            encoded = (
                part
                for name, encoding in layout.items()
                for part in encoding.split(block[name], offsets, order)
            )
            return [
                bucket_ids[order[offsets[:-1]]].astype(np.int32),
                np.diff(offsets),
                *encoded,
            ]

        read = self.read
        schema = ", ".join(
            [
                "bucket int, records long",
                *(f"{name} binary" for name in _columns(layout)),
            ]
        )
        rows = map_batches(
            self.rows,
            lambda batches: map(pack_block, filter(size_of, read(batches))),
            schema,
            self.batch_bytes,
        )
        return PackedTable(rows, layout, buckets)


@dataclass(frozen=True)
class PackedTable:
    """Packed rows with a ``bucket``, a count of ``records`` and encoded columns. Each row preserves record order."""

    rows: DataFrame
    layout: Layout
    buckets: int | None

    @staticmethod
    def union(tables: Sequence[PackedTable]) -> PackedTable:
        return replace(tables[0], rows=union_by_name(table.rows for table in tables))

    def stored(self, store: Callable[[DataFrame], DataFrame]) -> PackedTable:
        """Materialise the table with ``store``. The files are small, so coalesce to read several per task."""
        rows = store(self.rows)
        return replace(
            self,
            rows=rows.coalesce(
                max(ceil(estimated_bytes(rows) / _STORED_BYTES_PER_TASK), 1)
            ),
        )

    def where(self, condition: Column) -> PackedTable:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *names: str) -> PackedTable:
        layout = {name: self.layout[name] for name in names}
        return replace(
            self,
            rows=self.rows.select("bucket", "records", *_columns(layout)),
            layout=layout,
        )

    def count(self) -> int:
        return self.rows.agg(F.sum("records")).first()[0] or 0

    def blocks(self) -> Blocks:
        layout = self.layout
        return Blocks(
            self.rows, lambda batches: (_unpack(batch, layout) for batch in batches)
        )

    def collect(self) -> Block:
        """Collect all records to the driver. Use only on tables known to be small."""
        blocks = (
            _unpack(batch, self.layout)
            for batch in self.rows.toArrow().to_batches()
            if batch.num_rows
        )
        return concatenate([_empty_block(self.layout), *blocks])


def cogroup(
    tables: Sequence[PackedTable],
    num_partitions: int,
    func: Callable[..., Iterable[Block]],
) -> Blocks:
    """Co-partition the tables by bucket, assigning buckets round-robin to ``num_partitions`` partitions.

    ``func`` receives a partition's records: one block for each table except the last, which is passed as an iterator of
    one or more blocks.
    """
    layouts = [table.layout for table in tables]

    def iter_blocks_by_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Block]]:
        next_side = 0
        for batch in batches:
            side_ids = batch["side"].to_numpy()
            for start, end in pairwise(run_offsets(side_ids).tolist()):
                side = int(side_ids[start])
                yield from (
                    (missing, _empty_block(layouts[missing]))
                    for missing in range(next_side, side)
                )
                yield side, _unpack(batch.slice(start, end - start), layouts[side])
                next_side = side + 1
        yield from (
            (missing, _empty_block(layouts[missing]))
            for missing in range(next_side, len(layouts))
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        if (first := next(batches, None)) is None:
            return
        streams = (
            map(itemgetter(1), group)
            for _, group in groupby(
                iter_blocks_by_side(chain([first], batches)), itemgetter(0)
            )
        )
        yield from func(
            *[concatenate(next(streams)) for _ in layouts[1:]], next(streams)
        )

    rows = union_by_name(
        table.rows.withColumn("side", F.lit(side)) for side, table in enumerate(tables)
    )
    rows = rows.repartitionById(num_partitions, "bucket")
    return Blocks(rows.sortWithinPartitions("side") if len(tables) > 1 else rows, read)
