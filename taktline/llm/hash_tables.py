"""Key counting and per-document lookups for tables with 64-bit keys that grow with the corpus.

The most frequently used entries, up to a fixed limit, are broadcast as sorted arrays and serve most lookups map-side.
The remaining lookups use a join. Results are therefore the same at any table size; only the shuffled fraction differs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    flatten,
    argsort_hashes,
    in_pieces,
    list_array,
    run_offsets,
    scramble,
    segment_sums,
)
from taktline.llm.packed_tables import (
    Block,
    Blocks,
    Layout,
    PackedTable,
    PlainEncoding,
    Split16Encoding,
    Small,
    sum_blocks_by_key,
    bucket_of,
    cogroup,
)
from taktline.llm.tasks import (
    BATCH_BYTES,
    Columns,
    derive_columns,
    map_batches,
    named,
    scratch_tables,
    settle,
)
from taktline.operators.stacking import union_by_name

NUM_TAGS = 256
_KEYS_PER_BATCH = 2**22
# A Bloom filter of this size stays selective up to about 20 million keys; beyond that its false positive rate climbs.
_MAX_FILTER_WORDS = 2**21
_ENTRIES_PER_BUCKET = 2**19
# A sparse table is joined in one round of rows per this many entries, each split into as many rounds of keys.
_ENTRIES_PER_ROUND = 2**22
_FEWEST_ROW_ROUNDS = 3
_MOST_ROW_ROUNDS = 5
_MOST_KEY_ROUNDS = 3


def tag_hashes(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Store a tag less than ``NUM_TAGS`` in each hash's low bits, readable in Spark as ``pmod(key, NUM_TAGS)``."""
    return (hashes & -NUM_TAGS) | tags


class SortedHashes:
    """A columnar lookup table sorted by a bijective hash of ``key``. Columns end with a 0 sentinel for missing keys."""

    def __init__(self, table: pa.Table):
        hashes = scramble(table["key"].to_numpy())
        order = argsort_hashes(hashes)
        self._keys = np.append(hashes[order], np.iinfo(np.int64).max)
        value_cols = (name for name in table.column_names if name != "key")
        self._columns = {
            name: np.pad(table[name].to_numpy()[order], (0, 1)) for name in value_cols
        }
        del hashes, order
        # Hashes are uniformly distributed, so their high bits give their index to within an entry or two.
        self._bits = len(table).bit_length() + 1
        self._directory = np.zeros(2**self._bits + 1, np.int32)
        np.add.at(self._directory[1:], self._cell(self._keys), np.int32(1))
        np.cumsum(self._directory, out=self._directory, dtype=np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def __getitem__(self, column: str) -> np.ndarray:
        return self._columns[column]

    def _cell(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self._bits)) + 2 ** (self._bits - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``len(self)`` if it is missing."""
        keys = scramble(keys)
        indices = self._directory.take(self._cell(keys)).astype(np.int64)
        probed_keys = self._keys.take(indices)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            indices[pending] = next_indices = indices[pending] + 1
            probed_keys[pending] = next_keys = self._keys[next_indices]
            pending = pending[next_keys < keys[pending]]
        return np.maximum(indices, (probed_keys != keys) * len(self), out=indices)

    def records(self, keys: np.ndarray) -> Block:
        """Look up all value columns for each key."""
        indices = self.find(keys)
        return {name: values.take(indices) for name, values in self._columns.items()}


def count_keys(df: DataFrame, extract_keys: Callable[..., np.ndarray]) -> DataFrame:
    """Return each ``key`` that ``extract_keys`` finds in the columns and its ``count``, pre-aggregating map-side."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(extract_keys(*batch.columns))
            if sum(map(len, buffer)) >= _KEYS_PER_BATCH:
                yield _count_buffered_keys(buffer)
        if buffer:
            yield _count_buffered_keys(buffer)

    return (
        map_batches(df, count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_buffered_keys(buffer: list[np.ndarray]) -> Columns:
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def top_entries_filter(
    entries: DataFrame, count_col: str, limit: int
) -> tuple[Column, bool]:
    """Return a predicate selecting at most ``limit`` top entries by ``count_col``, and whether it selects all entries.

    The cutoff comes from a histogram of at most 512 rows, which avoids sorting the entries.
    """
    level = F.floor(8 * F.log2(count_col))
    histogram = sorted(
        map(tuple, entries.groupBy(level).count().collect()), reverse=True
    )
    num_top_bins = int(
        np.searchsorted(np.cumsum([count for _, count in histogram]), limit, "right")
    )
    return (
        (F.lit(True), True)
        if num_top_bins == len(histogram)
        else (level > histogram[num_top_bins][0], False)
    )


def top_records(table: PackedTable, limit: int) -> tuple[Block, int, int]:
    """Return the records ``top_entries_filter`` would select, the table's record count and its total ``uses``."""

    def compute_levels(block: Block) -> np.ndarray:
        return (8 * np.log2(block["uses"])).astype(np.int64)

    def build_histogram(block: Block) -> Block:
        levels = compute_levels(block)
        counts = np.bincount(levels)
        uses = np.bincount(levels, block["uses"]).astype(np.int64)
        return {"level": np.arange(len(counts)), "records": counts, "uses": uses}

    counts = (
        table.select("uses")
        .blocks()
        .map(build_histogram)
        .frame("level long, records long, uses long")
    )
    histogram = sorted(
        map(tuple, counts.groupBy("level").sum("records", "uses").collect()),
        reverse=True,
    )
    num_top_bins = int(
        np.searchsorted(np.cumsum([count for _, count, _ in histogram]), limit, "right")
    )
    cutoff = histogram[num_top_bins][0] if num_top_bins < len(histogram) else -1
    head = (
        table.blocks()
        .where(lambda block: compute_levels(block) > cutoff)
        .pack(table.layout, "uses", 1)
        .collect()
    )
    return (
        head,
        sum(count for _, count, _ in histogram),
        sum(uses for *_, uses in histogram),
    )


def entry_layout(dtypes: Mapping[str, str]) -> Layout:
    """Return the packed ``SplitTable`` layout for values of these NumPy dtypes. Entries must be bucketed by ``key``."""
    return {"key": Split16Encoding(), "uses": Small("u1")} | {
        name: PlainEncoding(dtype) for name, dtype in dtypes.items()
    }


class _CompressedTable:
    """A table compressed for broadcast to a third of the size of its hash arrays, which each worker builds once."""

    def __init__(self, table: pa.Table):
        sink = pa.BufferOutputStream()
        encoding = {"key": "DELTA_BINARY_PACKED"}
        pq.write_table(
            table.sort_by("key"),
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encoding,
        )
        self._content = sink.getvalue().to_pybytes()

    @cached_property
    def opened(self) -> SortedHashes:
        table = SortedHashes(
            pq.ParquetFile(pa.BufferReader(self._content)).read(use_threads=False)
        )
        pa.default_memory_pool().release_unused()
        return table


class _BloomFilter:
    """A Bloom filter partitioned by bucket, with one task building each part. A key maps to three bits of one word."""

    def __init__(self, entries: PackedTable, size: int):
        num_buckets = self._buckets = entries.buckets
        words_per_bucket = self._width = max(
            min(2 ** (size // 8).bit_length(), _MAX_FILTER_WORDS) // num_buckets, 1
        )

        def build_part(blocks: Iterator[Block]) -> Iterator[Block]:
            words = np.zeros(words_per_bucket, np.int64)
            for block in blocks:
                bucket, word_idx, mask = _bloom_filter_bits(
                    block["key"], num_buckets, words_per_bucket
                )
                np.bitwise_or.at(words, word_idx, mask)
            yield {"bucket": bucket[:1], "words": [words.tobytes()]}

        self._words = np.zeros((num_buckets, words_per_bucket), np.int64)
        with scratch_tables(entries.rows.sparkSession) as store:
            parts = store(
                cogroup([entries.select("key")], num_buckets, build_part).frame(
                    "bucket long, words binary"
                )
            )
            for bucket, words in parts.toLocalIterator():
                self._words[bucket] = np.frombuffer(words, np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return in_pieces(self._may_hold)(keys)

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        bucket, word_idx, mask = _bloom_filter_bits(keys, self._buckets, self._width)
        return self._words.take(bucket * self._width + word_idx) & mask == mask


def _bloom_filter_bits(
    keys: np.ndarray, num_buckets: int, words_per_bucket: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = scramble(~keys)
    mask = (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63)) | (1 << (hashes >> 12 & 63))
    return (
        bucket_of(keys, num_buckets),
        (hashes >> 32 & 2**32 - 1) * words_per_bucket >> 32,
        mask,
    )


def _pack_entries(entries: DataFrame) -> PackedTable:
    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            yield {name: batch[name].to_numpy() for name in batch.column_names}

    layout = entry_layout(dict.fromkeys(entries.drop("key", "uses").columns, "f8"))
    num_buckets = max(
        ceil(entries.count() / _ENTRIES_PER_BUCKET),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    return Blocks(entries, read_blocks).pack(layout, "key", num_buckets).stored(settle)


class SplitTable:
    """A materialised table of ``key``, ``uses`` and value columns that broadcasts at most ``broadcast_limit`` entries.

    Set ``sparse`` when far more keys are looked up than the table contains. A Bloom filter then drops most missing keys
    before the join, which runs on packed rows in rounds that each release their disk space. The entries of a sparse
    table may be passed already packed.
    """

    def __init__(
        self,
        entries: DataFrame | PackedTable,
        broadcast_limit: int,
        sparse: bool = False,
    ):
        self._filter = None
        if sparse:
            tail = (
                entries if isinstance(entries, PackedTable) else _pack_entries(entries)
            )
            sc = tail.rows.sparkSession.sparkContext
            head, self._size, _ = top_records(tail, broadcast_limit)
            head = pa.table(head).drop_columns("uses")
            all_fit = len(head) == self._size
        else:
            sc = entries.sparkSession.sparkContext
            in_head, all_fit = top_entries_filter(entries, "uses", broadcast_limit)
            head, tail = entries.where(in_head).drop("uses").toArrow(), entries.where(
                ~in_head
            ).drop("uses")
        self.values = [name for name in head.column_names if name != "key"]
        self._head = sc.broadcast(_CompressedTable(head))
        self._tail = None if all_fit else tail
        del head
        if sparse and not all_fit:
            self._filter = sc.broadcast(_BloomFilter(tail, self._size))

    def totals(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        input_cols: Sequence[Column | str],
        batch_fn: Callable[..., tuple[Columns, np.ndarray, np.ndarray]],
        schema: str,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Derive columns like ``derive_columns``, with ``batch_fn`` also returning each row's keys and their offsets.

        Each value column is summed over the row's keys as a double. Missing keys contribute zero.
        """
        head_bc = self._head
        value_cols = self.values
        has_tail = self._tail is not None
        tail_filter = self._filter

        def look_up_batch(*arrays: pa.Array) -> Columns:
            head, (columns, keys, offsets) = head_bc.value.opened, batch_fn(*arrays)
            indices = head.find(keys)
            misses = np.flatnonzero((indices == len(head)) & has_tail)
            if tail_filter is not None:
                misses = misses.compress(tail_filter.value.may_hold(keys.take(misses)))
            sums = (
                segment_sums(head[name].take(indices), offsets).astype(np.float64)
                for name in value_cols
            )
            return [
                *columns,
                *sums,
                list_array(keys.take(misses), np.searchsorted(misses, offsets)),
            ]

        schema = ", ".join(
            [schema, *(f"{name} double" for name in value_cols), "_missed array<long>"]
        )
        if not has_tail:
            return derive_columns(
                df, keep_cols, input_cols, look_up_batch, schema, batch_bytes
            ).drop("_missed")

        def compute_head_sums(input_df: DataFrame) -> DataFrame:
            # Row ids are stable across retries once they are materialised.
            head_sums = derive_columns(
                input_df, keep_cols, input_cols, look_up_batch, schema, batch_bytes
            )
            return head_sums.withColumn("_row", F.monotonically_increasing_id())

        if tail_filter is None:
            head_sums = settle(compute_head_sums(df))
            missed_keys = head_sums.select("_row", F.explode("_missed").alias("key"))
            return self._finish(
                head_sums, self._per_row(missed_keys.join(self._tail, "key"))
            )
        target_rounds = ceil(self._size / _ENTRIES_PER_ROUND)
        buckets = range(self._tail.buckets)
        num_rounds = min(max(target_rounds, _FEWEST_ROW_ROUNDS), _MOST_ROW_ROUNDS)
        step = ceil(len(buckets) / min(target_rounds, _MOST_KEY_ROUNDS))
        results = []
        row_round = F.pmod(F.xxhash64(*map(named, keep_cols)), num_rounds)
        for round_idx in range(num_rounds):
            with scratch_tables(df.sparkSession) as store:
                head_sums = store(compute_head_sums(df.where(row_round == round_idx)))
                tail_sums = union_by_name(
                    store(self._rest(head_sums, buckets[i : i + step]))
                    for i in buckets[::step]
                )
                results.append(
                    settle(self._finish(head_sums, self._per_row(tail_sums)))
                )
        return union_by_name(results)

    def _per_row(self, matches: DataFrame) -> DataFrame:
        return matches.groupBy("_row").agg(
            *(F.sum(name).alias(name) for name in self.values)
        )

    def _rest(self, head_sums: DataFrame, bucket_range: range) -> DataFrame:
        """Return per-row sums over the keys that missed the broadcast lookup and fall in ``bucket_range``."""
        value_cols = self.values
        num_buckets = self._tail.buckets
        num_tasks = len(bucket_range)

        def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                keys, offsets = flatten(batch["_missed"])
                bucket_ids = bucket_of(keys, num_buckets)
                indices = np.flatnonzero(
                    (bucket_ids >= bucket_range.start)
                    & (bucket_ids < bucket_range.stop)
                )
                row_ids = np.repeat(
                    batch["_row"].to_numpy(), np.diff(np.searchsorted(indices, offsets))
                )
                yield {
                    "bucket": bucket_ids[indices],
                    "key": keys[indices],
                    "_row": row_ids,
                }

        def probe_bucket(entries: Block, probes: Iterator[Block]) -> Iterator[Block]:
            table = SortedHashes(pa.table(entries))
            for block in probes:
                matches, runs = table.records(block["key"]), run_offsets(block["_row"])
                yield {"_row": block["_row"][runs[:-1]]} | {
                    name: segment_sums(matches[name], runs) for name in value_cols
                }

        entries = self._tail.where(
            F.col("bucket").between(bucket_range[0], bucket_range[-1])
        ).select("key", *value_cols)
        probes = Blocks(head_sums.select("_row", "_missed"), emit_probes).pack(
            {"key": PlainEncoding("i8"), "_row": PlainEncoding("i8")}
        )
        sums_layout = {"_row": Split16Encoding()} | dict.fromkeys(
            value_cols, PlainEncoding("f8")
        )
        # Lookup results are already pre-aggregated by row, so they fit in fewer tasks.
        partials = cogroup([entries, probes], num_tasks, probe_bucket).pack(
            sums_layout, "_row", ceil(num_tasks / 4)
        )
        totals = cogroup(
            [partials],
            partials.buckets,
            lambda blocks: [sum_blocks_by_key(blocks, itemgetter("_row"), value_cols)],
        )
        return totals.frame(
            ", ".join(["_row long", *(f"{name} double" for name in value_cols)])
        )

    def _finish(self, head_sums: DataFrame, tail_sums: DataFrame) -> DataFrame:
        tail_sums = tail_sums.withColumnsRenamed(
            {name: f"_{name}" for name in self.values}
        )
        total_exprs = {
            name: F.expr(f"{name} + nvl(_{name}, 0)") for name in self.values
        }
        return (
            head_sums.drop("_missed")
            .join(tail_sums, "_row", "left")
            .withColumns(total_exprs)
            .drop(*tail_sums.columns)
        )
