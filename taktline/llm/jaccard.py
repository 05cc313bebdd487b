"""An exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix with its transpose.

1. Documents with identical shingle sets are deduplicated into one matrix row.
2. A single shuffle of truncated hashes assigns each shared column a *rank*: its frequency and smallest document id.
3. Prefix filtering: two rows can only match if they share a column at which, in rank order, both have enough shared
   columns remaining to reach the threshold. Ranks within this bound form a row's *prefix*. Most rows have an empty
   prefix and are pruned.
4. Rows are grouped into bounded-size blocks by the smallest document id in their prefix. A *tile* of the product is
   computed only if its two blocks share a prefix rank and have compatible set sizes.
5. Each task accumulates a tile's overlap counts, discards pairs below the minimum overlap for their sizes, and returns
   one row per matched document rather than per pair. Connected components merge the results across tiles.

No step introduces false negatives. A cluster of n near-duplicates still costs n * n multiplications, but the work is
split into balanced tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    scramble,
)
from taktline.llm.components import connected_components
from taktline.llm.hash_tables import SortedHashes, top_entries_filter
from taktline.llm.shingles import IncidenceMatrix
from taktline.llm.tasks import (
    Columns,
    derive_columns,
    map_batches,
    settle,
    sanitize_text,
)
from taktline.llm.words import packed, unpack_segments
from taktline.operators.joins import broadcast_if_small, lookup
from taktline.session import spread, get_target_partitions

_RANK_COLUMNS = ["frequency", "first"]
_WEIGHT_COLUMNS = ["doc_id", *_RANK_COLUMNS, "weight"]
_ENTRIES_PER_BUCKET = 2**21
_BATCH_HOT_THRESHOLD = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for matching documents whose ``width``-word shingle sets have a Jaccard similarity >= ``percent``.

    The other settings limit the work per task and the size of the single broadcast, and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    block_rows: int = 512
    block_shingles: int = 2**19
    hot_shingles: int = 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def jaccard_join(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (other matching documents) for each integer ``doc_id``.

    The component id is the smallest id reachable through matches. A text shorter than the shingle width counts as one
    shingle. Null and blank texts have no shingles and match nothing. The similarity threshold is inclusive. Rows with
    the same id are deduplicated, keeping the text with the greatest hash. Rows with a null id are excluded.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text()
    )
    sets = _shingle_sets(texts, config)
    min_doc_aggs = F.min("doc_id").alias("doc_id"), F.min_by("version", "doc_id").alias(
        "version"
    )
    unique_sets = settle(
        sets.where("size > 0")
        .groupBy("digest", "size")
        .agg(*min_doc_aggs, F.count("*").alias("copies"))
    )
    num_entries = sets.agg(F.sum("entries")).first()[0] or 0
    prefixes = _prefixes(_column_ranks(texts, num_entries, config), unique_sets, config)
    blocks = _blocks(prefixes, config)
    matches = _multiply_tiles(
        texts, blocks, _candidate_tiles(prefixes, blocks, config), config
    )

    components = connected_components(
        matches.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    match_counts = matches.groupBy("doc_id").agg(F.sum("partners").alias("partners"))
    set_results = (
        unique_sets.join(components, "doc_id", "left")
        .join(match_counts, "doc_id", "left")
        .selectExpr(
            "digest",
            "size",
            "nvl(component, doc_id) AS component",
            "copies - 1 + nvl(partners, 0) AS links",
        )
    )
    return lookup(
        sets, settle(set_results.where("links > 0")), ["digest", "size"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(component, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component. Rows with a null id pass through."""
    duplicate_ids = settle(
        jaccard_join(docs, config).where("doc_id != component_id").select("doc_id")
    )
    versioned = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("doc"), _text_version()
    )
    canonical_docs = versioned.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    deduplicated = canonical_docs.groupBy("doc_id").agg(
        F.max_by("doc", "version").alias("doc")
    )
    return deduplicated.select("doc.*").union(docs.where("doc_id IS NULL"))


def _text_version() -> Column:
    return F.xxhash64(sanitize_text()).alias("version")


def _shingle_sets(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return each document's text ``version``, shingle set ``size`` and ``digest``, and ``entries`` across its rows."""

    def summarise(batch: pa.Array) -> Columns:
        matrix = IncidenceMatrix.of(batch, config.width)
        return matrix.sizes, *matrix.digests()

    versioned = texts.withColumn("version", _text_version())
    summaries = derive_columns(
        versioned,
        ["doc_id", "version"],
        ["text"],
        summarise,
        "size long, high long, low long",
    )
    max_version_aggs = (
        F.max_by(name, "version").alias(name)
        for name in ("version", "size", "high", "low")
    )
    sets = summaries.groupBy("doc_id").agg(
        *max_version_aggs, F.sum("size").alias("entries")
    )
    return settle(
        sets.withColumn("digest", F.struct("high", "low")).drop("high", "low")
    )


def _hot_columns(texts: DataFrame, config: JaccardJoin) -> SortedHashes:
    """Return ranks for the most frequent columns, which are broadcast to avoid skew from shuffling their entries.

    The frequencies are underestimates. This is safe because any column order is valid as long as all rows share it.
    """

    def count_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys, row_indices, offsets = IncidenceMatrix.of(
                batch["text"], config.width
            ).transposed()
            hot_idx = np.flatnonzero(np.diff(offsets) >= _BATCH_HOT_THRESHOLD)
            min_ids = np.minimum.reduceat(
                batch["doc_id"].to_numpy()[row_indices], offsets[:-1]
            )
            yield keys[hot_idx], np.diff(offsets)[hot_idx], min_ids[hot_idx]

    counts = map_batches(texts, count_hot_keys, "key long, frequency long, first long")
    ranks = settle(
        counts.groupBy("key").agg(
            F.sum("frequency").alias("frequency"), F.min("first").alias("first")
        )
    )
    return SortedHashes(
        ranks.where(
            top_entries_filter(ranks, "frequency", config.hot_shingles)[0]
        ).toArrow()
    )


def _column_ranks(texts: DataFrame, num_entries: int, config: JaccardJoin) -> DataFrame:
    """Return the ``weight``, the number of shared columns, for each document and rank.

    Entries are packed by hash bucket for the shuffle, as 32 additional hash bits and a delta-encoded document id.
    Columns that collide on those bits count as one, which can only overestimate how much a row shares.
    """
    spark = texts.sparkSession
    hot_ranks_bc = spark.sparkContext.broadcast(_hot_columns(texts, config))
    num_partitions = get_target_partitions(spark)
    num_buckets = num_partitions * (
        num_entries // (num_partitions * _ENTRIES_PER_BUCKET) + 1
    )

    def bucket_cold_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hot_ranks = hot_ranks_bc.value
            matrix = IncidenceMatrix.of(batch["text"], config.width)
            cold_idx = np.flatnonzero(hot_ranks.find(matrix.columns) == len(hot_ranks))
            bucket = ((matrix.columns[cold_idx] >> 32) % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            bucket, cold_idx = bucket[order], cold_idx[order]
            offsets = run_offsets(bucket)
            ids = batch["doc_id"].to_numpy()[
                offsets_to_segment_ids(matrix.offsets)[cold_idx]
            ]
            yield bucket[offsets[:-1]], packed(
                matrix.columns[cold_idx].astype(np.int32), offsets
            ), *_delta_encode(ids, offsets)

    def rank_cold(bucket: pa.Table) -> pa.Table:
        keys, offsets = unpack_segments(bucket["keys"].combine_chunks(), np.int32)
        ids = _delta_decode(
            bucket["start"].to_numpy(), bucket["steps"].combine_chunks(), offsets
        )
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        ids = ids[order]
        frequency = np.diff(offsets)
        min_ids = np.minimum.reduceat(ids, offsets[:-1])
        column_ids = offsets_to_segment_ids(offsets)
        shared = np.flatnonzero(frequency[column_ids] > 1)
        return _count_rank_weights(
            ids[shared],
            frequency[column_ids[shared]],
            min_ids[column_ids[shared]],
            num_buckets,
        )

    def rank_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hot_ranks = hot_ranks_bc.value
            matrix = IncidenceMatrix.of(batch["text"], config.width)
            indices = hot_ranks.find(matrix.columns)
            hits = np.flatnonzero(indices < len(hot_ranks))
            ids = batch["doc_id"].to_numpy()[
                np.searchsorted(matrix.offsets, hits, "right") - 1
            ]
            weights = _count_rank_weights(
                ids,
                hot_ranks["frequency"][indices[hits]],
                hot_ranks["first"][indices[hits]],
                num_buckets,
            )
            yield from (weight_batch.columns for weight_batch in weights.to_batches())

    def merge_weights(bucket: pa.Table) -> pa.Table:
        return _sum_weights(
            pa.table({name: pc.list_flatten(bucket[name]) for name in _WEIGHT_COLUMNS})
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        partitioned = df.withColumn(
            "task", F.expr(f"int(bucket % {num_partitions})")
        ).repartitionById(num_partitions, "task")
        return partitioned.groupBy("task", "bucket")

    list_schema = ", ".join(
        ["bucket long", *(f"{name} array<long>" for name in _WEIGHT_COLUMNS)]
    )
    bucketed = map_batches(
        texts, bucket_cold_entries, "bucket long, keys binary, start long, steps binary"
    )
    weights = (
        group_by_bucket(bucketed)
        .applyInArrow(rank_cold, list_schema)
        .union(map_batches(texts, rank_hot, list_schema))
    )
    return group_by_bucket(weights).applyInArrow(
        merge_weights, ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
    )


def _delta_encode(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each segment's first id and its deltas in the narrowest integer type that fits, usually one byte."""
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = 0
    downcasts = (deltas.astype(f"i{width}") for width in (1, 2, 4, 8))
    return ids[offsets[:-1]], packed(
        next(cast for cast in downcasts if np.array_equal(cast, deltas)), offsets
    )


def _delta_decode(
    first_ids: np.ndarray, deltas: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    widths = pc.binary_length(deltas).to_numpy() // lengths
    sums = np.empty(offsets[-1], np.int64)
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        sums[concat_ranges(offsets[indices], lengths[indices])] = unpack_segments(
            deltas.take(indices), f"i{width}"
        )[0]
    sums = np.cumsum(sums)
    return sums + np.repeat(first_ids - sums[offsets[:-1]], lengths)


def _sum_weights(weights: pa.Table) -> pa.Table:
    return (
        weights.group_by(_WEIGHT_COLUMNS[:-1], use_threads=False)
        .aggregate([("weight", "sum")])
        .rename_columns(_WEIGHT_COLUMNS)
    )


def _count_rank_weights(
    ids: np.ndarray, frequency: np.ndarray, min_ids: np.ndarray, num_buckets: int
) -> pa.Table:
    """Count entries by document and rank, and return the counts as list columns with one row per document bucket."""
    weights = _sum_weights(
        pa.table([ids, frequency, min_ids, np.ones_like(ids)], _WEIGHT_COLUMNS)
    )
    bucketed = weights.append_column(
        "bucket", [scramble(weights["doc_id"].to_numpy()) % num_buckets]
    )
    grouped = bucketed.group_by("bucket", use_threads=False).aggregate(
        [(name, "list") for name in _WEIGHT_COLUMNS]
    )
    return grouped.rename_columns(["bucket", *_WEIGHT_COLUMNS])


def _prefixes(
    weights: DataFrame, unique_sets: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return each row's prefix: the ranks at which it can first overlap with a matching row.

    At similarity threshold t, a row with n columns shares at least t * n with any match, and 2t / (1 + t) * n with a
    match of equal or greater size. Ranks with that many columns remaining are ``leading``, so every matching pair has a
    common rank that is leading on one side.
    """
    suffix_window = Window.partitionBy("doc_id").orderBy(*map(F.desc, _RANK_COLUMNS))
    ranks = weights.withColumn("left", F.sum("weight").over(suffix_window)).join(
        unique_sets.drop("digest"), "doc_id"
    )
    is_leading = F.expr(f"{100 + config.percent} * left >= {2 * config.percent} * size")
    prefixes = ranks.where(f"100 * left >= {config.percent} * size")
    return settle(prefixes.withColumn("leading", is_leading).drop("weight", "left"))


def _blocks(prefixes: DataFrame, config: JaccardJoin) -> DataFrame:
    """Assign each row a ``block``. Near-duplicates usually share an anchor; large groups are salted into even parts."""
    rows = settle(
        prefixes.groupBy("doc_id", "version", "size", "copies").agg(
            F.min("first").alias("anchor")
        )
    )
    num_parts = F.ceil(
        F.greatest(
            F.count("*") / config.block_rows, F.sum("size") / config.block_shingles
        )
    )
    skewed_anchors = (
        rows.groupBy("anchor").agg(num_parts.alias("parts")).where("parts > 1")
    )
    block_id = F.expr("xxhash64(anchor, pmod(xxhash64(doc_id), nvl(parts, 1)))")
    return settle(
        lookup(rows, skewed_anchors, ["anchor"], "left")
        .withColumn("block", block_id)
        .drop("anchor", "parts")
    )


def _candidate_tiles(
    prefixes: DataFrame, blocks: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the block pairs (``one``, ``other``) whose product may contain a match."""
    block_stats = (
        prefixes.join(blocks.select("doc_id", "block"), "doc_id")
        .groupBy(*_RANK_COLUMNS, "block")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS rows",
                    "bool_or(leading) AS leads",
                    "min(size) AS least",
                    "max(size) AS most",
                ),
            )
        )
    )
    block_stats = settle(block_stats)
    block_pairs = (
        block_stats.where("leads")
        .alias("small")
        .join(block_stats.alias("large"), _RANK_COLUMNS)
    )
    candidates = block_pairs.where(
        "small.block != large.block OR small.rows > 1"
    ).where(
        f"small.least <= large.most AND 100 * small.most >= {config.percent} * large.least"
    )
    block_cols = "small.block, large.block"
    return candidates.selectExpr(
        f"least({block_cols}) AS one", f"greatest({block_cols}) AS other"
    ).distinct()


def _multiply_tiles(
    texts: DataFrame, blocks: DataFrame, tiles: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return each matched row's count of matching documents (``partners``) and component ``root`` within each tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        texts = tile["text"].combine_chunks()
        # A diagonal tile multiplies a block by itself.
        split = int(np.searchsorted(tile["side"], 1)) % len(tile)
        right = IncidenceMatrix.of(texts[split:], config.width)
        left = IncidenceMatrix.of(texts[:split], config.width) if split else right
        is_match = (100 + config.percent) * left.overlaps(
            right
        ) >= config.percent * np.add.outer(left.sizes, right.sizes)
        left_idx, right_idx = np.nonzero(is_match if split else np.triu(is_match, 1))
        src = np.append(left_idx, right_idx + split)
        dst = np.append(right_idx + split, left_idx)
        match_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        result = pa.table(
            {
                "doc_id": ids,
                "root": _component_roots(ids, src, dst),
                "partners": match_counts,
            }
        )
        return result.filter(match_counts > 0)

    candidates = texts.withColumn("version", _text_version()).join(
        broadcast_if_small(blocks), ["doc_id", "version"]
    )
    rows = candidates.select("block", "doc_id", "copies", "text").dropDuplicates(
        ["doc_id"]
    )
    tile_blocks = tiles.selectExpr(
        "*", "posexplode(array_distinct(array(one, other))) AS (side, block)"
    )
    partitioned = spread(tile_blocks.join(rows, "block").drop("block"), "one", "other")
    return settle(
        partitioned.groupBy("one", "other").applyInArrow(
            multiply_tile, "doc_id long, root long, partners long"
        )
    )


def _component_roots(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots
