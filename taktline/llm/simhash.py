"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007) using Spark built-ins."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.tasks import named, settle, sanitize_text
from taktline.operators.joins import lookup

BITS = 64
_MAX_TERM_FREQUENCY = 2
_MAX_TERM_LENGTH = 12


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` columns and a 64-bit ``fingerprint`` of each document's full ``text``.

    Terms are lowercased words. Each term adds its weight to the bits set in its hash and subtracts it from the rest;
    bits with a positive total are set in the fingerprint. The weight is the term's capped length, since longer words
    are rarer, doubled for repeated terms. No corpus statistics are used, so stored fingerprints stay comparable.

    Ties resolve to 0, so null texts and texts with no words have fingerprint 0. Rows with equal keys, including nulls,
    are aggregated as one document, so duplicating a document's row has no effect. One row per document is shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = F.sort_array(F.split(F.lower(sanitize_text()), r"[\s\p{Punct}]+"))
    capped_terms_expr = f"filter(words, (word, i) -> NOT word <=> get(words, i - {_MAX_TERM_FREQUENCY}))"
    terms = (
        docs.select(*map(named, keys), words)
        .toDF(*key_aliases, "words")
        .selectExpr(*key_aliases, f"explode_outer({capped_terms_expr}) AS term")
        .selectExpr(
            *key_aliases,
            "xxhash64(term) AS hash",
            f"least(length(term), {_MAX_TERM_LENGTH}) AS weight",
        )
    )
    # A bit's total is positive when the terms that set it account for more than half of the total weight.
    bit_exprs = (
        f"if(2 * sum(((hash >> {bit}) & 1) * weight) > sum(weight), 1L << {bit}, 0L)"
        for bit in range(BITS)
    )
    return (
        terms.groupBy(*key_aliases)
        .agg(F.expr(" | ".join(bit_exprs)))
        .toDF(*keys, "fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each permuted table, selecting the blocks that form its prefix.

    Fingerprints within ``radius`` differ in at most that many blocks, so they share a prefix in at least one table.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than bits"
        )
    block_masks = [
        2**end - 2**start
        for start, end in pairwise(
            BITS * n // num_blocks for n in range(num_blocks + 1)
        )
    ]
    return [
        (sum(prefix) + 2**63) % 2**64 - 2**63
        for prefix in combinations(block_masks, num_blocks - radius)
    ]


def near_fingerprints(
    docs: DataFrame, radius: int = 8, num_blocks: int = 10, cell_size: int = 256
) -> DataFrame:
    """For each ``doc_id``, find all other documents whose ``fingerprint`` is within Hamming distance ``radius``.

    Equal fingerprints form an equivalence class, represented by its smallest id. The result adds ``class_id``;
    ``n_near``, the number of other rows within the radius; and, on the representative row, ``near_classes``, the ids of
    all other classes within the radius (bounded by the size of the Hamming ball). Null fingerprints never match.

    The default radius gives over 90% recall for texts that share 75% of their five-word shingles; a larger one adds
    more false positives than duplicates. Ten blocks give 45 tables with 12- to 14-bit prefixes, so comparisons are
    quadratic in the number of classes. More blocks give the same result with more tables and fewer comparisons.
    """
    docs = docs.select("doc_id", "fingerprint")
    class_aggs = F.min("doc_id").alias("class_id"), F.count("*").alias("members")
    classes = settle(
        docs.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*class_aggs)
    )
    matches = _find_near_pairs(
        classes, table_masks(radius, num_blocks), radius, cell_size
    )
    class_matches = settle(classes.join(matches, "fingerprint", "left"))
    return lookup(docs, class_matches, ["fingerprint"], "left").selectExpr(
        *("doc_id", "fingerprint", "nvl(class_id, doc_id) AS class_id"),
        "nvl(members, 1) - 1 + nvl(neighbours, 0) AS n_near",
        "nvl(if(doc_id = class_id, near_classes, NULL), array()) AS near_classes",
    )


def _find_near_pairs(
    classes: DataFrame, masks: list[int], radius: int, cell_size: int
) -> DataFrame:
    """Compare fingerprints within each prefix bucket. Large buckets are salted into cells and compared pairwise."""
    masks_expr = f"array({', '.join(f'{mask}L' for mask in masks)})"
    bucket_keys = ["mask", "front"]
    entries = classes.selectExpr("*", f"explode({masks_expr}) AS mask").withColumn(
        "front", F.expr("fingerprint & mask")
    )
    candidate_buckets = settle(entries.groupBy(*bucket_keys).count().where("count > 1"))
    cells = settle(
        lookup(entries, candidate_buckets, bucket_keys)
        .withColumn("cells", F.ceil(F.col("count") / cell_size))
        .groupBy(
            *bucket_keys, "cells", F.expr("pmod(xxhash64(fingerprint), cells) AS cell")
        )
        .agg(
            F.collect_list(F.struct("fingerprint", "class_id", "members")).alias(
                "entries"
            )
        )
    )
    cell_ids_expr = "explode(sequence(0, cells - 1))"
    queries = cells.selectExpr(
        *bucket_keys, "cell AS asking", f"{cell_ids_expr} AS asked", "entries AS askers"
    )
    candidates = cells.selectExpr(
        *bucket_keys, f"{cell_ids_expr} AS asking", "cell AS asked", "entries AS others"
    )
    # A pair may share a prefix in several tables. Deduplicate by emitting it only from the first.
    xor_expr = "(one.fingerprint ^ other.fingerprint)"
    match_condition = f"""bit_count({xor_expr}) BETWEEN 1 AND {radius}
        AND get(filter({masks_expr}, each -> {xor_expr} & each = 0), 0) = mask"""
    neighbours_expr = f"filter(others, other -> {match_condition}) AS near"
    matches_expr = f"transform(askers, one -> struct(one.fingerprint AS fingerprint, {neighbours_expr}))"
    return (
        queries.join(candidates.hint("merge"), [*bucket_keys, "asking", "asked"])
        .selectExpr(f"inline({matches_expr})")
        .where("size(near) > 0")
        .groupBy("fingerprint")
        .agg(
            F.expr(
                "sum(aggregate(near.members, 0L, (total, more) -> total + more)) AS neighbours"
            ),
            F.expr("sort_array(flatten(collect_list(near.class_id))) AS near_classes"),
        )
    )
