import random
import re
from collections import Counter

import pytest
import xxhash

from taktline.llm.jaccard import jaccard_join
from taktline.llm.simhash import fingerprints, near_fingerprints, table_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan, rows_of


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(one: int, other: int) -> int:
    return ((one ^ other) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, count in Counter(
        re.split(r"[\t-\r -/:-@\[-`{-~]+", (text or "").lower())
    ).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        for bit in range(64):
            bit_weights[bit] += (
                min(count, 2) * min(len(term), 12) * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(sum(2**bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "tie eit", SyntheticLanguage().text(5000)]
    rows = [(None, "no id"), *enumerate(texts)]
    fingerprints_df = fingerprints(
        with_conflicting_columns(
            table(spark, rows + rows[-2:], "doc_id bigint, text string")
        )
    )
    assert rows_of(fingerprints_df) == [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    assert not re.search("Python|MapInArrow|Pandas", get_physical_plan(fingerprints_df))


def test_small_edits_give_small_hamming_distance(spark):
    language = SyntheticLanguage()
    originals = [language.text(400) for _ in range(30)]
    texts = originals + [language.edited(text, 2) for text in originals]
    hashes = [
        fingerprint for _, fingerprint in rows_of(fingerprints(documents(spark, texts)))
    ]
    assert (
        max(map(distance, hashes, hashes[30:]))
        < 10
        < min(map(distance, hashes, hashes[1:]))
    )


def test_default_search_recalls_jaccard_near_duplicates(spark):
    language = SyntheticLanguage()
    originals = [language.text(200) for _ in range(100)]
    docs_df = documents(
        spark, originals + [language.edited(text, 4) for text in originals]
    )
    assert jaccard_join(docs_df).where("n_links = 1").count() == 200
    neighbors = dict(
        rows_of(near_fingerprints(fingerprints(docs_df)), "doc_id", "near_classes")
    )
    assert sum(doc_id + 100 in neighbors[doc_id] for doc_id in range(100)) >= 90
    assert (
        sum(
            neighbor_id != doc_id + 100
            for doc_id in range(100)
            for neighbor_id in neighbors[doc_id]
        )
        <= 5
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "cell_size"), [(3, 6, 256), (4, 5, 16), (0, 1, 4)]
)
def test_search_matches_brute_force(spark, like_a_cluster, radius, blocks, cell_size):
    rng = random.Random(radius)
    centers = [0, -1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    hashes = [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]
    fingerprints_df = frame(
        spark, [*enumerate(hashes), (400, None)], "doc_id bigint, fingerprint bigint"
    )

    expected = []
    for doc_id, doc_hash in enumerate(hashes):
        neighbors = [other for other in hashes if distance(doc_hash, other) <= radius]
        classes = sorted(
            {hashes.index(other) for other in neighbors if other != doc_hash}
        )
        expected.append(
            (
                doc_id,
                doc_hash,
                hashes.index(doc_hash),
                len(neighbors) - 1,
                classes if hashes.index(doc_hash) == doc_id else [],
            )
        )
    assert rows_of(near_fingerprints(fingerprints_df, radius, blocks, cell_size)) == [
        *expected,
        (400, None, 400, 0, []),
    ]


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    assert near_fingerprints(fingerprints(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="more blocks"):
        table_masks(3, 3)
