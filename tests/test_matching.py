"""Tests comparing the indexed name matcher with a brute-force, all-pairs implementation."""

import random
from functools import cache

from pyspark.sql import functions as F

from taktline.operators.matching import fuzzy_match_words, find_nearest_names
from tests.support import frame, rows_of


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def is_fuzzy_match(a: str, b: str) -> bool:
    return a[:2] == b[:2] and 10 * edits(a, b) <= 3 * max(len(a), len(b))


def make_random_words(
    rng: random.Random, count: int, max_length: int, alphabet: str
) -> list[str]:
    """Generate distinct random words. A small alphabet puts many pairs near the edit distance threshold."""
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def test_fuzzy_match_finds_all_pairs_within_threshold(spark):
    rng = random.Random(3)
    query_words, known_words = (
        make_random_words(rng, 450, 15, "aaé𐐨") for _ in range(2)
    )
    matches_df = fuzzy_match_words(
        frame(spark, zip(query_words), "typed string"),
        frame(spark, zip(known_words), "known string"),
    )
    expected = [
        (a, b) for a in query_words for b in known_words if is_fuzzy_match(a, b)
    ]
    assert len(expected) > 500
    assert rows_of(matches_df) == expected


def test_nearest_names_match_brute_force(spark, like_a_cluster):
    rng = random.Random(4)
    vocabulary = make_random_words(rng, 150, 8, "ab")
    names = [
        (rng.choice("xy"), f"{n:03d}", rng.sample(vocabulary, rng.randint(1, 3)))
        for n in range(200)
    ]
    names += [(kind, f"twin{key}", words) for kind, key, words in names[:20]]
    queries = {
        (rng.choice("xy"), *sorted(rng.choices(vocabulary, k=rng.randint(1, 3))))
        for _ in range(300)
    }

    expected = []
    for kind, *query_words in queries:
        candidates = [
            (
                sum(
                    min(edits(a, w) for w in words if is_fuzzy_match(a, w))
                    for a in query_words
                ),
                key,
            )
            for name_kind, key, words in names
            if name_kind == kind
            and all(any(is_fuzzy_match(a, w) for w in words) for a in query_words)
        ]
        if candidates:
            min_distance, best_key = min(candidates)
            expected.append(
                (
                    kind,
                    query_words,
                    min_distance,
                    sum(d == min_distance for d, _ in candidates),
                    best_key,
                )
            )

    queries_df = frame(
        spark,
        [(kind, " ".join(query_words)) for kind, *query_words in queries],
        "entity_kind string, asked string",
    )
    names_df = frame(
        spark,
        [(*entity, " ".join(w)) for *entity, w in names],
        "entity_kind string, entity_id string, words string",
    )
    matches_df = find_nearest_names(
        queries_df.withColumn("asked", F.split("asked", " ")),
        names_df.withColumn("words", F.sort_array(F.split("words", " "))),
    )
    assert len(expected) > 100
    assert rows_of(matches_df) == sorted(expected)
