import random

import numpy as np
import pyarrow as pa
import pytest

from taktline.llm.components import connected_components
from taktline.llm.jaccard import JaccardJoin, drop_near_duplicates, jaccard_join
from taktline.llm.queries import near_duplicate_groups, read_table
from taktline.llm.shingles import IncidenceMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame, rows_of


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(
    texts: list[str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    neighbors = [
        [
            n
            for n, b in enumerate(sets)
            if a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in sets
    ]
    labels = list(range(len(sets)))
    while labels != (
        new_labels := [
            min(labels[n] for n in [doc, *neighbors[doc]]) for doc in range(len(sets))
        ]
    ):
        labels = new_labels
    return [
        (doc, len(sets[doc]), labels[doc], max(len(neighbors[doc]) - 1, 0))
        for doc in range(len(sets))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate edited copies, sliding windows and texts with shared passages, many near the similarity threshold."""
    language = SyntheticLanguage()
    original = language.text(150)
    passages = [language.text(40) for _ in range(5)]
    words = language.draw(400)
    texts = [*EDGE_CASE_TEXTS, None, "one two three", "ONE", "a b c a b c a"]
    texts += [original] * 30 + [
        language.edited(original, edits) for edits in range(1, 7) for _ in range(12)
    ]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [
        " ".join(language.random.sample(passages, 3) + language.draw(num_extra))
        for num_extra in range(60)
    ]
    texts += [language.text(length) for length in range(1, 40)]
    language.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_rows=7, hot_shingles=0),
        JaccardJoin(width=2, percent=50, block_shingles=2000, hot_shingles=150),
    ],
)
def test_join_matches_brute_force_across_block_sizes(spark, like_a_cluster, join):
    texts = make_near_duplicate_texts()
    assert rows_of(
        jaccard_join(documents(spark, texts), join)
    ) == cluster_by_brute_force(texts, join.width, join.percent)


def test_supports_full_int64_id_range(spark):
    texts = make_near_duplicate_texts()
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(n**8 - 5000 for n in range(len(texts) - 2 - 40)),
            *range(-20, 20),
        }
    )
    expected = [
        (ids[doc], size, ids[label], degree)
        for doc, size, label, degree in cluster_by_brute_force(texts)
    ]
    assert (
        rows_of(
            jaccard_join(table(spark, zip(ids, texts), "doc_id bigint, text string"))
        )
        == expected
    )


def test_job_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in rows_of(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert rows_of(near_duplicate_groups(spark, sample_dir)) == cluster_by_brute_force(
        texts
    )


def test_overlap_counts_include_sparse_and_dense_columns():
    texts = make_near_duplicate_texts()
    left = IncidenceMatrix.of(pa.array(texts[:100]), 5)
    right = IncidenceMatrix.of(pa.array(texts[100:]), 5)
    sets = list(map(shingles, texts))
    assert np.array_equal(
        left.overlaps(right), [[len(a & b) for b in sets[100:]] for a in sets[:100]]
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        *[(1, "a b c d e f g h", "xx", None)] * 3,
        (2, "a b c d e f g", None, "exactly three quarters"),
        (3, "a b c d e f", None, "two thirds"),
        *[(None, "a b c d e f g h", None, None)] * 2,
        *[
            (4, None, None, None),
            (5, None, None, None),
            (6, "this text", None, None),
            (6, "that text", None, None),
        ],
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_shuffled_path_is_one_component(spark):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = frame(
        spark,
        [*zip(path, path[1:]), (500, 500), (601, 600)],
        "one bigint, other bigint",
    )
    assert rows_of(connected_components(edges)) == [
        *((node, -100) for node in range(-99, 100)),
        (601, 600),
    ]
