"""Tests for the array helpers shared by all operators."""

import gc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taktline.llm.arrays import flatten
from taktline.llm.hash_tables import SortedHashes, SplitTable, count_keys
from taktline.llm.tasks import derive_columns, settle
from taktline.llm.words import split_words
from tests.llm.corpus import documents, words_of
from tests.support import rows_of

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=40), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    spans = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(spans.offsets).tolist() == [len(words_of(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.sets(LONGS, max_size=30), st.lists(LONGS, max_size=30))
def test_sorted_hashes_lookup_matches_dict(keys, extra_keys):
    values = {key: i + 1 for i, key in enumerate(keys)}
    columns = {
        "key": pa.array(values, pa.int64()),
        "value": pa.array(values.values(), pa.int64()),
    }
    table = SortedHashes(pa.table(columns))
    queries = [*keys, *extra_keys]
    assert table["value"][table.find(np.array(queries, np.int64))].tolist() == [
        values.get(key, 0) for key in queries
    ]


def test_only_single_row_batches_exceed_byte_limit(spark):
    docs = documents(spark, ["x" * 5000, *["y" * 100] * 90])
    sizes = derive_columns(
        docs,
        [],
        ["text"],
        lambda batch: [[batch.nbytes] * len(batch)],
        "bytes long",
        batch_bytes=1000,
    )
    assert sizes.count() == 91
    assert sizes.where("bytes > 1000").count() == 1


@pytest.mark.parametrize("head_size", [0, 5, 1000])
def test_totals_are_independent_of_broadcast_size(spark, head_size):
    df = spark.range(30).selectExpr(
        "id", "transform(sequence(0, id), n -> xxhash64(n)) AS keys"
    )
    counts = count_keys(
        df.where("id < 20").select("keys"), lambda keys: flatten(keys)[0]
    )
    table = SplitTable(
        settle(counts.selectExpr("key", "count AS uses", "count AS seen")), head_size
    )
    totals = table.totals(
        df,
        ["id"],
        ["keys"],
        lambda keys: ([keys.value_lengths()], *flatten(keys)),
        "length int",
    )
    key_counts = Counter(n for row in range(20) for n in range(row + 1))
    assert rows_of(totals) == [
        (row, row + 1, sum(key_counts[n] for n in range(row + 1))) for row in range(30)
    ]


def test_reused_worker_excludes_loaded_modules_from_gc(spark):
    def count_gc_objects(ids):
        return [[len(gc.get_objects())], [gc.get_freeze_count()]]

    num_tasks = 5 * spark.sparkContext.defaultParallelism
    counts = derive_columns(
        spark.range(num_tasks, numPartitions=num_tasks),
        [],
        ["id"],
        count_gc_objects,
        "searched long, spared long",
    )
    assert any(tracked < frozen for tracked, frozen in counts.collect())
