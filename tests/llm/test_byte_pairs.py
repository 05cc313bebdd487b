import base64
import hashlib
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from taktline.llm.byte_pairs import BytePairCodec, PerfectHash, merge_bytes
from taktline.llm.chunks import SPLIT_PATTERN, ChunkCache, tokenizer_file
from taktline.llm.queries import MULTILINGUAL_RANKS, byte_pair_round_trip, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = tokenizer_file(MULTILINGUAL_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


def test_perfect_hash_is_minimal_and_rejects_unknown_tokens(ranks):
    perfect_hash = PerfectHash(ranks)
    assert len(perfect_hash.tokens) == len(ranks)
    assert all(perfect_hash.get(token) == rank for token, rank in ranks.items())
    assert all(perfect_hash.get(token + b"\xff\xfe") is None for token in ranks)


def test_pairs_merge_by_rank_then_left_to_right():
    assert merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]
    assert merge_bytes(b"abc", {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4}) == [
        0,
        3,
    ]


@settings(max_examples=400)
@given(st.lists(st.text("'stlrevA1 .!\n\t\x1cé\x85   　—語", max_size=30), max_size=4))
def test_chunk_boundaries_respect_split_pattern(codec, library, texts):
    assert codec.encode_array(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_character_classes_match_tiktoken_for_assigned_code_points(codec, library):
    texts = [
        f"{char}'s"
        for char in map(chr, range(0x33500))
        if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    encoded = codec.encode_array(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != library.encode_ordinary(text)
    ] == []


def test_cache_eviction_does_not_change_results(codec, library):
    cache = ChunkCache(limit_bytes=2000)
    language = SyntheticLanguage()
    for text in (language.text(300) for _ in range(4)):
        ids = cache.encode(pa.array([text]), codec.encode_each)
        assert ids.to_pylist() == [library.encode_ordinary(text)]


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "no id", None, None)] * 2
    encoded = codec.encode(
        with_conflicting_columns(table(spark, rows)),
        keep=["doc_id", "text", "token_ids", "a.b"],
    )
    results = codec.decode(encoded, keep=encoded.columns).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_invalid_token_ids_decode_to_replacement_character(spark, codec, ranks):
    tokens_df = spark.sql(
        f"VALUES (0, array({ranks[b'a']}, NULL, -1, 999999)), (1, NULL) AS lists(doc_id, token_ids)"
    )
    assert rows_of(codec.decode(tokens_df)) == [(0, "a���".encode()), (1, b"")]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert codec.encode(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_job_digests_match_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    rows = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows_of(byte_pair_round_trip(spark, sample_dir)) == [
        build_expected_row(*row) for row in rows
    ]
