import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from taktline.llm.chunks import tokenizer_file
from taktline.llm.queries import SHARD_TOKENIZER, read_table, token_shard_round_trip
from taktline.llm.token_shards import LibraryTokenizer, Shard, write_token_shards
from taktline.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_name: str = SHARD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(0, 1), (1, 1), (511, 2), (512, 255), (4000, 256), (150_000, 100_000)],
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    tokens = np.random.default_rng(length).integers(0, alphabet, length) * 3
    matrix = Shard.from_bytes(
        Shard(pa.array([7]), np.array([0, length]), WaveletMatrix.of(tokens)).to_bytes()
    ).matrix
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in [*tokens[:5].tolist(), 1]:
        assert matrix.locate(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert (
            matrix.count(token, length // 3, length // 2)
            == (tokens[length // 3 : length // 2] == token).sum()
        )


def test_chunked_encoding_matches_whole_text_encoding():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("'stlrevA1   .!\n\t\x1cé\x85\u00a0\u2003—語", k=n % 40))
        for n in range(8000)
    ]
    assert LibraryTokenizer(tokenizer_file(SHARD_TOKENIZER)).encode_array(
        pa.array(texts)
    ).to_pylist() == [
        token_ids[:-1] for token_ids in encode_with_reference_tokenizer(texts)
    ]


def test_rejects_corrupt_shard():
    content = Shard(
        pa.array([1]), np.array([0, 900]), WaveletMatrix.of(np.arange(900))
    ).to_bytes()
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(content[1:])
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-1] + bytes([content[-1] ^ 1]))


def test_written_shards_support_read_count_and_search(spark, tmp_path, like_a_cluster):
    language = SyntheticLanguage()
    texts = [*EDGE_CASE_TEXTS, *(language.text(60) for _ in range(40))]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "a tie"),
        (-5, "b tie"),
        *((n * 10**12, t) for n, t in enumerate(texts)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    corpus = write_token_shards(
        docs_df,
        str(tmp_path / "my corpus"),
        tokenizer_file(SHARD_TOKENIZER),
        shard_bytes=1500,
    )

    token_ids = encode_with_reference_tokenizer([text for _, text in rows])
    starts = [0, *accumulate(map(len, token_ids))]
    stream = [token for document in token_ids for token in document]
    assert rows_of(corpus.documents(), "start", "doc_id", "token_ids") == list(
        zip(starts, (row[0] for row in rows), token_ids)
    )
    assert corpus.manifest().count() == len(list(tmp_path.rglob("*.wavelet"))) > 8
    assert rows_of(corpus.tokens(20, 12_000)) == list(enumerate(stream))[20:12_000]
    assert rows_of(corpus.count([0, 275, 50_256])) == [
        (token, stream.count(token)) for token in (0, 275, 50_256)
    ]
    assert rows_of(corpus.occurrences([0]), "position", "doc_id", "offset") == [
        (start + offset, row[0], offset)
        for start, row, document in zip(starts, rows, token_ids)
        for offset, token in enumerate(document)
        if token == 0
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, corpus.folder.path, tokenizer_file(SHARD_TOKENIZER))


def test_normalizing_tokenizer_encodes_whole_texts(spark, tmp_path):
    corpus = write_token_shards(
        documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        tokenizer_file("word_bpe_49k.json"),
    )
    assert rows_of(corpus.documents(), "doc_id", "token_ids") == list(
        enumerate(encode_with_reference_tokenizer(EDGE_CASE_TEXTS, "word_bpe_49k.json"))
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    assert (
        write_token_shards(
            documents(spark, []), str(tmp_path), tokenizer_file(SHARD_TOKENIZER)
        )
        .documents()
        .isEmpty()
    )


def test_round_trip_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    token_ids = encode_with_reference_tokenizer(texts)
    checksums = (zlib.crc32(np.array(document, "<u4")) for document in token_ids)
    expected = zip(
        doc_ids, [0, *accumulate(map(len, token_ids))], map(len, token_ids), checksums
    )
    assert rows_of(token_shard_round_trip(spark, sample_dir)) == list(expected)
