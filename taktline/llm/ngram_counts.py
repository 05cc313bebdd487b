"""Exact counts of n-grams, which are mostly distinct and many times larger than their source text.

N-grams are packed thousands to a row and partitioned by their last two tokens. Each task therefore sees every
occurrence of its n-grams and their suffixes, and can prune the rare ones before anything is stored.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taktline.llm.arrays import argsort_groups, scramble
from taktline.llm.packed_tables import (
    Block,
    Blocks,
    Layout,
    PlainEncoding,
    Small,
    sum_by_key,
    sum_blocks_by_key,
    cogroup,
    size_of,
    take,
)
from taktline.llm.tasks import Columns
from taktline.llm.words import distinct_per_text
from taktline.session import get_target_partitions

_GRAMS_AT_ONCE = 2**19
# Tokens from 1 to this value are encoded in two bytes. 0 is reserved for padding the unused columns of short n-grams.
SHORT_TOKENS = 2**16 - 2
# The base is odd, so multiplying a hash by it loses no bits.
_KEY_BASE = 2**16 + 1
WORD_LAYOUT = {
    "language": Small("u1"),
    "token_0": PlainEncoding("i8"),
    "uses": Small("u1"),
}


def token_columns(length: int) -> list[str]:
    """Return an n-gram's column names, first to last. They are numbered from the end, so suffixes share the names."""
    return [f"token_{n}" for n in reversed(range(length))]


def ngram_layout(order: int, *count_cols: str) -> Layout:
    return dict.fromkeys(token_columns(order), Small("u2")) | dict.fromkeys(
        ["language", *count_cols], Small("u1")
    )


def tokens_of(grams: Block) -> Columns:
    return [
        grams[name]
        for name in token_columns(sum(name.startswith("token_") for name in grams))
    ]


def suffix_keys(tokens: Columns) -> Columns:
    """Return the 64-bit keys of each n-gram's suffixes, from shortest to longest.

    The last three tokens are the digits of the key, so small token ids give a small key. Earlier tokens are hashed in.
    """
    keys = [tokens[-1]]
    for n, column in enumerate(reversed(tokens[:-1]), 1):
        digit = column * np.uint64(pow(_KEY_BASE, n, 2**64)).view(np.int64)
        keys.append(np.add(keys[-1], digit if n < 3 else scramble(digit), out=digit))
    return keys


def key_of(grams: Block) -> np.ndarray:
    return suffix_keys(tokens_of(grams))[-1]


def _count_block_words(language: np.ndarray, tokens: np.ndarray) -> Block:
    """Count words per language. Most words repeat, so it is fastest to sort only the tokens within each language."""
    order, offsets = argsort_groups(language)
    words, counts, bounds = distinct_per_text(tokens.take(order), offsets)
    return {
        "token_0": words,
        "language": np.repeat(language[order[offsets[:-1]]], np.diff(bounds)),
        "uses": counts,
    }


def _count_block_ngrams(language: np.ndarray, *tokens: np.ndarray) -> Block:
    """Count the n-grams in a block and add ``ending``, the partition key derived from the last two tokens."""
    grams = dict(
        zip(token_columns(len(tokens)), tokens),
        language=language,
        uses=np.broadcast_to(1, len(language)),
    )
    keys = suffix_keys(tokens)
    return sum_by_key(grams | {"ending": keys[:2][-1]}, keys[-1], ["uses"])


def _iter_partial_counts(
    read: Callable[[pa.RecordBatch], Columns],
    count: Callable[..., Block],
    most: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Block]:
    """Yield partial counts of the language and token columns from ``read``, buffering about ``most`` records each."""
    buffer: list[Columns] = []

    def flush() -> Block:
        columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
        buffer.clear()
        return count(*columns)

    for batch in batches:
        buffer.append(read(batch))
        if sum(len(chunk[0]) for chunk in buffer) >= most:
            yield flush()
    if buffer:
        yield flush()


def estimate_num_tasks(df: DataFrame, grams: int) -> int:
    """Estimate the number of tasks needed to hold ``grams`` n-grams in memory."""
    return max(
        ceil(grams / _GRAMS_AT_ONCE), df.sparkSession.sparkContext.defaultParallelism
    )


def count_tokens(
    texts: DataFrame, read: Callable[[pa.RecordBatch], Columns], batch_bytes: int
) -> Blocks:
    """Count the occurrences (``uses``) of each ``language`` and ``token_0`` pair returned by ``read``."""
    num_tasks = get_target_partitions(texts.sparkSession)
    counts = Blocks(
        texts,
        partial(_iter_partial_counts, read, _count_block_words, _GRAMS_AT_ONCE),
        batch_bytes,
    )
    counts = counts.pack(WORD_LAYOUT, "token_0", num_tasks)
    return cogroup(
        [counts],
        num_tasks,
        lambda blocks: [sum_blocks_by_key(blocks, key_of, ["uses"])],
    )


def count_ngrams(
    texts: DataFrame,
    read: Callable[[pa.RecordBatch], Columns],
    order: int,
    expected_ngrams: int,
    prune_threshold: int,
    batch_bytes: int,
) -> Blocks:
    """Count the n-grams from ``read``, about ``expected_ngrams`` in total, and their suffixes down to ``length`` two.

    ``uses`` is the number of occurrences and must exceed ``prune_threshold`` for an entry to be returned. A suffix's
    ``count`` is its continuation count: the number of distinct preceding tokens, before pruning. For a full-length
    n-gram, ``count`` equals ``uses``.
    """

    def reduce_counts(blocks: Iterator[Block]) -> Iterator[Block]:
        grams = sum_blocks_by_key(blocks, key_of, ["uses"])
        grams["count"] = grams["uses"]
        for length in range(order, 1, -1):
            if length < order:
                grams |= {
                    f"token_{length}": np.zeros_like(grams["uses"]),
                    "count": np.ones_like(grams["uses"]),
                }
                grams = sum_by_key(grams, key_of(grams), ["uses", "count"])
            frequent = take(grams, grams["uses"] > prune_threshold)
            yield frequent | {"length": np.full(size_of(frequent), length)}

    num_tasks = estimate_num_tasks(texts, expected_ngrams)
    counts = Blocks(
        texts,
        partial(_iter_partial_counts, read, _count_block_ngrams, _GRAMS_AT_ONCE),
        batch_bytes,
    )
    return cogroup(
        [counts.pack(ngram_layout(order, "uses"), "ending", num_tasks)],
        num_tasks,
        reduce_counts,
    )
