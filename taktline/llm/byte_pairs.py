"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens are already in the vocabulary, and a minimal perfect hash resolves them in one probe. The rest are
merged from their bytes using a linked list and a min-heap of pairs ordered by rank. This takes O(n log n) for a
pre-token of n bytes, so text without spaces is not a pathological case.

Letter classification follows the Unicode version of the ``regex`` module. An encoder built on an older version splits
differently at characters assigned since that version.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest as seeded_hash

from taktline.llm.arrays import lengths_to_offsets
from taktline.llm.chunks import SPLIT_PATTERN, ChunkCache
from taktline.llm.tasks import derive_columns, sanitize_text
from taktline.llm.words import binary_array, text_bytes

# Larger batches amortize the cache lookup over more words but use more memory.
_BATCH_BYTES = 4 * 2**20
_pre_tokenize = regex.compile(SPLIT_PATTERN).findall


class PerfectHash:
    """A minimal perfect hash table from token to rank, built with the hash-and-displace algorithm.

    A first hash assigns the tokens to small buckets. For each bucket, largest first, a seed is found for a second hash
    that maps its tokens to free slots. A single-token bucket stores a free slot directly, encoded as a negative number.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = size = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for token in ranks:
            buckets[seeded_hash(token) % size].append(token)
        self.seeds = [0] * size
        self.tokens: list[bytes | None] = [None] * size
        free_slots = (slot for slot in range(size) if self.tokens[slot] is None)
        for bucket_idx, bucket in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket) == 1:
                slots = [next(free_slots)]
                self.seeds[bucket_idx] = ~slots[0]
            else:
                self.seeds[bucket_idx], slots = self._displace(bucket)
            for slot, token in zip(slots, bucket):
                self.tokens[slot] = token
        self.ranks = [ranks[token] for token in self.tokens]

    def _displace(self, bucket: list[bytes]) -> tuple[int, list[int]]:
        for seed in count(1):
            slots = [seeded_hash(token, seed) % self.size for token in bucket]
            if len({slot for slot in slots if self.tokens[slot] is None}) == len(
                bucket
            ):
                return seed, slots

    def get(self, token: bytes) -> int | None:
        seed = self.seeds[seeded_hash(token) % self.size]
        slot = ~seed if seed < 0 else seeded_hash(token, seed) % self.size
        return self.ranks[slot] if self.tokens[slot] == token else None


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge adjacent pairs, lowest rank first and leftmost on ties, until no pair forms a token. Return the IDs."""
    size, get_rank = len(pre_token), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part merged into its left neighbour, or the end sentinel.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, ends[end]))
    return [ranks[pre_token[start:end]] for start, end in enumerate(ends) if end]


class BytePairCodec:
    """A byte-level BPE encoder and decoder that uses token ranks as IDs. Special tokens are not supported.

    Only the vocabulary is broadcast, and neither encoding nor decoding shuffles. Each input row produces one output
    row, including duplicates and rows with null IDs. An output column replaces a ``keep`` column of the same name.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._cache = ChunkCache()

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for pre_token in map(str.encode, _pre_tokenize(text)):
            rank = self._whole.get(pre_token)
            ids += merge_bytes(pre_token, self._ranks) if rank is None else (rank,)
        return ids

    def encode(
        self,
        docs_df: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        round_trip: bool = False,
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``token_ids`` of each full ``text``. Null or empty text has no tokens.

        If ``round_trip`` is set, the same task also decodes the IDs into the binary column ``decoded``.
        """
        broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(self)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = broadcast_codec.value.encode_array(texts)
            return (
                [ids, broadcast_codec.value.decode_array(ids)] if round_trip else [ids]
            )

        schema = (
            "token_ids array<int>, decoded binary"
            if round_trip
            else "token_ids array<int>"
        )
        return derive_columns(
            docs_df, keep, [sanitize_text()], encode_batch, schema, _BATCH_BYTES
        )

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, and return it with the ``keep`` columns.

        The output is binary because a slice of IDs may end mid-character. A null list is treated as empty, and a null
        or unknown ID decodes to U+FFFD.
        """
        broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(self)
        return derive_columns(
            encoded_df,
            keep,
            ["token_ids"],
            lambda ids: [broadcast_codec.value.decode_array(ids)],
            "decoded binary",
        )

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, self.encode_each)

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self.encode_text(text) for text in texts.to_numpy(False)],
            pa.list_(pa.int32()),
        )

    def decode_array(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, token_offsets = text_bytes(tokens.fill_null("�".encode()))
        return binary_array(
            data,
            token_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
