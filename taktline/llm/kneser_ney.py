"""An interpolated modified Kneser-Ney model per language (Chen and Goodman, 1998), counted and estimated in Spark.

Each word is a separate token, encoded as a short ID if it is frequent and as a 64-bit hash otherwise. Every token of
every document is counted, and no n-gram is pruned. An out-of-vocabulary word is less likely than any observed word.

The model is stored as one weight per hashed n-gram, such that a token's log probability is the sum of the weights of
the n-grams that end in it. An observed n-gram's weight combines its gain over backing off with the back-off weight it
applies to the next token. Lookups are therefore independent and can run in any order, on any executor.

N-grams that need no weight are not stored. Their contribution to an aggregate is derived from the total frequency of
their context or suffix. A large corpus is processed in a few shards, each freeing its disk space before the next starts.

After counting, n-grams are partitioned by their penultimate token. This co-locates each n-gram with its suffixes, and
with its context when contexts are partitioned by their last token. The first such shuffle aggregates each context's
follower counts; the second interpolates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    combine_hashes,
    argsort_hashes,
    lengths_to_offsets,
    concat_ranges,
    fast_mod,
    scramble,
)
from taktline.llm.hash_tables import SortedHashes, entry_layout, top_records
from taktline.llm.ngram_counts import (
    SHORT_TOKENS,
    WORD_LAYOUT,
    count_ngrams,
    count_tokens,
    ngram_layout,
    key_of,
    suffix_keys,
    estimate_num_tasks,
    tokens_of,
)
from taktline.llm.packed_tables import (
    Block,
    PackedTable,
    PlainEncoding,
    Small,
    cogroup,
    concatenate,
    size_of,
    take,
)
from taktline.llm.tasks import Columns, scratch_tables, settle, sanitize_text
from taktline.llm.words import split_words

# Sentinel word hashes that mark the start and end of a text.
_START, _END = 1, 2
# Discounts for counts of 1, 2, and 3 or more, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BATCH_BYTES = 2**19
# Each shard requires another scan of the texts.
_TOKENS_PER_SHARE = 2**22
_MAX_SHARDS = 3
_SLOTS = 2**19
# Statistics of the n-grams that follow a context: their total count, and how many have a count of 1, 2, and 3 or more.
_FOLLOWER_LAYOUT = dict.fromkeys(("total", "once", "twice", "more"), Small("u1"))


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes words as n-gram keys. This is the part of the model that executors need.

    A token is the hash of a word and its language, or the 1-based index of that hash in ``common``.
    The choice of common words only affects the storage size of the n-grams.
    """

    languages: list[str | None]
    order: int
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def numbers(self, langs: pa.Array) -> np.ndarray:
        """Return the ID of each language. All unknown languages map to the last ID."""
        language_ids = pc.index_in(
            langs, value_set=pa.array(self.languages, langs.type)
        )
        return language_ids.fill_null(len(self.languages)).to_numpy().astype(np.int64)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from low hash bits to token ID, and from ID to hash. On a collision, only one word gets an ID."""
        used_slots, first_indices = np.unique(
            self.common & (_SLOTS - 1), return_index=True
        )
        slot_to_token = np.zeros(_SLOTS, np.uint16)
        slot_to_token[used_slots] = first_indices + 1
        return slot_to_token, np.pad(self.common, (1, 0))

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each (word, language) hash with its short token ID, if it has one."""
        slot_to_token, token_to_hash = self._slots
        tokens = slot_to_token.take(hashes & (_SLOTS - 1)).astype(np.int64)
        misses = np.flatnonzero(token_to_hash.take(tokens) != hashes)
        tokens[misses] = hashes.take(misses)
        return tokens

    def _stream(
        self, hashes: np.ndarray, offsets: np.ndarray, language_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens and offsets, padding each text with ``order`` start tokens and an end token."""
        padded_offsets = lengths_to_offsets(np.diff(offsets) + self.order + 1)
        stream = np.full(padded_offsets[-1], _START)
        stream[_interior_mask(padded_offsets, self.order, 1)] = hashes
        stream[padded_offsets[1:] - 1] = _END
        return (
            self.shorten(
                combine_hashes(stream, np.repeat(language_ids, np.diff(padded_offsets)))
            ),
            padded_offsets,
        )

    def grams(
        self, hashes: np.ndarray, offsets: np.ndarray, language_ids: np.ndarray
    ) -> tuple[Columns, np.ndarray]:
        """Return token columns and offsets for the n-grams ending in each text's start token, words and end token."""
        stream, padded_offsets = self._stream(hashes, offsets, language_ids)
        columns = [
            stream[_interior_mask(padded_offsets, n, self.order - 1 - n)]
            for n in range(self.order)
        ]
        return columns, lengths_to_offsets(np.diff(offsets) + 2)

    def tokens(self, batch: pa.RecordBatch) -> Columns:
        """Return the language ID and hash of every word and end token in a batch of ``lang`` and ``text``."""
        words = split_words(batch["text"])
        language_ids = self.numbers(batch["lang"])
        language_ids = np.repeat(language_ids, np.diff(words.offsets) + 1)
        return [
            language_ids,
            combine_hashes(
                np.insert(words.hashes(), words.offsets[1:], _END), language_ids
            ),
        ]

    def share_of_grams(
        self, shard_id: int, num_shards: int, batch: pa.RecordBatch
    ) -> Columns:
        """Return the language ID and tokens of the n-grams whose penultimate token belongs to the given shard."""
        words = split_words(batch["text"])
        language_ids = self.numbers(batch["lang"])
        stream, padded_offsets = self._stream(
            words.hashes(), words.offsets, language_ids
        )
        in_shard = fast_mod(stream, num_shards) == shard_id
        in_shard[
            concat_ranges(
                padded_offsets[:-1] - 1, np.full(len(language_ids), self.order)
            )
        ] = False
        positions = np.flatnonzero(in_shard)
        language_ids = np.repeat(
            language_ids, np.diff(np.searchsorted(positions, padded_offsets))
        )
        return [
            language_ids,
            *(stream.take(positions + n) for n in range(2 - self.order, 2)),
        ]

    def marker(self, sentinel: int, language_ids: np.ndarray) -> np.ndarray:
        """Return the start or end token for each language."""
        all_language_ids = np.arange(len(self.languages) + 1)
        return self.shorten(
            combine_hashes(np.full_like(all_language_ids, sentinel), all_language_ids)
        )[language_ids]

    def keys(
        self, grams: Columns, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the n-grams and all their suffixes, with the matching offsets."""
        return np.stack(suffix_keys(grams), axis=1).ravel(), offsets * self.order


def _interior_mask(offsets: np.ndarray, skip_start: int, skip_end: int) -> np.ndarray:
    """Return a mask that excludes the first ``skip_start`` and last ``skip_end`` elements of each segment."""
    mask = np.ones(offsets[-1], bool)
    mask[offsets[:-1, None] + np.arange(skip_start)] = mask[
        offsets[1:, None] - 1 - np.arange(skip_end)
    ] = False
    return mask


@dataclass(frozen=True)
class KneserNey:
    """A trained model. A text's natural log probability is its keys' total ``weight`` plus its language's floor per token."""

    reader: NgramEncoder
    weights: PackedTable
    floors: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, leave_one_out: bool = False
    ) -> KneserNey:
        """Train on all of ``text``, grouped by ``lang``. Null is its own language, and duplicate rows are counted.

        A model assigns high probability even to garbled text if it was trained on it. To score ``docs`` itself, set
        ``leave_one_out``: each n-gram then gets the probability it would have with one occurrence removed. Such a
        model assumes that every n-gram it scores was seen in training, so it should not be used on other texts.
        """
        if not 1 <= order < 64:
            raise ValueError("the order must lie between 1 and 63")
        encoder = NgramEncoder(
            sorted(
                (row.lang for row in docs.select("lang").distinct().collect()), key=repr
            ),
            order,
        )
        spark = docs.sparkSession
        texts = docs.select("lang", sanitize_text())
        with scratch_tables(spark) as store:
            with scratch_tables(spark) as store_word_counts:
                word_counts = count_tokens(texts, encoder.tokens, _BATCH_BYTES).pack(
                    WORD_LAYOUT, "token_0", 1
                )
                word_counts = word_counts.stored(store_word_counts)
                common, _, num_tokens = top_records(word_counts, SHORT_TOKENS)
                encoder = replace(
                    encoder,
                    common=common["token_0"][
                        np.lexsort((common["token_0"], -common["uses"]))
                    ],
                )
                encoder_bc = spark.sparkContext.broadcast(encoder)
                num_shards = min(
                    ceil(max(num_tokens, 1) / _TOKENS_PER_SHARE), _MAX_SHARDS
                )
                shards = [
                    _NgramShard(encoder_bc, i, num_shards, int(leave_one_out))
                    for i in range(num_shards)
                ]
                exit_stacks = [ExitStack() for _ in shards]
                shard_counts = [
                    shard.count(texts, num_tokens // num_shards).stored(
                        stack.enter_context(scratch_tables(spark))
                    )
                    for shard, stack in zip(shards, exit_stacks)
                ]
                num_grams = PackedTable.union([*shard_counts, word_counts]).count()
                # About half of the n-grams are shuffled a second time, as contexts.
                num_tasks = estimate_num_tasks(texts, 3 * num_grams // (2 * num_shards))
                follower_stats = [
                    shard.followed(word_counts, shard_counts, num_tasks).stored(store)
                    for shard in shards
                ]
            longest = [
                table.where(F.col("bucket") == num_shards) for table in shard_counts
            ]
            smoothing = _SmoothingStats.of(
                [*follower_stats, *longest], encoder, leave_one_out
            )
            weights = []
            for shard, table, stack in zip(shards, longest, exit_stacks):
                with stack:
                    weights.append(
                        shard.weights(
                            follower_stats,
                            table,
                            smoothing,
                            num_tasks,
                            estimate_num_tasks(texts, num_grams),
                        )
                    )
        return cls(encoder, PackedTable.union(weights), smoothing.floors())


@dataclass(frozen=True)
class _NgramShard:
    """The n-grams whose penultimate token modulo ``shares`` is ``number``, and the contexts ending in such a token.

    An n-gram that occurs only ``rare`` times has a weight of exactly 0. It counts in all aggregates but needs no entry.
    """

    reader: Broadcast[NgramEncoder]
    number: int
    shares: int
    rare: int

    def count(self, texts: DataFrame, expected_tokens: int) -> PackedTable:
        """Count n-grams, bucketed by their last token's shard. Those that need no data from it go in the last bucket."""
        order = self.reader.value.order

        def extract_ngrams(batch: pa.RecordBatch) -> Columns:
            return self.reader.value.share_of_grams(self.number, self.shares, batch)

        def assign_bucket(grams: Block) -> Block:
            needs_shuffle = grams["length"] < max(order, 3)
            return grams | {
                "bucket": np.where(
                    needs_shuffle, fast_mod(grams["token_0"], self.shares), self.shares
                )
            }

        counts = count_ngrams(
            texts, extract_ngrams, order, expected_tokens, self.rare, _BATCH_BYTES
        )
        return counts.map(assign_bucket).pack(
            ngram_layout(order, "length", "uses", "count")
        )

    def followed(
        self, word_counts: PackedTable, shard_counts: list[PackedTable], num_tasks: int
    ) -> PackedTable:
        """Aggregate follower statistics for the words, bigrams and contexts that end in this shard's tokens.

        The result is bucketed by the shard that estimates each n-gram.
        """

        def add_context_key(grams: Block) -> Block:
            return grams | {"context": suffix_keys(tokens_of(grams)[:-1])[-1]}

        local_counts = shard_counts[self.number]
        incoming_counts = PackedTable.union(shard_counts).where(
            F.col("bucket") == self.number
        )
        sources = (
            word_counts.blocks().map(self._words_and_starts),
            incoming_counts.blocks(),
        )
        grams = PackedTable.union(
            [
                source.pack(local_counts.layout, "token_0", num_tasks)
                for source in sources
            ]
        )
        layout = {
            "context": PlainEncoding("i8"),
            "count": Small("u1"),
            "uses": Small("u1"),
        }
        stats = cogroup(
            [
                grams,
                local_counts.blocks()
                .map(add_context_key)
                .pack(layout, "token_1", num_tasks),
            ],
            num_tasks,
            _sum_followers,
        )
        stats = stats.map(
            lambda grams: grams
            | {"bucket": fast_mod(_partition_token(grams), self.shares)}
        )
        return stats.pack(
            local_counts.layout | _FOLLOWER_LAYOUT | {"word_count": Small("u2")}
        )

    def _words_and_starts(self, words: Block) -> Block:
        """Convert words to unigrams and add start contexts, which have a ``count`` of 0 as they are never predicted."""
        encoder = self.reader.value
        words = words | {
            "token_0": encoder.shorten(words["token_0"]),
            "count": words["uses"],
        }
        starts = take(
            words, words["token_0"] == encoder.marker(_END, words["language"])
        )
        starts |= {
            "token_0": encoder.marker(_START, starts["language"]),
            "count": np.zeros_like(starts["uses"]),
        }

        def repeat_as_ngrams(block: Block, length: int) -> Block:
            block = take(block, block["token_0"] % self.shares == self.number)
            tokens = {
                f"token_{n}": block["token_0"] * (n < length)
                for n in range(encoder.order)
            }
            return block | tokens | {"length": np.full(size_of(block), length)}

        return concatenate(
            [
                repeat_as_ngrams(words, 1),
                *(
                    repeat_as_ngrams(starts, length)
                    for length in range(1, encoder.order)
                ),
            ]
        )

    def weights(
        self,
        follower_stats: list[PackedTable],
        longest: PackedTable,
        smoothing: _SmoothingStats,
        num_tasks: int,
        num_buckets: int,
    ) -> PackedTable:
        """Compute and materialize this shard's model weights."""

        def filter_and_add_keys(grams: Block) -> Block:
            grams = take(grams, grams["uses"] > self.rare)
            return grams | {"key": key_of(grams), "home": _partition_token(grams)}

        shorter = PackedTable.union(follower_stats).where(
            F.col("bucket") == self.number
        )
        inputs = [
            follower_stats[self.number]
            .blocks()
            .map(filter_and_add_keys)
            .pack(
                {"key": PlainEncoding("i8")} | _FOLLOWER_LAYOUT, "token_0", num_tasks
            ),
            shorter.blocks()
            .map(filter_and_add_keys)
            .pack(shorter.layout, "home", num_tasks),
            longest.blocks().pack(longest.layout, "token_1", num_tasks),
        ]
        entries = cogroup(inputs, num_tasks, partial(_interpolate_entries, smoothing))
        return entries.pack(entry_layout({"weight": "f4"}), "key", num_buckets).stored(
            settle
        )


def _partition_token(grams: Block) -> np.ndarray:
    """Return each n-gram's partition key: its penultimate token, or its only token for a unigram."""
    return np.where(grams["length"] > 1, grams.get("token_1", 0), grams["token_0"])


def _sum_followers(grams: Block, followers: Iterator[Block]) -> Iterator[Block]:
    """Add each n-gram's ``_FOLLOWER_LAYOUT`` columns and the ``word_count`` of its last token.

    Each occurrence of a context is assumed to have a singleton follower, unless a stored follower accounts for it.
    Likewise, each occurrence of a word is assumed to have a distinct preceding token, except where a bigram repeats.
    """
    index = SortedHashes(
        pa.table({"key": key_of(grams), "place": np.arange(size_of(grams))})
    )
    uses, counts = grams["uses"], grams["count"]
    stats = {
        "total": uses.copy(),
        "once": uses.copy(),
        "twice": np.zeros_like(uses),
        "more": np.zeros_like(uses),
    }
    for block in followers:
        context_rows = index["place"][index.find(block["context"])]
        count = block["count"]
        stored_uses = block["uses"]
        for name, deltas in zip(
            _FOLLOWER_LAYOUT,
            (count - stored_uses, (count == 1) - stored_uses, count == 2, count > 2),
        ):
            np.add.at(stats[name], context_rows, deltas.astype(np.int64))
    word_rows = index["place"][index.find(grams["token_0"])]
    bigram_rows = np.flatnonzero((grams["length"] == 2) & (counts > 0))
    np.add.at(counts, word_rows[bigram_rows], 1 - uses[bigram_rows])
    # Cluster rows by last token so that the repeated tokens and their counts compress well.
    yield take(
        grams | stats | {"word_count": counts[word_rows]},
        argsort_hashes(scramble(word_rows)),
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _counts_of_counts(grams: Block) -> Block:
    """Count n-grams and sum their ``uses`` and ``count``, grouped by length, language and count (capped at 5)."""
    group_keys = {
        "length": grams["length"],
        "language": grams["language"],
        "class": np.minimum(grams["count"], 5),
    }
    shape = [values.max(initial=0) + 1 for values in group_keys.values()]
    group_ids = np.ravel_multi_index(tuple(group_keys.values()), shape)
    sums = np.zeros((3, np.prod(shape)), np.int64)
    for totals, values in zip(sums, (1, grams["uses"], grams["count"])):
        np.add.at(totals, group_ids, values)
    nonempty = np.flatnonzero(sums[0])
    return dict(
        zip(
            [*group_keys, "grams", "uses", "count"],
            [*np.unravel_index(nonempty, shape), *sums[:, nonempty]],
        )
    )


@dataclass(frozen=True)
class _SmoothingStats:
    """Corpus-wide statistics needed to compute the weights, per language.

    ``discounts`` is indexed by length, language and count. ``empty`` holds the ``_FOLLOWER_LAYOUT`` columns of the
    empty context, which all unigrams share.
    """

    order: int
    leave_one_out: bool
    ends: np.ndarray
    tokens: np.ndarray
    discounts: np.ndarray
    empty: Block

    @classmethod
    def of(
        cls, tables: list[PackedTable], encoder: NgramEncoder, leave_one_out: bool
    ) -> _SmoothingStats:
        counts = PackedTable.union(
            [table.select("length", "language", "uses", "count") for table in tables]
        )
        schema = (
            "length long, language long, class long, grams long, uses long, count long"
        )
        class_totals = (
            counts.blocks().map(_counts_of_counts).frame(schema).where("class > 0")
        )
        class_totals = class_totals.groupBy("length", "language", "class").sum(
            "grams", "uses", "count"
        )
        num_languages = len(encoder.languages) + 1
        sums = np.zeros((3, encoder.order + 1, num_languages, 6), np.int64)
        for length, language_id, count_class, *values in class_totals.collect():
            sums[:, length, language_id, count_class] = values
        histogram, stored_uses, totals = sums[0], *sums[1:].sum(axis=3)
        # Every order has as many occurrences as the unigrams. Any that are not stored belong to singleton n-grams.
        histogram[:, :, 1] += stored_uses[1] - stored_uses
        discounts = np.array(
            [
                [[0, *estimate_discounts(*row[1:5])] for row in level]
                for level in histogram.tolist()
            ]
        )
        empty_context = dict(
            zip(
                _FOLLOWER_LAYOUT,
                (
                    totals[1],
                    histogram[1, :, 1],
                    histogram[1, :, 2],
                    histogram[1, :, 3:].sum(axis=1),
                ),
            )
        )
        return cls(
            encoder.order,
            leave_one_out,
            encoder.marker(_END, np.arange(num_languages)),
            stored_uses[1],
            discounts,
            empty_context,
        )

    @property
    def uniform(self) -> np.ndarray:
        """The uniform probability over each language's vocabulary plus one unknown word."""
        return 1 / (1 + self.empty["once"] + self.empty["twice"] + self.empty["more"])

    def floors(self) -> np.ndarray:
        backoff = self.backoff(1, np.arange(len(self.tokens)), self.empty)[1]
        return np.log(self.uniform) + np.log(
            np.where(self.tokens > self.leave_one_out, backoff, 1)
        )

    def backoff(
        self, length: int, language_ids: np.ndarray, contexts: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total discount mass and its back-off weight for an unseen token.

        In leave-one-out mode, the unseen tokens are those with a count of 1.
        """
        total, n1, n2, n3_plus = (contexts[name] for name in _FOLLOWER_LAYOUT)
        d1, d2, d3_plus = (
            self.discounts[length, :, count][language_ids] for count in (1, 2, 3)
        )
        discount_mass = (
            (n1 * d1 + n2 * d2 + n3_plus * d3_plus)
            .astype(np.float32)
            .astype(np.float64)
        )
        backoff = discount_mass / np.maximum(total, 1)
        if self.leave_one_out:
            backoff = np.where(
                n1 > 0, (discount_mass - d1) / np.maximum(total - 1, 1), backoff
            )
            backoff[total == 1] = 1
        return discount_mass, backoff

    def interpolate(
        self,
        length: int,
        language_ids: np.ndarray,
        count: np.ndarray,
        contexts: Block,
        lower_order: Block,
    ) -> Block:
        """Return each n-gram's ``probability``, leave-one-out probability (``left_out``) and ``gain`` over backing off.

        ``lower_order`` holds the first two for its suffix. The suffix only loses a count if the n-gram's drops to 0.
        """
        total, (discount_mass, backoff) = contexts["total"], self.backoff(
            length, language_ids, contexts
        )
        discount, loo_discount = (
            self.discounts[length].take(4 * language_ids + n.clip(0, 3))
            for n in (count, count - 1)
        )
        probability = (
            count - discount + discount_mass * lower_order["probability"]
        ) / total
        fallback = np.where(
            count == 1, lower_order["left_out"], lower_order["probability"]
        )
        loo_numerator = (
            count
            - 1
            - loo_discount
            + (discount_mass - discount + loo_discount) * fallback
        )
        loo_probability = np.where(
            total == 1, fallback, loo_numerator / np.maximum(total - 1, 1)
        )
        gain = (
            loo_probability / lower_order["left_out"]
            if self.leave_one_out
            else probability / lower_order["probability"]
        )
        return {
            "probability": probability,
            "left_out": loo_probability,
            "gain": gain / backoff,
        }

    def unigrams(self, language_ids: np.ndarray, count: np.ndarray) -> Block:
        uniform = dict.fromkeys(("probability", "left_out"), self.uniform[language_ids])
        return self.interpolate(
            1, language_ids, count, take(self.empty, language_ids), uniform
        )


def _interpolate_entries(
    smoothing: _SmoothingStats,
    contexts: Block,
    shorter: Block,
    longest: Iterator[Block],
) -> Iterator[Block]:
    """Interpolate from unigrams up. An entry's weight is its log gain plus its log back-off weight as a context."""
    contexts, order = SortedHashes(pa.table(contexts)), smoothing.order

    def estimate_probabilities(
        grams: Block, length: int, suffixes: SortedHashes | None
    ) -> Block:
        tokens = tokens_of(grams)[-length:]
        if length > 2:
            lower_order = suffixes.records(suffix_keys(tokens[1:])[-1])
        else:
            lower_order = smoothing.unigrams(grams["language"], grams["word_count"])
        if length == 1:
            return lower_order
        follower_stats = contexts.records(suffix_keys(tokens[:-1])[-1])
        return smoothing.interpolate(
            length, grams["language"], grams["count"], follower_stats, lower_order
        )

    def build_entries(grams: Block, weights: np.ndarray) -> Block:
        keys = key_of(grams)
        return take(
            {"key": keys, "uses": grams["uses"], "weight": weights}, np.argsort(keys)
        )

    suffixes = None
    for length in range(1, shorter["length"].max(initial=0) + 1):
        grams = take(shorter, shorter["length"] == length)
        weights, is_predicted = np.zeros(size_of(grams)), grams["count"] > 0
        estimates = estimate_probabilities(take(grams, is_predicted), length, suffixes)
        weights[is_predicted] = np.log(estimates.pop("gain"))
        if length < order:
            backoff = smoothing.backoff(length + 1, grams["language"], grams)[1]
            weights += np.log(
                np.where(
                    grams["token_0"] == smoothing.ends[grams["language"]], 1, backoff
                )
            )
        suffixes = SortedHashes(
            pa.table(estimates | {"key": key_of(grams)[is_predicted]})
        )
        yield build_entries(grams, weights)
    for grams in filter(size_of, longest):
        yield build_entries(
            grams, np.log(estimate_probabilities(grams, order, suffixes)["gain"])
        )
