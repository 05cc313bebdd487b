"""A hidden Markov language model, trained with distributed Baum-Welch and scored with the scaled forward algorithm.

A text is tokenized into ASCII-lowercased words plus an end token. States emit frequent words directly. A rare word is
emitted as a class derived from its last two bytes, then drawn from that class by its discounted count. The discount
mass is spread over the class's unseen words, which are assumed to be twice as many as its seen words. This bounds the
emission table while keeping every word's exact count, and makes an unseen word less likely than any seen word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import concat_ranges, scramble, segment_sums
from taktline.llm.hash_tables import (
    NUM_TAGS,
    SortedHashes,
    SplitTable,
    count_keys,
    tag_hashes,
)
from taktline.llm.markov import HmmParameters
from taktline.llm.tasks import (
    Columns,
    derive_columns,
    map_batches,
    named,
    settle,
    sanitize_text,
)
from taktline.llm.words import packed, split_words, unpack_segments

# Symbol IDs are 16-bit. The classes come first, with 0 for the end token, followed by the frequent words.
_END_KEY = 0
_MAX_WORDS = 2**16 - NUM_TAGS
_DISCOUNT = 0.5
_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_TRAINING_BATCH_BYTES = 2**19
# The forward pass takes one step per token of a batch's longest text, so larger batches need fewer steps overall.
_SCORING_BATCH_BYTES = 6 * 2**20


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token, tagged with its class, and the offsets of the texts."""
    words = split_words(pc.ascii_lower(texts))
    suffixes = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64) * 256
        + words.data[words.ends - 1]
    )
    keys = tag_hashes(words.hashes(), 1 + scramble(suffixes) % (NUM_TAGS - 1))
    return np.insert(keys, words.offsets[1:], _END_KEY), words.offsets + np.arange(
        len(words.offsets)
    )


class EmissionVocabulary:
    """Emission symbols, built from the frequent words and each class's total (``count``) and distinct (``kinds``) rare words."""

    def __init__(self, frequent_words: pa.Table, classes: pa.Table):
        self._words = SortedHashes(frequent_words)
        counts, distinct_counts = (
            np.bincount(classes["tag"], classes[name], NUM_TAGS)
            for name in ("count", "kinds")
        )
        self.counts = np.concatenate((counts, self._words["count"][:-1]))
        self.distinct_tokens = int(distinct_counts.sum()) + len(frequent_words)
        self.unknown_counts = (_DISCOUNT * distinct_counts + 1) / (
            2 * distinct_counts + 4
        )
        self.unknown_log10 = np.zeros(len(self.counts))
        self.unknown_log10[1:NUM_TAGS] = np.log10(self.unknown_counts / (counts + 1))[
            1:
        ]

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = self._words.find(keys)
        return np.where(
            indices < len(self._words), NUM_TAGS + indices, keys % NUM_TAGS
        ).astype(np.uint16)


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A trained model. ``entries`` holds each training token's baseline and in-class log10 gain over an unknown token."""

    symbols: EmissionVocabulary
    markov: HmmParameters
    entries: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        num_states: int = 12,
        iterations: int = 6,
        min_count: int = 10,
        segment_tokens: int = 512,
        seed: int = 0,
    ) -> MarkovLanguageModel:
        """Train on every token of every ``text`` in each iteration. Duplicate rows are counted.

        A word is frequent if it has at least ``min_count`` occurrences and a relative frequency of at least 1 / 65,280.
        For training, long texts are split into segments of ``segment_tokens`` to bound task memory. If ``docs`` is
        empty, all classes are equally likely.
        """
        texts = docs.select(sanitize_text())
        counts = settle(
            count_keys(texts, lambda batch: token_keys(batch)[0])
        ).withColumn("tag", F.pmod("key", NUM_TAGS))
        threshold = max(
            min_count,
            math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / _MAX_WORDS),
        )
        is_frequent = F.expr(f"count >= {threshold} AND tag > 0")
        classes = (
            counts.where(~is_frequent)
            .groupBy("tag")
            .agg(F.sum("count").alias("count"), F.count("*").alias("kinds"))
        )
        vocab = EmissionVocabulary(
            counts.where(is_frequent).select("key", "count").toArrow(),
            classes.toArrow(),
        )

        vocab_bc = docs.sparkSession.sparkContext.broadcast(vocab)

        def encode(batch: pa.Array) -> Columns:
            keys, offsets = token_keys(batch)
            return [packed(vocab_bc.value.of(keys), offsets)]

        sequences = settle(
            derive_columns(texts, [], ["text"], encode, "symbols binary")
        )
        frequencies = (vocab.counts + 1) / (vocab.counts + 1).sum()
        hmm = HmmParameters.around(frequencies, num_states, seed)
        for _ in range(iterations):
            initial, transitions, emissions = _expected_counts(
                sequences, hmm, segment_tokens
            )
            hmm = HmmParameters(
                initial + 1,
                transitions + 1,
                emissions + len(frequencies) * frequencies[:, None],
            ).normalized()

        unknown_count = F.lit(vocab.unknown_counts)[F.col("tag")]
        is_rare = ~is_frequent & (F.col("tag") > 0)
        in_class_gain = F.when(
            is_rare, F.log10((F.col("count") - _DISCOUNT) / unknown_count)
        ).otherwise(0.0)
        gains = (
            F.expr("log10(2 * count + 1) AS _base"),
            in_class_gain.alias("_in_class"),
            F.expr("1Y AS _known"),
        )
        return cls(
            vocab, hmm, counts.select("key", F.col("count").alias("uses"), *gains)
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        broadcast_words: int = 2**20,
    ) -> DataFrame:
        """Score each ``text`` in full, returning one row per input row. A null or empty text is just the end token.

        The output has the ``keep`` columns, then ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing) and ``score`` (log10 probability
        under this model). These replace any ``keep`` columns of the same name. ``broadcast_words`` limits how much of
        the vocabulary is broadcast and does not affect the results.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast((self.symbols, self.markov))

        def score_batch(batch: pa.Array):
            (vocab, hmm), (keys, offsets) = model_bc.value, token_keys(batch)
            symbols = vocab.of(keys)
            unknown_scores = segment_sums(vocab.unknown_log10[symbols], offsets)
            return (
                [
                    np.diff(offsets),
                    hmm.log10_likelihoods(symbols, offsets) + unknown_scores,
                ],
                keys,
                offsets,
            )

        passthrough_cols = (named(name) for name in keep if name not in _SCORE_COLUMNS)
        inputs = docs.select(
            F.struct(*passthrough_cols).alias("_kept"), sanitize_text()
        )
        lookup = SplitTable(self.entries, broadcast_words)
        sums = lookup.totals(
            inputs,
            ["_kept"],
            ["text"],
            score_batch,
            "n_tokens long, _score double",
            _SCORING_BATCH_BYTES,
        )
        train_tokens = int(self.symbols.counts.sum())
        unseen_log10 = math.log10(
            0.5 / (train_tokens + 0.5 * (self.symbols.distinct_tokens + 1))
        )
        return sums.select(
            "_kept.*",
            "n_tokens",
            F.col("_known").cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("n_tokens") * unseen_log10 + F.col("_base")).alias("base_score"),
            F.expr("_score + _in_class AS score"),
        )


def _expected_counts(
    sequences: DataFrame, hmm: HmmParameters, segment_tokens: int
) -> HmmParameters:
    """Run a distributed E-step: accumulate expected counts in each task, then sum the partial tables by row."""
    hmm_bc = sequences.sparkSession.sparkContext.broadcast(hmm)
    num_states = len(hmm.initial)
    shape = (1 + num_states + len(hmm.emissions), num_states)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            for symbols, offsets in _iter_segment_batches(
                *unpack_segments(batch["symbols"], np.uint16), segment_tokens
            ):
                sums += np.vstack(hmm_bc.value.expected_counts(symbols, offsets))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, *sums[nonzero_rows].T

    state_cols = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["row long", *(f"{name} double" for name in state_cols)])
    table = (
        map_batches(sequences, aggregate_partition, schema, _TRAINING_BATCH_BYTES)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
    )
    hmm_bc.unpersist()
    sums = np.zeros(shape)
    sums[table["row"].to_numpy()] = np.column_stack(table.columns[1:])
    return HmmParameters(sums[0], sums[1 : 1 + num_states], sums[1 + num_states :])


def _iter_segment_batches(
    symbols: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sequences into segments of at most ``max_length`` symbols and yield them in batches of bounded size."""
    num_segments = -(-np.diff(offsets) // max_length)
    segment_offsets = np.append(
        np.repeat(offsets[:-1], num_segments)
        + concat_ranges(0, num_segments) * max_length,
        len(symbols),
    )
    batch_bounds = np.unique(
        np.searchsorted(
            segment_offsets,
            [*range(0, len(symbols), _TRAINING_BATCH_BYTES // 2), len(symbols)],
        )
    )
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        yield symbols[segment_offsets[start] : segment_offsets[stop]], segment_offsets[
            start : stop + 1
        ] - segment_offsets[start]
