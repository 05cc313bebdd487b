"""Toxicity classification by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-coordinate learning rates, and L1 regularization keeps a weight at exactly
zero until its accumulated gradient is large enough. Only a few thousand of the 16 million coordinates need to be
broadcast. The labelled sample is partitioned into shards, each is fitted in one task, and Spark averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from taktline.llm.hash_tables import SortedHashes
from taktline.llm.tasks import (
    Columns,
    make_array_udf,
    map_batches,
    named,
    settle,
    sanitize_text,
)
from taktline.llm.words import (
    distinct_per_text,
    is_ascii_letter_or_digit,
    spans_where,
    text_bytes,
    hash_windows,
)

# Relative word positions for unigrams, bigrams and 1-skip bigrams.
NGRAM_POSITIONS = ((0,), (0, 1), (0, 2))
# Prefix length for approximate stemming, so that inflected forms of a word share a feature.
_STEM_BYTES = 6
# Down-weight bigrams: they are so numerous that the model would otherwise overfit.
_PAIR_WEIGHT = 0.25
_FULL_WEIGHT_WORDS = 100
_COORDINATE_BITS = 24
_BIAS_COORDINATE = 2**_COORDINATE_BITS
# A large bias feature learns the mostly non-toxic prior before common words do, so out-of-vocabulary text scores low.
_BIAS_VALUE = np.float32(4)
# Features use about 50 times as much memory as the input text.
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses the full text of up to ``max_examples`` labelled documents, sampled by id hash."""

    max_examples: int = 40_000
    shard_examples: int = 7_000
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 2.0
    l2: float = 0.01


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct feature coordinates, their values and the row offsets. Bigrams use odd coordinates.

    Values scale with the square root of the feature count and inversely with the square root of the text length, so
    one occurrence contributes less in a long text than in a short one, while equal densities contribute equally.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    words = spans_where(is_ascii_letter_or_digit(data) | (data > 0x7F), data, bounds)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    hashes = words.hashes()
    feature_groups = [(False, combine_hashes(stems.hashes(), 1), words.offsets)]
    feature_groups += [
        (
            len(positions) > 1,
            *hash_windows(hashes + positions[-1], words.offsets, positions),
        )
        for positions in NGRAM_POSITIONS
    ]

    offsets = lengths_to_offsets(
        sum(np.diff(group_offsets) for *_, group_offsets in feature_groups)
    )
    coordinates = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    for is_bigram, keys, group_offsets in feature_groups:
        coordinates[concat_ranges(write_offsets, np.diff(group_offsets))] = (
            keys & (_BIAS_COORDINATE - 2) | is_bigram
        )
        write_offsets = write_offsets + np.diff(group_offsets)
    coordinates, counts, offsets = distinct_per_text(coordinates, offsets)
    length_scale = (
        _FULL_WEIGHT_WORDS / np.maximum(np.diff(words.offsets), _FULL_WEIGHT_WORDS)
    ).astype(np.float32)
    values = np.sqrt(
        counts.astype(np.float32) * np.repeat(length_scale, np.diff(offsets))
    )
    return (
        coordinates,
        values * np.array([1, _PAIR_WEIGHT], np.float32).take(coordinates & 1),
        offsets,
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


class Ftrl:
    """FTRL-proximal optimizer. Tracks the adjusted sum and the L2 norm of each coordinate's gradients."""

    def __init__(self, config: TrainingConfig):
        self.training = config
        self._sums, self._norms = np.zeros((2, _BIAS_COORDINATE + 1), np.float32)

    def _weights(self, sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        config = self.training
        return (np.clip(sums, -config.l1, config.l1) - sums) / (
            (config.beta + norms) / config.alpha + config.l2
        )

    def learn(self, coordinates: np.ndarray, values: np.ndarray, label: bool) -> None:
        coordinates = np.append(coordinates, _BIAS_COORDINATE)
        values = np.append(values, _BIAS_VALUE)
        sums = self._sums[coordinates]
        norms = self._norms[coordinates]
        weights = self._weights(sums, norms)
        gradient = (_logistic(weights @ values) - label) * values
        self._norms[coordinates] = new_norms = np.sqrt(
            norms * norms + gradient * gradient
        )
        self._sums[coordinates] = (
            sums + gradient - (new_norms - norms) / self.training.alpha * weights
        )

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the coordinates and values of the nonzero weights."""
        coordinates = np.flatnonzero(
            (self._sums > self.training.l1) | (self._sums < -self.training.l1)
        )
        return coordinates, self._weights(
            self._sums[coordinates], self._norms[coordinates]
        )


class ToxicityModel:
    """Toxicity classifier. ``weights`` is a persistable ``coordinate``/``weight`` table of at most 2 ** 24 + 1 rows."""

    def __init__(self, weights: pa.Table):
        self.weights = weights
        self._table = SortedHashes(weights.rename_columns({"coordinate": "key"}))

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train a model to predict ``labels.toxic`` from ``text`` alone, joining documents to labels on ``doc_id``.

        Rows with a null id or label are ignored. Duplicate ids are merged into one example that uses the
        lexicographically greatest text and is toxic if any of its labels is. With no examples, every score is 0.
        """
        sample = _sample_labelled_docs(docs, labels, config.max_examples)
        num_shards = math.ceil(sample.count() / config.shard_examples)
        if not num_shards:
            return cls(
                pa.table({"coordinate": [_BIAS_COORDINATE], "weight": [-math.inf]})
            )

        def fit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, shard in groupby(_iter_examples(batches), key=itemgetter(0)):
                optimizer = Ftrl(config)
                for _, *example in shard:
                    optimizer.learn(*example)
                yield optimizer.weights()

        examples = docs.select("doc_id", sanitize_text()).join(
            F.broadcast(sample), "doc_id"
        )
        training_rows = (
            examples.groupBy("lot", "toxic")
            .agg(F.max("text").alias("text"))
            .withColumn("shard", F.pmod("lot", num_shards))
            .repartitionById(num_shards, F.col("shard").cast("int"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(config.epochs))))
            .sortWithinPartitions("shard", "epoch", F.xxhash64("lot", "epoch"))
        )
        shard_weights = settle(
            map_batches(
                training_rows,
                fit_shards,
                "coordinate long, weight double",
                _BATCH_BYTES,
            )
        )
        return cls(
            shard_weights.groupBy("coordinate")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )

    def score_array(self, texts: pa.Array) -> np.ndarray:
        coordinates, values, offsets = extract_features(texts)
        weights = self._table["weight"][
            self._table.find(np.append(coordinates, _BIAS_COORDINATE))
        ]
        return _logistic(
            weights[-1] * _BIAS_VALUE + segment_sums(weights[:-1] * values, offsets)
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns and ``score``, the probability that its full ``text`` is toxic.

        Null or empty text is scored from the bias term alone. No shuffle is required.
        """
        return docs.select(
            *(named(name) for name in keep if name != "score"),
            self._column(docs.sparkSession),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.where(self._column(docs.sparkSession) < threshold)

    def _column(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        score_udf = make_array_udf(
            spark,
            lambda texts: broadcast_model.value.score_array(texts),
            "double",
            _BATCH_BYTES,
        )
        return score_udf(sanitize_text()).alias("score")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the labelled documents with the smallest id hashes, prefiltering on the hash to keep the sort small."""
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    candidates = settle(
        doc_labels.join(docs, "doc_id", "left_semi").withColumn(
            "lot", F.expr("xxhash64(doc_id) >>> 1")
        )
    )
    fraction = (2 * sample_size + 100) / max(candidates.count(), 1)
    return settle(
        candidates.where(F.col("lot") <= fraction * 2.0**63)
        .orderBy("lot")
        .limit(sample_size)
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    for batch in batches:
        coordinates, values, offsets = extract_features(batch["text"])
        shard_ids = batch["shard"].to_pylist()
        labels = batch["toxic"].to_pylist()
        for shard_id, is_toxic, (start, end) in zip(
            shard_ids, labels, pairwise(offsets)
        ):
            yield shard_id, coordinates[start:end], values[start:end], is_toxic
