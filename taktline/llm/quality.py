"""Quality filtering with count-based heuristics and per-language n-gram perplexity bands.

Text far above its language's typical perplexity is garbled. Text far below it is highly repetitive, unless it is simply
a duplicate, which the model memorises regardless of quality. Duplicates have normal token diversity, which exempts them
from the lower bound so that one copy can reach deduplication. Where tables and symbol-heavy text are common, the model
learns them like ordinary prose, so they are detected by their symbols instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.arrays import (
    combine_hashes,
    count_true,
    offsets_to_segment_ids,
    concat_ranges,
    find_duplicate_keys,
    segment_sums,
)
from taktline.llm.hash_tables import SplitTable
from taktline.llm.kneser_ney import KneserNey
from taktline.llm.tasks import settle, sanitize_text
from taktline.llm.words import (
    Spans,
    distinct_per_text,
    spans_where,
    split_words,
    text_bytes,
    hash_windows,
)
from taktline.operators.joins import lookup

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Histogram bins per unit of log perplexity. Rounding before computing quartiles bounds the histogram's size.
_HISTOGRAM_RESOLUTION = 1000
# A language with fewer non-memorised texts than this is considered formulaic, and those texts outliers.
_MIN_REFERENCE_TEXTS = 8
# Keep batches small, as every word expands to three lookup keys.
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A language's perplexity band runs from its median divided by ``ratio`` to its median times ``ratio``. When variance
    is high, it widens to ``fence`` times the log-space distance from the median to the nearer quartile. ``bands``
    overrides the minimum and maximum perplexity for specific languages. ``broadcast_ngrams`` limits how much of the
    model is broadcast and does not affect results. At most ``max_symbol_percent`` of a text's words may start or end
    with one of the ``SYMBOLS``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    ratio: float = 6.0
    fence: float = 6.0
    bands: Mapping[str | None, tuple[float, float]] = field(default_factory=dict)
    broadcast_ngrams: int = 2**21
    max_symbol_percent: int = 25


def text_counts(texts: pa.Array, words: Spans, hashes: np.ndarray) -> list[np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text."""
    data, bounds = text_bytes(texts)
    word_chars = segment_sums(words.ends - words.starts, words.offsets) - count_true(
        (data & 0xC0) == 0x80, bounds
    )
    symbol_counts = count_true(_is_symbol(data), bounds)
    repeat_counts = _count_duplicate_lines(
        words, hashes, bounds
    ), _count_repeated_words(hashes, words.offsets)
    return [np.diff(words.offsets), word_chars, symbol_counts, *repeat_counts]


def _count_duplicate_lines(
    words: Spans, hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count duplicate lines per text. Only lines with the same words can be equal, so only their bytes are hashed."""
    lines = spans_where(words.data != ord("\n"), words.data, bounds)
    word_offsets = np.append(np.searchsorted(words.starts, lines.starts), len(hashes))
    non_blank = np.flatnonzero(np.diff(word_offsets))
    fingerprints = combine_hashes(
        segment_sums(hashes, word_offsets), offsets_to_segment_ids(lines.offsets)
    )
    candidates = non_blank[np.union1d(*find_duplicate_keys(fingerprints[non_blank]))]
    lines = Spans(
        words.data,
        lines.starts[candidates],
        lines.ends[candidates],
        np.searchsorted(candidates, lines.offsets),
    )
    return np.diff(lines.offsets) - np.diff(
        distinct_per_text(lines.hashes(), lines.offsets)[2]
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    trigrams, bounds = hash_windows(hashes, offsets, (0, 1, 2))
    repeated = np.concatenate(
        find_duplicate_keys(combine_hashes(trigrams, offsets_to_segment_ids(bounds)))
    )
    starts = concat_ranges(offsets[:-1], np.diff(bounds))[repeated]
    covered = np.zeros(len(hashes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return count_true(covered, offsets)


def _is_symbol(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for symbol in SYMBOLS:
        mask |= data == symbol
    return mask


def _count_symbol_words(words: Spans) -> np.ndarray:
    has_edge_symbol = _is_symbol(words.data.take(words.starts)) | _is_symbol(
        words.data.take(words.ends - 1)
    )
    return count_true(has_edge_symbol, words.offsets)


def _self_perplexity(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's perplexity under its own unigram distribution."""
    _, counts, bounds = distinct_per_text(tokens, offsets)
    lengths = np.diff(offsets)
    return lengths / np.exp(segment_sums(counts * np.log(counts), bounds) / lengths)


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Assess the quality of each full ``text``. If no ``model`` is given, one is trained on ``docs``.

    Returns per row: ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    non-blank lines that duplicate an earlier one; ``n_repeat_words``, words in a trigram that occurs more than once;
    ``base_failed``, set for too few words or too many repeated words; ``kept``; ``perplexity`` and its band's bounds;
    and ``variety``, the token diversity, which can satisfy the lower bound in place of the perplexity. Since a text's
    length caps its diversity, being within a factor of ``ratio`` of that length or of the median diversity also passes,
    unless the band is overridden.

    Null and empty texts have no words and fail. Null is treated as its own language, and a language's only document is
    within its band. Duplicate rows and rows with a null id are assessed like any other. Band bounds are inclusive.
    """
    return _assess(docs, rules, model).drop("digest")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all their columns."""
    low_quality = _assess(docs, rules, model).where("NOT kept")
    rejected_keys = settle(
        low_quality.select(F.struct("doc_id", "digest").alias("row"), "kept").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), F.struct("doc_id", _digest()).alias("row")
    )
    return (
        lookup(keyed_docs, rejected_keys, ["row"], "left")
        .where("kept IS NULL")
        .select("doc.*")
    )


def _digest() -> Column:
    return F.xxhash64(F.col("lang").isNull(), "lang", "text").alias("digest")


def _assess(docs: DataFrame, rules: QualityRules, model: KneserNey | None) -> DataFrame:
    metrics = settle(
        _compute_metrics(
            docs,
            model or KneserNey.train(docs, leave_one_out=True),
            rules.broadcast_ngrams,
        )
    )
    lower, upper = F.col("lower"), F.col("upper")
    min_variety = F.least(lower, F.least("usual_variety", "n_words") / rules.ratio)
    for lang, (min_perplexity, max_perplexity) in rules.bands.items():
        lower = F.when(F.col("lang").eqNullSafe(lang), float(min_perplexity)).otherwise(
            lower
        )
        upper = F.when(F.col("lang").eqNullSafe(lang), float(max_perplexity)).otherwise(
            upper
        )
        min_variety = F.when(
            F.col("lang").eqNullSafe(lang), float(min_perplexity)
        ).otherwise(min_variety)
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    is_prose = F.expr(f"100 * symbol_words <= {rules.max_symbol_percent} * n_words")
    in_band = ((F.col("perplexity") >= lower) | (F.col("variety") >= min_variety)) & (
        F.col("perplexity") <= upper
    )
    return metrics.join(
        F.broadcast(_perplexity_bands(metrics, rules)), "language", "left"
    ).select(
        *("doc_id", *COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        (~base_failed & is_prose & F.coalesce(in_band, F.lit(True))).alias("kept"),
        *(
            "perplexity",
            lower.alias("min_perplexity"),
            upper.alias("max_perplexity"),
            "variety",
            "digest",
        ),
    )


def _compute_metrics(
    docs: DataFrame, model: KneserNey, broadcast_ngrams: int
) -> DataFrame:
    reader_bc = docs.sparkSession.sparkContext.broadcast(model.reader)
    floors = model.floors

    def extract_features(langs: pa.Array, texts: pa.Array):
        words = split_words(texts)
        hashes = words.hashes()
        lang_ids = reader_bc.value.numbers(langs)
        grams, offsets = reader_bc.value.grams(hashes, words.offsets, lang_ids)
        variety = _self_perplexity(grams[-1], offsets)
        columns = [
            lang_ids,
            floors[lang_ids],
            variety,
            _count_symbol_words(words),
            *text_counts(texts, words, hashes),
        ]
        return columns, *reader_bc.value.keys(grams, offsets)

    count_fields = ", ".join(
        f"{name} long" for name in ("symbol_words", *COUNT_COLUMNS)
    )
    schema = f"language long, floor double, variety double, {count_fields}"
    rows = docs.select("doc_id", "lang", "text", _digest())
    table = SplitTable(model.weights, broadcast_ngrams, sparse=True)
    scored = table.totals(
        rows,
        ["doc_id", "lang", "digest"],
        ["lang", sanitize_text()],
        extract_features,
        schema,
        _BATCH_BYTES,
    )
    return scored.withColumn(
        "perplexity", F.expr("exp(-floor - weight / (n_words + 1))")
    ).drop("floor", "weight")


def _select_reference_texts(metrics: DataFrame) -> DataFrame:
    """Select distinct, non-blank texts that the model has not memorised, so that duplicates cannot skew a band.

    A text is memorised if the model predicts it better than its own word frequencies do, as happens for exact and near
    duplicates. If all but a few outliers are memorised, that is normal for the language and all distinct texts are used.
    """
    aggregates = (F.min(name).alias(name) for name in ("perplexity", "variety"))
    texts = metrics.where("n_words > 0").groupBy("language", "digest").agg(*aggregates)
    not_memorised = F.col("perplexity") >= F.col("variety")
    languages = texts.groupBy("language").agg(
        (F.count_if(not_memorised) < _MIN_REFERENCE_TEXTS).alias("formulaic")
    )
    return texts.join(F.broadcast(languages), "language").where(
        not_memorised | F.col("formulaic")
    )


def _perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``lower`` and ``upper`` perplexity bounds and median diversity (``usual_variety``) per language."""
    texts = settle(_select_reference_texts(metrics))
    half_width = (
        f"greatest({rules.fence} * least(q[1] - q[0], q[2] - q[1]), ln({rules.ratio}))"
    )
    bounds = f"exp(q[1] - {half_width}) AS lower", f"exp(q[1] + {half_width}) AS upper"
    median_variety = _log_quartiles(texts, "variety").selectExpr(
        "language", "exp(q[1]) AS usual_variety"
    )
    return (
        _log_quartiles(texts, "perplexity")
        .selectExpr("language", *bounds)
        .join(median_variety, "language")
    )


def _log_quartiles(texts: DataFrame, column: str) -> DataFrame:
    histogram = texts.groupBy(
        "language",
        F.expr(
            f"round({_HISTOGRAM_RESOLUTION} * ln({column})) / {_HISTOGRAM_RESOLUTION} AS value"
        ),
    ).count()
    return histogram.groupBy("language").agg(
        F.expr("percentile(value, array(0.25, 0.5, 0.75), count) AS q")
    )
