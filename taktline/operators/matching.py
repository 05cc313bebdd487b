"""Exact edit-distance similarity join between phrases and names, using only equi-joins.

A shared prefix alone does not make two words a candidate pair, and a phrase is not compared with every name that shares
a common first name. Candidate filters never produce false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.words import (
    MAX_EDIT_TENTHS,
    PREFIX_LENGTH,
    max_edit_distance,
    match_distance,
    prefix,
)
from taktline.session import materialize, spread

_PHRASE_KEY = ["entity_kind", "asked"]
_SEGMENT_KEY = ["piece", "prefix", "size", "edits", "segment"]


def _explode_segments(words: DataFrame) -> DataFrame:
    """Split a word of ``size`` characters, excluding its prefix, into ``edits + 1`` segments with one row each."""
    suffix_len = f"greatest(size - {PREFIX_LENGTH}, 0)"
    return words.selectExpr("*", "explode(sequence(0, edits)) AS segment").selectExpr(
        "*",
        f"int(segment * {suffix_len} div (edits + 1)) AS start",
        f"int((segment + 1) * {suffix_len} div (edits + 1) - segment * {suffix_len} div (edits + 1)) AS width",
    )


def _pieces(segments: DataFrame, word_col: str, start_expr: str) -> DataFrame:
    substring = F.expr(f"substr({word_col}, {PREFIX_LENGTH + 1} + {start_expr}, width)")
    return spread(
        segments.withColumns(
            {"piece": substring, "prefix": F.expr(prefix(word_col))}
        ).select(word_col, *_SEGMENT_KEY),
        *_SEGMENT_KEY,
    )


def fuzzy_match_words(
    query_words: DataFrame, vocab: DataFrame, within: int | None = None
) -> DataFrame:
    """Return matching ``(typed, known)`` pairs from two sets of distinct words, optionally capped at ``within`` edits.

    If two words are within k edits and one is split into k + 1 segments, some segment appears unchanged in the other,
    with its shift bounded by the edits on either side of it (Li, Deng, Wang and Feng 2011, "Pass-Join").
    """

    def max_edits_expr(longer_length: str) -> str:
        max_edits = max_edit_distance(longer_length)
        return max_edits if within is None else f"least({max_edits}, {within:d})"

    vocab_with_length = vocab.withColumn("size", F.length("known"))
    max_match_length = f"10 * size div {10 - MAX_EDIT_TENTHS}"
    edit_thresholds = (
        f"sequence({max_edits_expr('size')}, {max_edits_expr(max_match_length)})"
    )
    index = _explode_segments(
        vocab_with_length.selectExpr("*", f"explode({edit_thresholds}) AS edits")
    )
    target_lengths = (
        query_words.withColumn(
            "sizes", vocab_with_length.agg(F.collect_set("size")).scalar()
        )
        .selectExpr("typed", "explode(sizes) AS size")
        .selectExpr(
            "*",
            f"{max_edits_expr('greatest(size, length(typed))')} AS edits",
            "length(typed) - size AS longer",
        )
        .where("abs(longer) <= edits")
    )
    shifts = "sequence(greatest(-segment, longer - edits + segment), least(segment, longer + edits - segment))"
    probes = (
        _explode_segments(target_lengths)
        .selectExpr("*", f"explode({shifts}) AS shift")
        .where("start + shift >= 0")
    )
    candidates = _pieces(probes, "typed", "start + shift").join(
        _pieces(index, "known", "start"), _SEGMENT_KEY
    )
    return (
        candidates.where("levenshtein(typed, known, edits) >= 0")
        .select("typed", "known")
        .distinct()
    )


def _group_names_by_words(names: DataFrame) -> DataFrame:
    """Deduplicate names per entity kind, keeping their count and smallest entity id."""
    grouped = names.groupBy("entity_kind", "words")
    return grouped.agg(
        F.count("*").alias("holders"), F.min("entity_id").alias("entity_id")
    )


def _single_prefix_candidates(
    phrases: DataFrame, names: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find candidates for phrases whose words all share one prefix, such as a single first name.

    Only name words with that prefix can match, so the rest are dropped and, for example, all Annas collapse to one row.
    """
    prefixed = names.selectExpr(
        "*", f"explode(array_distinct(transform(words, w -> {prefix('w')}))) AS prefix"
    )
    index = _group_names_by_words(
        prefixed.withColumn(
            "words", F.expr(f"filter(words, w -> {prefix('w')} = prefix)")
        )
    )
    probes = phrases.join(matches.toDF("first", "low"), "first")
    return probes.join(
        index.withColumn("low", F.explode("words")), ["low", "entity_kind"]
    )


def _double_prefix_candidates(
    phrases: DataFrame, names: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find candidates for phrases with multiple prefixes by joining on two words, a highly selective key."""
    index = (
        _group_names_by_words(names)
        .withColumn("low", F.explode("words"))
        .withColumn(
            "high",
            F.expr(f"explode(filter(words, w -> {prefix('w')} > {prefix('low')}))"),
        )
    )
    probes = phrases.join(matches.toDF("first", "low"), "first").join(
        matches.toDF("last", "high"), "last"
    )
    return probes.join(index, ["low", "high", "entity_kind"])


def _find_matches(
    phrases: DataFrame, names: DataFrame, within: int | None = None
) -> DataFrame:
    """Find candidates by a phrase's first and last word, up to ``within`` edits each, then verify all its words."""
    queries = spread(phrases.where("size(asked) > 0"), "asked").selectExpr(
        "*", "get(asked, 0) AS first", "try_element_at(asked, -1) AS last"
    )
    query_words = spread(
        queries.selectExpr("explode(array(first, last)) AS typed").distinct()
    )
    vocab = spread(names.selectExpr("explode(words) AS known").distinct())
    matches = materialize(fuzzy_match_words(query_words, vocab, within))

    same_prefix = F.expr(f"{prefix('first')} = {prefix('last')}")
    candidate_cols = [*_PHRASE_KEY, "words", "holders", "entity_id"]
    single_prefix_df = _single_prefix_candidates(
        queries.where(same_prefix), names, matches
    ).select(*candidate_cols)
    double_prefix_df = _double_prefix_candidates(
        queries.where(~same_prefix), names, matches
    ).select(*candidate_cols)
    min_distance = (
        f"array_min(transform(words, word -> {match_distance('typed', 'word')}))"
    )
    return (
        spread(single_prefix_df.union(double_prefix_df), "asked", "words")
        .distinct()
        .groupBy(
            *_PHRASE_KEY,
            F.expr(
                f"aggregate(asked, 0, (total, typed) -> total + {min_distance}) AS distance"
            ),
        )
        .agg(
            F.sum("holders").alias("candidates"), F.min("entity_id").alias("entity_id")
        )
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.expr(
                "min_by(struct(distance, candidates, entity_id), distance) AS nearest"
            )
        )
        .where("nearest IS NOT NULL")
        .select(*_PHRASE_KEY, "nearest.*")
    )


def find_nearest_names(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """Return each matched phrase's minimum ``distance``, the number of tied ``candidates`` and their smallest id.

    ``phrases`` has distinct ``(entity_kind, asked)`` and ``names`` has ``(entity_kind, entity_id, words)``, with
    ``asked`` and ``words`` as sorted arrays. A name of the same kind matches if every word in ``asked`` matches one of
    its words. The distance is the sum of each query word's distance to its closest match.
    """
    # A one-edit search finds every name at distance 0 or 1. Only the remaining phrases need the full search.
    names = spread(names, "entity_id")
    close_matches = materialize(
        _find_matches(phrases, names, within=1).where("distance <= 1")
    )
    return close_matches.union(
        _find_matches(phrases.join(close_matches, _PHRASE_KEY, "left_anti"), names)
    )
