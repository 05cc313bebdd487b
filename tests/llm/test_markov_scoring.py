import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from taktline.llm.markov import HmmParameters
from taktline.llm.markov_scoring import MarkovLanguageModel
from taktline.llm.queries import language_model_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def compute_expected_base_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*words_of(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_freqs = [
        [counts[token] for token in [*words_of(text, lower=True), None]]
        for text in texts
    ]
    scores = (
        sum(math.log10((count + 0.5) / smoothed_total) for count in freqs)
        for freqs in token_freqs
    )
    return [
        (len(freqs), sum(map(bool, freqs)), counts.total(), pytest.approx(s))
        for freqs, s in zip(token_freqs, scores)
    ]


def collect_base_scores(scores) -> list[tuple]:
    return [
        row[1:]
        for row in rows_of(
            scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        )
    ]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = HmmParameters(
        rng.random(3), rng.random((3, 3)), rng.random((4, 3))
    ).normalized()
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 1]]
    counts = HmmParameters(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[emission] for emission in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for param_counts, indices in zip(
                counts, (path[:1], pairwise(path), zip(symbols, path))
            ):
                for index in indices:
                    param_counts[index] += prob / likelihoods[-1]
    batch = np.concatenate(sequences), np.array([0, 1, 6, 9])
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert np.vstack(model.expected_counts(*batch)) == pytest.approx(
        np.vstack(counts), rel=1e-5
    )


def test_long_sequence_does_not_underflow():
    uniform_model = HmmParameters(
        np.ones(2), np.ones((2, 2)), np.ones((10, 2))
    ).normalized()
    assert uniform_model.log10_likelihoods(
        np.zeros(30_000, int), np.array([0, 30_000])
    ) == pytest.approx([-30_000])


def test_hmm_captures_context_that_unigrams_miss(spark):
    lang_a = SyntheticLanguage()
    lang_b = SyntheticLanguage("ba de fi go hu ja", seed=1)
    model = MarkovLanguageModel.train(
        documents(spark, [language.text(150) for language in [lang_a, lang_b] * 150])
    )
    words_a = lang_a.draw(100)
    words_b = lang_b.draw(100)
    interleaved = [word for pair in zip(words_a, words_b) for word in pair]
    # The third text is synthetic gibberish, out of vocabulary for both languages.
    texts = [
        " ".join(words)
        for words in (words_a + words_b, interleaved, [f"zq{n}" for n in range(200)])
    ]
    grouped, mixed, gibberish = sorted(model.score(documents(spark, texts)).collect())
    assert grouped.base_score == pytest.approx(mixed.base_score)
    assert (
        grouped.score > grouped.base_score + 40
        and grouped.score > mixed.score + 40
        and mixed.score > gibberish.score
    )


def test_hmm_learns_word_order(spark):
    word_classes = [
        SyntheticLanguage(syllables, seed)
        for seed, syllables in enumerate(["ba de", "fi go", "hu ja"])
    ]
    texts = [
        " ".join(word_class.text(1) for word_class in word_classes * 40)
        for _ in range(201)
    ]
    model = MarkovLanguageModel.train(documents(spark, texts[1:]))
    forwards, backwards = sorted(
        model.score(
            documents(spark, [texts[0], " ".join(texts[0].split()[::-1])])
        ).collect()
    )
    assert (
        forwards.score > forwards.base_score + 20
        and forwards.score > backwards.score + 20
    )


def test_edge_case_scores_are_independent_of_broadcast_size(spark, like_a_cluster):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "one one",
        "one one",
        SyntheticLanguage().text(2000),
    ]
    model = MarkovLanguageModel.train(
        table(spark, [(None, text, None, None) for text in train_texts]), iterations=2
    )
    texts = [*train_texts, "ONE unseen"]
    broadcast_df, split_df = (
        model.score(
            with_conflicting_columns(documents(spark, texts)), broadcast_words=n
        )
        for n in (10**6, 3)
    )
    assert (
        collect_base_scores(broadcast_df)
        == compute_expected_base_scores(train_texts, texts)
        == collect_base_scores(split_df)
    )
    scores = [score for _, score in rows_of(broadcast_df, "doc_id", "score")]
    assert scores == pytest.approx(
        [score for _, score in rows_of(split_df, "doc_id", "score")]
    )
    assert scores[0] == scores[1] and all(-math.inf < score < 0 for score in scores)


def test_handles_empty_training_set(spark):
    model = MarkovLanguageModel.train(documents(spark, []), iterations=1)
    assert model.score(documents(spark, [])).isEmpty()
    scores = model.score(documents(spark, ["two words"]))
    assert (
        collect_base_scores(scores) == [(3, 0, 0, 0.0)]
        and -math.inf < scores.first().score < 0
    )


def test_job_excludes_held_out_fold_from_training(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    scores = language_model_scores(spark, sample_dir)
    assert collect_base_scores(scores) == compute_expected_base_scores(
        train_texts, [text for _, text in rows]
    )
    num_held_out, gain = (
        scores.where("held_out")
        .selectExpr("count(*)", "sum(score - base_score)")
        .first()
    )
    assert num_held_out == len(rows) - len(train_texts) and gain > 0
