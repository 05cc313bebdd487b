import math
from collections import Counter, defaultdict
from copy import copy
from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taktline.llm import tasks
from taktline.llm.kneser_ney import KneserNey, estimate_discounts
from taktline.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    text_counts,
)
from taktline.llm.queries import quality_verdicts, read_table
from taktline.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney. Each distinct word has its own token."""

    def __init__(self, texts: list[str]):
        self.tokens = {*" ".join(texts).split(), "</s>", "<unk>"}
        self.recount(Counter(ngram for text in texts for ngram in self.grams(text)))
        counts_of_counts = {
            order: [list(counts.values()).count(k) for k in (1, 2, 3, 4)]
            for order, counts in self.counts.items()
        }
        self.discounts = {
            order: [0, *estimate_discounts(*counts_of_counts[order])]
            for order in counts_of_counts
        }

    def recount(self, trigram_counts: Counter) -> None:
        self.counts, self.followers = {3: trigram_counts}, defaultdict(list)
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        for ngram, count in chain(*(counts.items() for counts in self.counts.values())):
            self.followers[ngram[:-1]].append(count)

    def grams(self, text: str) -> list[tuple]:
        tokens = ["<s>", "<s>", *text.split(), "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.tokens)
        )
        count = self.counts[len(ngram)][ngram]
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(next_count, 3)] for next_count in next_counts)
        return (
            (count - discounts[min(count, 3)] + discount_mass * backoff_prob)
            / sum(next_counts)
            if next_counts
            else backoff_prob
        )

    def without_itself(self, ngram: tuple) -> float:
        leave_one_out_model = copy(self)
        leave_one_out_model.recount(self.counts[3] - Counter([ngram]))
        return leave_one_out_model.probability(ngram)

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


@given(st.lists(st.none() | st.text("aé# \n\r", max_size=50), max_size=5))
def test_text_counts_match_reference(texts):
    words = split_words(batch := pa.array(texts, pa.string()))
    assert list(zip(*text_counts(batch, words, words.hashes()))) == list(
        map(plain_counts, texts)
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 1, 90, 1)
        == estimate_discounts(5, 0, 0, 0)
        == [0.5, 1.0, 1.5]
    )


def test_perplexities_match_reference_across_broadcast_sizes(spark, like_a_cluster):
    languages = {
        "xx": SyntheticLanguage(),
        None: SyntheticLanguage("ba de fi go hu", seed=1),
    }
    texts = {
        lang: [language.text(length) for length in range(0, 120, 2)]
        for lang, language in languages.items()
    }
    rows = [(0, text, lang, None) for lang in texts for text in texts[lang]]
    model = KneserNey.train(table(spark, rows))

    rows += [
        (0, language.text(40), lang, None)
        for lang in languages
        for language in languages.values()
    ]
    docs = table(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    references = {lang: ReferenceKneserNeyModel(texts[lang]) for lang in texts}
    expected = [references[lang].perplexity(text) for _, text, lang, _ in rows]
    for size in (100, 2**20):
        actual = rows_of(
            assess_quality(docs, QualityRules(broadcast_ngrams=size), model),
            "doc_id",
            "perplexity",
        )
        assert [perplexity for _, perplexity in actual] == pytest.approx(
            expected, rel=1e-5
        )


def test_leave_one_out_matches_recounting_without_each_token(spark):
    language = SyntheticLanguage()
    texts = [language.text(30) for _ in range(20)]
    reference = ReferenceKneserNeyModel(texts)
    expected = [
        math.exp(
            -np.log(
                [reference.without_itself(ngram) for ngram in reference.grams(text)]
            ).mean()
        )
        for text in texts
    ]
    actual = rows_of(assess_quality(documents(spark, texts)), "doc_id", "perplexity")
    assert [perplexity for _, perplexity in actual] == pytest.approx(expected, rel=1e-5)


def test_singleton_ngrams_are_counted_but_not_materialized(spark, monkeypatch):
    def settle_spy(df, path=None):
        materialized_df = original_settle(df, path)
        row_counts.append(materialized_df.count())
        return materialized_df

    language = SyntheticLanguage()
    row_counts = []
    original_settle = tasks.settle
    # Sample uniformly from a 40-word vocabulary so that nearly every trigram is unique.
    texts = [
        " ".join(language.random.choices(language.words[:40], k=100)) for _ in range(60)
    ]
    monkeypatch.setattr(tasks, "settle", settle_spy)
    KneserNey.train(documents(spark, texts), leave_one_out=True)
    assert max(row_counts) < len(ReferenceKneserNeyModel(texts).counts[3]) / 2


def test_sharded_and_batched_counting_preserves_perplexities(spark, monkeypatch):
    monkeypatch.setattr("taktline.llm.kneser_ney._TOKENS_PER_SHARE", 250)
    monkeypatch.setattr("taktline.llm.ngram_counts._GRAMS_AT_ONCE", 20)
    language = SyntheticLanguage()
    texts = [language.text(30) for _ in range(18)]
    texts += [texts[0], "", ""]
    reference = ReferenceKneserNeyModel(texts)
    expected = [
        math.exp(
            -np.log(
                [reference.without_itself(ngram) for ngram in reference.grams(text)]
            ).mean()
        )
        for text in texts
    ]
    actual = rows_of(
        assess_quality(documents(spark, texts), QualityRules(broadcast_ngrams=20)),
        "doc_id",
        "perplexity",
    )
    assert [perplexity for _, perplexity in actual] == pytest.approx(expected, rel=1e-5)


def test_model_uses_under_8_bytes_per_entry_on_disk(spark):
    language = SyntheticLanguage()
    # Sample uniformly from a 100-word vocabulary and train on each text twice, so every trigram needs an entry.
    texts = [
        " ".join(language.random.choices(language.words[:100], k=500))
        for _ in range(400)
    ]
    num_entries = sum(map(len, ReferenceKneserNeyModel(texts).counts.values()))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    KneserNey.train(documents(spark, texts * 2), leave_one_out=True)
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
        )
        < 8 * num_entries
    )


def test_perplexities_match_reference_when_vocabulary_exceeds_short_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr("taktline.llm.kneser_ney.SHORT_TOKENS", 20)
    language = SyntheticLanguage()
    texts = [language.text(60) for _ in range(40)]
    docs = documents(spark, texts)
    actual = rows_of(
        assess_quality(docs, model=KneserNey.train(docs)), "doc_id", "perplexity"
    )
    expected = list(map(ReferenceKneserNeyModel(texts).perplexity, texts))
    assert [perplexity for _, perplexity in actual] == pytest.approx(expected, rel=1e-5)


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    varied = SyntheticLanguage()
    formulaic = SyntheticLanguage("ba de fi go hu", seed=1)
    phrases = [
        " ".join(formulaic.words[start : start + 8]) for start in range(0, 160, 8)
    ]
    rows = [(n, varied.text(120), "free", "prose") for n in range(200)]
    rows += [
        (200 + n, " ".join(formulaic.random.sample(phrases, 10)), "rigid", "prose")
        for n in range(200)
    ]
    # Synthetic low-quality texts: shuffled words, symbol-heavy words, and a few words repeated many times.
    rows.append(
        (
            400,
            " ".join(formulaic.random.sample(formulaic.words[:160], 80)),
            "rigid",
            "scrambled",
        )
    )
    rows += [
        (401 + n, " ".join(f"{word}$$$" for word in varied.draw(80)), "free", "symbols")
        for n in range(5)
    ]
    rows.append(
        (406, " ".join(varied.random.choices(varied.words[:9], k=80)), "free", "loop")
    )
    docs = table(
        spark, rows + [(500 + n, rows[0][1], "free", "prose") for n in range(30)]
    )
    model = KneserNey.train(docs, leave_one_out=True)
    rejected_df = assess_quality(docs, model=model).where("NOT kept")
    bound_checks = "perplexity < min_perplexity", "perplexity > max_perplexity"
    scrambled, *symbol_heavy, repetitive = rows_of(
        rejected_df.selectExpr("doc_id", "base_failed", *bound_checks)
    )
    assert (scrambled, repetitive) == (
        (400, False, False, True),
        (406, False, True, False),
    )
    assert [row[:3] for row in symbol_heavy] == [
        (401 + n, False, False) for n in range(5)
    ]
    relaxed_df = drop_low_quality(docs, QualityRules(bands={"rigid": (0, 1e9)}), model)
    assert Counter(rows_of(relaxed_df, "source")) == {
        ("prose",): 430,
        ("scrambled",): 1,
    }


def test_noise_increases_perplexity_until_document_is_rejected(spark):
    language = SyntheticLanguage()
    clean_texts = [language.text(200) for _ in range(300)]
    # Simulate corruption by replacing an increasing number of words with random letters.
    noise = [
        ["".join(language.random.choices(ascii_lowercase, k=7)) for _ in range(n)]
        for n in (0, 60, 100, 140)
    ]
    texts = [" ".join(garbled + language.draw(200 - len(garbled))) for garbled in noise]
    quality_df = assess_quality(documents(spark, texts + clean_texts))
    _, perplexities, kept = zip(*rows_of(quality_df, "doc_id", "perplexity", "kept"))
    assert perplexities[0] < perplexities[1] < perplexities[2] < perplexities[3]
    assert kept[0] and not kept[3] and all(kept[4:])


def test_drops_tabular_text_even_when_common_in_training_data(spark):
    language = SyntheticLanguage()
    # The synthetic low-quality texts are pipe-delimited words.
    texts = [language.text(150) for _ in range(60)] + [
        " | ".join(language.draw(150)) for _ in range(30)
    ]
    assert rows_of(drop_low_quality(documents(spark, texts)), "doc_id") == [
        (n,) for n in range(60)
    ]


@pytest.mark.parametrize("edits", [0, 3], ids=["exact", "near"])
def test_heavy_duplication_does_not_skew_perplexity_bounds(spark, edits):
    small = SyntheticLanguage()
    large = SyntheticLanguage("ba de fi go hu", seed=1)
    original = small.text(150)
    texts = [(small.text(150), "small") for _ in range(50)] + [
        (large.text(150), "large") for _ in range(250)
    ]
    texts += [(small.edited(original, edits), "small") for _ in range(150)]
    docs = table(
        spark, [(doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(texts)]
    )
    assert Counter(rows_of(drop_low_quality(docs), "lang")) == {
        ("small",): 200,
        ("large",): 250,
    }


def test_fits_separate_models_and_bounds_for_hundreds_of_languages(spark):
    language = SyntheticLanguage()
    texts = [language.text(60) for _ in range(300)]
    docs = table(
        spark,
        [(doc_id, text, f"lang{doc_id}", None) for doc_id, text in enumerate(texts)],
    )
    quality_df = assess_quality(docs, model=KneserNey.train(docs))
    actual = rows_of(
        quality_df.selectExpr(
            "doc_id", "perplexity", "sqrt(min_perplexity * max_perplexity)"
        )
    )
    _, perplexities, band_centers = zip(*actual)
    assert perplexities == pytest.approx(
        [ReferenceKneserNeyModel([text]).perplexity(text) for text in texts], rel=1e-5
    )
    assert band_centers == pytest.approx(perplexities, rel=1e-3)


def test_edge_case_rows_are_assessed_individually(spark, like_a_cluster):
    prose = SyntheticLanguage().text(90)
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    valid_rows = [
        (None, prose, "xx", None),
        (3, prose, "xx", None),
        (3, prose, "xx", None),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, *valid_rows, (None, "short", "xx", None)])
    )
    model = KneserNey.train(docs)
    expected_counts = sorted(
        plain_counts(text) for text in [*EDGE_CASE_TEXTS, prose, prose, prose, "short"]
    )
    assert rows_of(assess_quality(docs, model=model), *COUNT_COLUMNS) == expected_counts
    filtered_df = drop_low_quality(docs, model=model)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "text", "lang", "source") == valid_rows


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_job_agrees_with_quality_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    labeled_df = (
        quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
