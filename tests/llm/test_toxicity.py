import math
from collections import defaultdict

import numpy as np
import pytest

from taktline.llm.queries import read_table, toxicity_model, toxicity_scores
from taktline.llm.toxicity import Ftrl, ToxicityModel, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import frame, rows_of

LABELS_DDL = "doc_id bigint, toxic int"


def make_labeled_comments(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs.

    Toxic texts contain an invented insult or the skip-gram "go _ away". Clean texts contain
    the same two harmless words, reversed and further apart.
    """
    language, rows = SyntheticLanguage(seed=seed), []
    for i in range(count):
        toxic_phrase = f"go {language.text(1)} away"
        clean_phrase = f"away {language.text(3)} go"
        phrase = ["Grobnik!", toxic_phrase, clean_phrase, clean_phrase][i % 4]
        rows.append((f"{language.text(6)} {phrase} {language.text(6)}", int(i % 4 < 2)))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = zip(*make_labeled_comments(3000, seed=1))
    labels_df = frame(
        spark, [*enumerate(labels), (0, 0), (1, None), (None, 1), (9999, 1)], LABELS_DDL
    )
    return ToxicityModel.train(
        with_conflicting_columns(documents(spark, texts)),
        labels_df,
        TrainingConfig(shard_examples=1000),
    )


def test_ftrl_matches_published_update_rule():
    config = TrainingConfig(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    rng = np.random.default_rng(0)
    learner = Ftrl(config)
    z = defaultdict(float)
    n = defaultdict(float)

    def weight(i: int) -> float:
        shrunk = z[i] - math.copysign(config.l1, z[i])
        return (
            0
            if abs(z[i]) <= config.l1
            else -shrunk / ((config.beta + math.sqrt(n[i])) / config.alpha + config.l2)
        )

    for _ in range(200):
        coordinates = rng.choice(40, 4, replace=False)
        values = rng.random(4, np.float32)
        label = bool(coordinates.min() < 5)
        learner.learn(coordinates, values, label)
        example = {**dict(zip(coordinates.tolist(), values.tolist())), 2**24: 4.0}
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in example.items()))) - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha * weight(i)
            n[i] += (error * x) ** 2
    assert dict(zip(*learner.weights())) == pytest.approx(
        {i: weight(i) for i in z if weight(i)}, abs=1e-4
    )


def test_sparse_model_classifies_unseen_comments(spark, model):
    texts, labels = zip(*make_labeled_comments(400, seed=2))
    scores = rows_of(model.score(documents(spark, texts)))
    assert sum((score >= 0.5) == labels[doc_id] for doc_id, score in scores) >= 396
    assert len(model.weights) < 1000


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    toxic_suffix_text = SyntheticLanguage().text(150) + " grobnik" * 3
    rows = [
        (None, text, None, None)
        for text in [*EDGE_CASE_TEXTS, "one", toxic_suffix_text]
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    scores = dict(model.score(docs_df, keep=["text", "score"]).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "text") == [
        row for row in rows_of(docs_df, "text") if scores[row[0]] < 0.5
    ]
    assert scores[toxic_suffix_text] > 0.9


def test_detects_toxicity_at_fixed_density_regardless_of_length(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    labeled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    clean_rows = rows_of(
        labeled_df.where("toxic = 0 AND quality = 1 AND lang = 'en'"), "doc_id", "text"
    )
    clean_words = " ".join(text for _, text in clean_rows).split()
    texts = []
    # Synthetic toxic text: every 60th word is an insult, matching the density in the labeled documents.
    toxic_words = ["idiot", "moron", "clown"]
    for length in (2_000, 20_000, 300_000):
        texts.append(" ".join(clean_words[:length]))
        texts.append(
            " ".join(
                clean_words[n] if n % 60 else toxic_words[n // 60 % 3]
                for n in range(length)
            )
        )
    _, scores = zip(
        *rows_of(toxicity_model(spark, data_dir).score(documents(spark, texts)))
    )
    assert [score >= 0.5 for score in scores] == [False, True] * 3, scores


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts, labels = zip(*make_labeled_comments(600, seed=3))
    docs_df = documents(spark, texts)
    labels_df = frame(spark, enumerate(labels), LABELS_DDL)
    config = TrainingConfig(max_examples=1, l1=0)
    weights, repartitioned_weights = (
        ToxicityModel.train(df, labels_df, config).weights
        for df in (docs_df, docs_df.repartition(7))
    )
    assert weights.sort_by("coordinate") == repartitioned_weights.sort_by("coordinate")
    assert 0 < len(weights) <= 4 * 17 + 1


def test_model_trained_without_labels_scores_zero(spark):
    model = ToxicityModel.train(
        documents(spark, ["text"]), frame(spark, [], LABELS_DDL)
    )
    assert rows_of(model.score(documents(spark, ["text", None]))) == [
        (0, 0.0),
        (1, 0.0),
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.85
