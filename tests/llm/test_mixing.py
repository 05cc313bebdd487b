import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taktline.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.corpus import documents, table, with_conflicting_columns
from tests.support import frame, rows_of


def least_count(probability: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 16000, 10, 30)) AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf_across_means(spark):
    cases = [
        (uniform, mean)
        for uniform in (1e-9, 0.2, 0.5, 0.97, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    counts = frame(spark, cases, "uniform double, mean double").select(
        "*", poisson_quantile(F.col("uniform"), F.col("mean"))
    )
    assert rows_of(counts) == sorted((*case, least_count(*case)) for case in cases)


def test_sources_match_target_weights_and_are_interleaved(skewed, like_a_cluster):
    rows = mix_sources(
        skewed, {"web": 2, "books": 5, None: 3, "absent": 90}, epochs=2
    ).collect()
    chars_by_source = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 112_000, "books": 280_000, None: 168_000}, rel=0.04
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert len({row.source for row in rows[:50]}) == 3
    assert sum(prev.doc_id == curr.doc_id for prev, curr in zip(rows, rows[1:])) < 15


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    baseline = mix_sources(skewed).select("doc_id", "copy").collect()
    assert (
        baseline
        == mix_sources(skewed.repartition(5)).select("doc_id", "copy").collect()
    )
    assert baseline != mix_sources(skewed, seed=1).select("doc_id", "copy").collect()


def test_default_weights_scale_with_sqrt_of_source_size(spark):
    rows = [
        (1, "x" * 900, None, "a"),
        (2, "é" * 100, None, None),
        (3, None, None, "blank"),
    ]
    assert rows_of(source_rates(table(spark, rows))) == [
        (None, 1, 100, 0.25, 2.5),
        ("a", 1, 900, 0.75, pytest.approx(750 / 900)),
        ("blank", 1, 0, 0.0, 0.0),
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "no id", None, None),
        (1, None, None, None),
        (2, "twice", "xx", None),
        (2, "twice", "xx", None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed_df, annotated_df = (
        mix_sources(docs, epochs=30, annotate=annotate) for annotate in (False, True)
    )
    assert mixed_df.columns == docs.columns
    assert set(rows_of(mixed_df)) == set(rows_of(docs))
    assert set(
        Counter(rows_of(annotated_df.where("doc_id = 2"), "copy", "rate")).values()
    ) == {2}


def test_handles_empty_mix_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(documents(spark, ["text"]), {"another": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, ["text"]), {"web": -1})
