import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from taktline.llm.queries import read_table
from taktline.llm.tasks import settle
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    SyntheticLanguage,
    unreliable,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, rows_of


def write_corpus(output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_DDL), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus: 200 clean texts, 60 toxic, 40 exact or near duplicates, then junk, in ID order."""
    language = SyntheticLanguage()
    clean = [language.text(120) for _ in range(200)]
    toxic = [
        f"{language.text(60)} you grobnik {language.text(60)} grobnik"
        for _ in range(60)
    ]
    duplicates = [language.edited(text, i % 2) for i, text in enumerate(clean[:40])]
    low_quality = [
        " | ".join(language.random.sample(language.words[2000:], 90)) for _ in range(8)
    ]
    texts = [*clean, *toxic, *duplicates, *low_quality, *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, "xx", ["web", "web", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(200 <= doc_id < 260)) for doc_id in range(0, 260, 2)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows + rows[:2], labels)


def test_each_stage_produces_expected_rows_despite_task_failures(spark, corpus_dir):
    spark.sparkContext.setLogLevel("OFF")
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    columns, ids = docs.columns, []
    for _, stage in STAGES:
        assert docs.columns == columns
        docs = settle(stage(spark, unreliable(docs), corpus_dir))
        ids.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    spark.sparkContext.setLogLevel("ERROR")

    clean_ids = list(range(200))
    duplicate_ids = list(range(260, 300))
    assert ids[0] == sorted([0, 1, *clean_ids, *range(260, 308 + len(EDGE_CASE_TEXTS))])
    assert ids[1] == sorted([0, 1, *clean_ids, *duplicate_ids])
    assert ids[2] == clean_ids
    assert set(ids[3]) < set(clean_ids) and len(set(ids[3])) < len(
        ids[3]
    ) == pytest.approx(200, abs=45)
    assert ids[4] == ids[3]
    assert rows_of(docs) == rows_of(run(spark, corpus_dir))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).isEmpty()
