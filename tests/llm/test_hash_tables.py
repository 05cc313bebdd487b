import numpy as np

from taktline.llm import tasks
from taktline.llm.arrays import scramble
from taktline.llm.hash_tables import SplitTable
from tests.support import frame, rows_of


def test_sparse_table_finds_all_keys_and_prefilters_most_absent_keys(
    spark, monkeypatch
):
    def generate_keys(ids):
        numbers = (100 * ids.to_numpy()[:, None] + np.arange(100)).ravel()
        return [ids], scramble(numbers), 100 * np.arange(len(ids) + 1)

    def settle_spy(df, path=None):
        materialized_df = original_settle(df, path)
        if "_missed" in materialized_df.columns:
            miss_counts.append(materialized_df.selectExpr("explode(_missed)").count())
        return materialized_df

    miss_counts, original_settle = [], tasks.settle
    monkeypatch.setattr(tasks, "settle", settle_spy)
    present_keys = scramble(np.arange(0, 3000, 10)).tolist()
    entries = frame(
        spark,
        [(key, 1, 0.5) for key in present_keys],
        "key bigint, uses bigint, weight double",
    )
    totals = SplitTable(entries, 0, sparse=True).totals(
        spark.range(30), ["id"], ["id"], generate_keys, "number long"
    )
    assert rows_of(totals, "number", "weight") == [(n, 5.0) for n in range(30)]
    assert 300 <= sum(miss_counts) < 600


def test_sparse_table_collects_head_and_filter_in_few_rows(spark, monkeypatch):
    def to_arrow_spy(df):
        collected = original_to_arrow(df)
        row_counts.append(len(collected))
        return collected

    def extract_keys(keys):
        return [keys], keys.to_numpy(), np.arange(len(keys) + 1)

    entries = spark.range(1, 50_001).selectExpr(
        "xxhash64(id) AS key", "id AS uses", "double(id) AS weight"
    )
    row_counts = []
    original_to_arrow = type(entries).toArrow
    monkeypatch.setattr(type(entries), "toArrow", to_arrow_spy)
    table = SplitTable(entries, 25_000, sparse=True)
    assert sum(row_counts) < 500
    totals = table.totals(entries, ["uses"], ["key"], extract_keys, "key long")
    assert totals.where("weight = uses").count() == 50_000
