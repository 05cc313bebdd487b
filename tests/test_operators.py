"""Tests comparing the distributed operators with native window functions, native joins and brute force."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taktline import narrow
from taktline.functions.exact import Ratio
from taktline.operators.filters import next_business_day, period_filter
from taktline.operators.graph import shortest_paths
from taktline.operators.joins import BROADCAST_SETTING, lookup
from taktline.operators.ranking import (
    drill_down,
    with_row_number,
    rank_with_ties,
    top_and_bottom,
)
from taktline.operators.running import as_of_join
from taktline.operators.sieve import sieve
from taktline.operators.slots import SLOTS_PER_BLOCK, aggregate_by_slot
from taktline.session import session_settings
from tests.support import frame, make_log_row, rows_of


@pytest.fixture
def scores(spark):
    """Build skewed data where one group has most of the rows and most of those share one score."""
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aaaaaabc"), rng.choice([7, 7, 7, rng.randrange(40)]))
        for n in range(600)
    ]
    return frame(spark, rows, "id int, team string, score int")


@pytest.mark.usefixtures("like_a_cluster")
class TestAtScale:
    def test_row_numbers_match_window_function(self, scores):
        order = [F.desc("score"), "id"]
        expected_df = scores.withColumn(
            "rank", F.row_number().over(Window.partitionBy("team").orderBy(*order))
        )
        assert rows_of(with_row_number(scores, order, ["team"])) == rows_of(expected_df)

    def test_rank_with_ties_matches_window_function(self, scores):
        expected_df = scores.withColumn(
            "rank", F.rank().over(Window.partitionBy("team").orderBy("score"))
        )
        assert rows_of(
            rank_with_ties(scores, "score", ["team"]), "id", "rank"
        ) == rows_of(expected_df, "id", "rank")

    def test_as_of_join_selects_latest_version_at_or_before_row(self, spark, scores):
        versions = [("a", 3), ("a", 7), ("a", 7), ("a", 30), ("b", 20), ("z", 1)]
        joined_df = as_of_join(
            scores,
            frame(spark, versions, "team string, since int"),
            on="team",
            at="score",
            version="since",
            row_id="id",
        )
        assert rows_of(joined_df, "id", "since") == [
            (
                n,
                max(
                    (
                        since
                        for version_team, since in versions
                        if version_team == team and since <= score
                    ),
                    default=None,
                ),
            )
            for n, team, score in rows_of(scores)
        ]

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_salted_lookup_matches_native_join_and_distributes_hot_and_null_keys(
        self, spark, how
    ):
        fact_df = spark.range(0, 6000, numPartitions=12).selectExpr(
            "array(0, NULL, id)[id % 3] AS key"
        )
        dimension_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
        joined_df = lookup(fact_df, dimension_df, ["key"], how)
        assert rows_of(joined_df) == rows_of(fact_df.join(dimension_df, "key", how))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 2000
        )

    @pytest.mark.parametrize("limit", ["-1", str(2**40)], ids=["salted", "broadcast"])
    @pytest.mark.parametrize("salt", [None, "n"])
    def test_mixed_type_join_keys_match_in_salted_and_broadcast_joins(
        self, spark, limit, salt
    ):
        fact_df = spark.range(900).selectExpr(
            "int(if(id < 600, 1, id)) AS id", "id AS n"
        )
        with session_settings(spark, {BROADCAST_SETTING: limit}):
            joined_df = lookup(
                fact_df, spark.range(700), ["id"], salt=salt and F.col(salt)
            )
            assert rows_of(joined_df, "n") == [(n,) for n in range(700)]


@pytest.mark.parametrize(
    ("words", "most_candidates"),
    [(2**20, 1001), (8, 10_000)],
    ids=["roomy", "saturated"],
)
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr("taktline.operators.sieve.FILTER_WORDS", words)
    probe_df = spark.range(10_000)
    build_df = spark.range(0, 20_000, 10)
    candidates, unmatched = map(rows_of, sieve(probe_df, build_df, ["id"]))
    assert sorted(candidates + unmatched) == rows_of(probe_df)
    assert all(n % 10 for (n,) in unmatched)
    assert len(candidates) <= most_candidates


def test_top_and_bottom_breaks_ties_by_id_and_sorts_nulls_last(spark):
    scores_df = frame(spark, [(1, 5), (2, 5), (3, None), (4, 1)], "id int, score int")
    assert rows_of(
        top_and_bottom(scores_df, 2, "score", "id"), "end", "rank", "id"
    ) == [
        ("highest", 1, 1),
        ("highest", 2, 2),
        ("lowest", 1, 4),
        ("lowest", 2, 1),
    ]


@pytest.mark.parametrize(
    ("lowest", "wanted"),
    [(True, [("b", 1, 1.5), ("b", 2, 1.5)]), (False, [("a", 9, 9.0)])],
)
def test_drill_down_returns_rows_of_lowest_or_highest_group(spark, lowest, wanted):
    scores_df = frame(
        spark,
        [("a", 9), ("b", 1), ("b", 2), ("c", 0), ("c", 3)],
        "team string, score int",
    )
    assert (
        rows_of(
            drill_down(
                scores_df, "team", Ratio("sum(score)", "count(*)"), "mean", lowest
            )
        )
        == wanted
    )


def test_shortest_paths_handles_long_chains_and_cycles(spark):
    edges = [(n, n + 1) for n in range(130)] + [
        (20, 10),
        (5, 8),
        (500, 501),
        (501, 500),
    ]
    expected = []
    for source in dict(edges):
        depths, frontier = {}, {source}
        while frontier:
            frontier = {b for a, b in edges if a in frontier} - depths.keys()
            depths |= dict.fromkeys(frontier, max(depths.values(), default=0) + 1)
        expected += [(source, target, depth) for target, depth in depths.items()]
    assert rows_of(
        shortest_paths(frame(spark, edges, "source int, target int"))
    ) == sorted(expected)


@pytest.mark.parametrize("slots", [3, 2 * SLOTS_PER_BLOCK + 1])
def test_aggregate_by_slot_handles_single_and_multiple_blocks(spark, slots):
    df = frame(
        spark,
        [("a", 0, 1), ("a", 0, 2), ("a", slots - 1, 5), ("b", 1, 7)],
        "key string, slot int, value int",
    )
    sums_by_key = dict(
        aggregate_by_slot(
            df, ["key"], slots, {"sums": (F.sum, F.col("value"))}
        ).collect()
    )
    assert sums_by_key["a"][:slots] == [3, *[None] * (slots - 2), 5]
    assert sums_by_key["b"][:slots] == [None, 7, *[None] * (slots - 2)]


def test_period_reference_date_defaults_to_next_business_day_after_log(spark):
    days = [date(2023, 1, 5), date(2023, 11, 30), date(2023, 12, 29)]
    log_df = frame(spark, [make_log_row(day=day) for day in days], "task_log")
    assert next_business_day(log_df) == date(2024, 1, 1)
    assert rows_of(period_filter(log_df, "last_month"), "task_date") == [(days[2],)]
    assert rows_of(
        period_filter(log_df, "prior_business_day", days[1]), "task_date"
    ) == [(days[0],)]
    assert period_filter(log_df, "prior_business_day", days[0]).isEmpty()
    with pytest.raises(ValueError, match="lately"):
        period_filter(log_df, "lately")


def test_filters_can_be_chained(odd_plant):
    filtered_plant = narrow(
        narrow(odd_plant, period="2023-Q4", dept="A"),
        task=["T1", "T14"],
        employee=["E1", "E3"],
    )
    assert rows_of(filtered_plant.log) == [
        row
        for row in rows_of(odd_plant.log)
        if date(2023, 10, 1) <= row[0] < date(2024, 1, 1)
        and row[4] in ("T1", "T14")
        and row[5] == "E1"
    ]
