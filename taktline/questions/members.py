"""Rank the members of breakdowns, rankings and threshold lists of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.joins import broadcast_if_small, shuffled_lookup
from taktline.operators.ranking import with_row_number
from taktline.operators.stacking import union_by_name
from taktline.questions.lists import LIST_KEY, SORT_VALUE, compute_list_members
from taktline.questions.names import ENTITY_COLUMNS, get_entities
from taktline.questions.requests import DailyAggregates
from taktline.session import materialize
from taktline.sources.plant import Plant

_PAGE = 1000


def ranked_members(
    requests: DataFrame, plant: Plant, daily_aggs: DailyAggregates
) -> DataFrame:
    """Return each known ``member`` that passes the ``cutoff``, with ``name``, ``value``, ``shown`` and ``place``.

    Members are ranked per ``LIST_KEY`` by unrounded value (ascending if ``sign`` is 1), then by id. A scalar answer has
    a single null member. When only the top ``places`` employees are requested, those between them and the last member
    may be omitted; ``place`` is always the rank in the full list.
    """
    members = _with_member_names(
        compute_list_members(requests, plant, daily_aggs), plant
    )
    return materialize(
        with_row_number(
            members, [F.expr(SORT_VALUE), "member"], LIST_KEY, "place", "step"
        ).drop("step")
    )


def _with_member_names(members: DataFrame, plant: Plant) -> DataFrame:
    """Add each entity's ``name`` and drop unknown entities. Only employee lists are joined to the employee table."""
    is_employee_list = F.expr("question.breakdown <=> 'employee'")
    employee_names = get_entities(plant, ["employee"]).selectExpr(
        "entity_id AS member", "name"
    )
    join_condition = F.expr("entity_kind = question.breakdown AND entity_id = member")
    other_members = (
        members.where(~is_employee_list)
        .join(
            broadcast_if_small(get_entities(plant, ["task", "department"])),
            join_condition,
            "left",
        )
        .where(
            f"entity_id IS NOT NULL OR coalesce(question.breakdown NOT IN {tuple(ENTITY_COLUMNS)}, true)"
        )
        .drop("entity_kind", "entity_id")
    )
    return union_by_name(
        [
            other_members,
            members.where(is_employee_list).join(
                employee_names.hint("merge"), "member"
            ),
        ]
    )


def join_requested_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Join each row of ``requests`` to its top ``places`` members, or to all members if ``places`` is null.

    Members are joined in pages, so that neither a long list nor a frequent question causes partition skew.
    """
    lengths = members.groupBy(*LIST_KEY).agg(F.max("place").alias("length"))
    salt = F.col("conversation_id")
    request_pages = shuffled_lookup(requests, lengths, LIST_KEY, salt=salt).withColumn(
        "page", F.expr(f"explode(sequence(0, (least(places, length) - 1) div {_PAGE}))")
    )
    paged_members = members.withColumn("page", F.expr(f"(place - 1) div {_PAGE}"))
    return shuffled_lookup(
        request_pages, paged_members, [*LIST_KEY, "page"], salt=salt
    ).where("place <= least(places, length)")
