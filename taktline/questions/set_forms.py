"""Parse and answer questions that follow fixed templates, so that programs can rely on the rows returned.

Case, surrounding or repeated whitespace and trailing punctuation are ignored. A question may end in filters (``for task
T9``, ``for employee 100-1``, ``for department GEAR``), at most one per entity type, followed by a period. A question
with two ids of the same type or an invalid date matches no template.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.periods import past_period
from taktline.operators.joins import lookup
from taktline.operators.running import cumulative_aggregate
from taktline.questions.members import join_requested_members, ranked_members
from taktline.questions.names import ENTITY_COLUMNS, get_entities
from taktline.questions.report_figures import (
    REPORT_KEY,
    REPORT_SPECS,
    compute_report_metrics,
)
from taktline.questions.requests import DailyAggregates, question, with_date_range
from taktline.questions.vocabulary import MONTHS
from taktline.session import materialize
from taktline.sources.plant import Plant

TURN_KEY = ["conversation_id", "turn"]
METRICS = {
    "task count": "tasks_logged",
    "bike output": "bikes_completed",
    "on-time rate": "on_time_pct",
    "average duration": "avg_duration",
}

_METRIC = f"({'|'.join(METRICS)})"
_GROUP = f"({'|'.join(ENTITY_COLUMNS)})"
_DAY = r"\d{4}-\d\d-\d\d"
_PERIOD_PATTERN = rf" (on {_DAY}|from {_DAY} to {_DAY}|in (?:{'|'.join(MONTHS)}) \d{{4}}|last month|in the last \d+ months?)"
_SCOPE_PATTERN = rf"( for {_GROUP} \S+){{0,6}}({_PERIOD_PATTERN})?"
TEMPLATES = {
    "figure": f"what (was|is) the {_METRIC}{_SCOPE_PATTERN}",
    "follow_up": f"and(?= ){_SCOPE_PATTERN}",
    "breakdown": f"break that down by {_GROUP}",
    "ranking": rf"show the (top|bottom) 0*[1-9]\d* {_GROUP}s by {_METRIC}{_SCOPE_PATTERN}",
    "list": rf"which {_GROUP}s have {_METRIC} (below|above) \d+(\.\d+)?%?{_SCOPE_PATTERN}",
    "report": f"show the ({'|'.join(REPORT_SPECS)}) report({_PERIOD_PATTERN})?",
}
_INHERITED_FIELDS = ["metric", "period_name", *ENTITY_COLUMNS.values()]
FIELDS = [*_INHERITED_FIELDS, "breakdown", "report", "sign", "places", "cutoff"]


def _extract_group(pattern: str) -> str:
    return f"nullif(regexp_extract(plain, r'{pattern}'), '')"


def _parse_turn_fields(questions: DataFrame) -> DataFrame:
    """Extract each turn's template name (``form``, null if none matches) and its explicitly stated fields."""
    template_cases = " ".join(
        rf"WHEN plain RLIKE r'\A{pattern}\z' THEN '{name}'"
        for name, pattern in TEMPLATES.items()
    )
    period_name = f"""CASE
        WHEN period[0] = 'on' THEN period[1]
        WHEN period[0] = 'from' THEN period[1] || '..' || period[3]
        WHEN period[0] = 'last' THEN 'last_month'
        WHEN period[1] = 'the' THEN 'last_' || period[3] || '_months'
        ELSE period[2] || '-' || lpad(find_in_set(period[1], '{",".join(MONTHS)}'), 2, '0')
    END"""
    id_exprs = {
        column: rf"array_distinct(regexp_extract_all(plain, r' for {entity_type} (\S+)'))"
        for entity_type, column in ENTITY_COLUMNS.items()
    }
    metric_cases = " ".join(
        f"WHEN '{phrase}' THEN '{name}'" for phrase, name in METRICS.items()
    )
    threshold_exprs = (
        f"try_cast({_extract_group(f'{direction} ([0-9.]+)')} AS DOUBLE) AS {direction}"
        for direction in ("below", "above")
    )
    normalized_text = (
        r"rtrim('?.! ', trim(regexp_replace(lower(question), r'\s+', ' '))) AS plain"
    )
    parsed = (
        questions.selectExpr(*TURN_KEY, "asked_at", normalized_text)
        .selectExpr(
            "*",
            f"CASE {template_cases} END AS form",
            f"split({_extract_group(_PERIOD_PATTERN + '$')}, ' ') AS period",
        )
        .selectExpr(
            *(*TURN_KEY, "asked_at", "form"),
            f"CASE {_extract_group(_METRIC)} {metric_cases} END AS metric",
            f"{period_name} AS period_name",
            *(f"get({ids}, 0) AS {column}" for column, ids in id_exprs.items()),
            f"greatest({', '.join(f'size({ids})' for ids in id_exprs.values())}) AS most_of_a_kind",
            f"{_extract_group(_GROUP + '(?:s by |s have |$)')} AS breakdown",
            f"if(form = 'report', {_extract_group('^show the (.+?) report')}, NULL) AS report",
            "if(plain RLIKE '^show the bottom|^which .* below ', 1, -1) AS sign",
            f"try_cast({_extract_group('^show the (?:top|bottom) ([0-9]+)')} AS BIGINT) AS places",
            f"struct({', '.join(threshold_exprs)}) AS cutoff",
        )
    )
    is_valid = past_period("period_name", "date(asked_at)").isNotNull() & (
        F.col("most_of_a_kind") <= 1
    )
    return parsed.withColumn("form", F.when(is_valid, F.col("form"))).drop(
        "most_of_a_kind"
    )


def parse_template_questions(questions: DataFrame, plant: Plant) -> DataFrame:
    """Return the turns that match a template, with their ``form`` and ``FIELDS``.

    A follow-up or breakdown is valid only directly after a ``figure`` turn or a valid follow-up, from which it inherits
    any fields it omits. Ids are matched case-insensitively to known entities; unmatched ids are uppercased.
    """
    turns = materialize(_parse_turn_fields(questions))
    # Explode a breakdown into two rows: the first inherits the context, and the second, with a null form, resets it.
    turns = turns.withColumn(
        "form",
        F.expr("explode(if(form = 'breakdown', array(form, NULL), array(form)))"),
    )
    sort_fields = "turn, form IS NULL AS closing"
    is_continuation = "form IN ('follow_up', 'breakdown')"
    context_cols = {
        f"_{name}": F.expr(
            f"if({is_continuation} AND {name} IS NULL, NULL, struct({sort_fields}, {name} AS value))"
        )
        for name in _INHERITED_FIELDS
    }
    context_cols["_opening"] = F.expr(
        f"if({is_continuation}, NULL, struct({sort_fields}, form))"
    )
    order = ["turn", F.asc_nulls_last("form")]
    resolved = (
        cumulative_aggregate(
            turns.withColumns(context_cols),
            list(context_cols),
            F.max,
            order,
            ["conversation_id"],
        )
        .where(f"if({is_continuation}, _opening.form = 'figure', form IS NOT NULL)")
        .withColumns({name: F.col(f"_{name}.value") for name in _INHERITED_FIELDS})
    )
    for entity_type, column in ENTITY_COLUMNS.items():
        by_lowercase_id = get_entities(plant, [entity_type]).groupBy(
            F.lower("entity_id").alias(column)
        )
        joined = lookup(
            resolved,
            by_lowercase_id.agg(F.min("entity_id").alias("id")),
            [column],
            "left",
        )
        resolved = joined.withColumn(column, F.coalesce("id", F.upper(column))).drop(
            "id"
        )
    return resolved.select(*TURN_KEY, "asked_at", "form", *FIELDS)


def answer_rows(questions: DataFrame, plant: Plant) -> DataFrame:
    """Return the value and rank of every member requested by a ranking, threshold list or breakdown template."""
    list_requests = with_date_range(
        parse_template_questions(questions, plant).where(
            "form IN ('ranking', 'list', 'breakdown')"
        ),
        plant,
    )
    requests = materialize(list_requests.withColumn("question", question()))
    return join_requested_members(
        requests, ranked_members(requests, plant, DailyAggregates.of(plant))
    ).selectExpr(
        *TURN_KEY,
        "member AS member_id",
        "name AS member_name",
        "shown AS metric_value",
        "place AS member_rank",
    )


def report_rows(
    questions: DataFrame, plant: Plant, as_of: date | None = None
) -> DataFrame:
    """Return the rows of each report requested by template, for its period. ``as_of`` is the reference date for ages."""
    requests = materialize(
        with_date_range(
            materialize(_parse_turn_fields(questions)).where("form = 'report'"), plant
        )
    )
    rows = lookup(
        requests,
        compute_report_metrics(requests, plant, DailyAggregates.of(plant), as_of),
        REPORT_KEY,
    )
    return rows.selectExpr(
        *TURN_KEY, "subject", "report AS report_name", "figure AS metric_value"
    )
