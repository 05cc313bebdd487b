"""Answer a table of natural-language conversations: parse each question, compute its metrics and format the reply.

All metrics come from the same batch jobs that answer structured requests. Each reply states the filters and date
range it used, and questions cannot modify tables.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.forecasting.runs import trend
from taktline.operators.joins import broadcast_if_small, lookup, shuffled_lookup
from taktline.operators.stacking import union_by_name
from taktline.questions import wording
from taktline.questions.extremes import flag_metric_outliers, get_log_date_range
from taktline.questions.forecasts import answer_forecast_requests, forecast_from_log
from taktline.questions.interpret import STEP_KEY, parse_questions
from taktline.questions.lists import LIST_KEY
from taktline.questions.members import join_requested_members, ranked_members
from taktline.questions.names import ENTITY_COLUMNS, get_entities, with_entity_names
from taktline.questions.report_figures import (
    REPORT_KEY,
    REPORT_SPECS,
    UNDATED_REPORTS,
    compute_report_metrics,
)
from taktline.questions.requests import DailyAggregates, question, with_date_range
from taktline.questions.vocabulary import METRIC_SPECS
from taktline.session import (
    SHUFFLE_CLEANUP_CONF,
    run_concurrently,
    materialize,
    session_settings,
)
from taktline.sources.plant import Plant

_PARSED_COLUMNS = [
    "metric",
    "period_name",
    *ENTITY_COLUMNS.values(),
    "breakdown",
    "report",
]
_TURN_AND_PART_COLUMNS = ["conversation_id", "step.*"]


@dataclass(frozen=True)
class Answers:
    replies: DataFrame
    """One row per question, or per ``part`` of a compound question: parsed fields, primary value and ``answer``."""
    _list_rows: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        """Detail rows for the replies: all list members and report subjects.

        Materialized lazily on first access because they can exceed the task log's row count.
        """
        return self._list_rows()

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.replies, self.rows))


def _lookup_field(key_col: str, specs: Mapping[str, NamedTuple], field: str) -> Column:
    """Build a CASE expression that maps ``key_col`` to ``field`` of the matching entry in ``specs``."""
    values = {name: getattr(spec, field) for name, spec in specs.items()}
    cases = " ".join(
        f"WHEN '{name}' THEN {value!r}"
        for name, value in values.items()
        if value is not None
    )
    return F.expr(f"CASE {key_col} {cases} END")


def _with_label_and_unit(
    df: DataFrame, key_col: str = "metric", specs: Mapping = METRIC_SPECS
) -> DataFrame:
    return df.withColumns(
        {name: _lookup_field(key_col, specs, name) for name in ("label", "unit")}
    )


def _sort_sign() -> Column:
    """Return the sort direction of the step's ranking: 1 for ascending, -1 for descending."""
    best_sign = F.when(
        _lookup_field("metric", METRIC_SPECS, "more_is_better"), -1
    ).otherwise(1)
    requested_order = F.col("first_place")
    return (
        F.when(requested_order == "lowest", 1)
        .when(requested_order == "best", best_sign)
        .when(requested_order == "worst", -best_sign)
        .otherwise(-1)
    )


def _with_trend_breakdown(steps: DataFrame) -> DataFrame:
    """Flag trend questions and default their breakdown to a time grain based on the period length."""
    period_days = "datediff(dates.last_day, dates.first_day)"
    grain = f"CASE WHEN {period_days} > 62 THEN 'month' WHEN {period_days} > 14 THEN 'week' ELSE 'day' END"
    is_trend = f"asks_trend AND route = 'history' AND coalesce(breakdown NOT IN {tuple(ENTITY_COLUMNS)}, true)"
    flagged_steps = steps.withColumn("is_trend", F.expr(is_trend))
    return flagged_steps.withColumn(
        "breakdown", F.expr(f"coalesce(breakdown, if(is_trend, {grain}, NULL))")
    )


def _summarize_members(members: DataFrame) -> DataFrame:
    """Aggregate each ranked list for its reply: top members, last-ranked member, member count and trend."""
    entry = f"struct(place, member, {wording.named('member', 'name')} AS label, shown AS value)"
    member_date = "try_cast(member AS DATE)"
    return members.groupBy(*LIST_KEY).agg(
        F.expr(
            f"sort_array(collect_list(if(place <= {wording.MAX_REPLY_ENTRIES}, {entry}, NULL))) AS leaders"
        ),
        F.expr(f"min({entry}) AS first"),
        F.expr(f"max({entry}) AS trailer"),
        F.max("place").alias("compared"),
        F.min_by("shown", "member").alias("opening"),
        F.max_by("shown", "member").alias("closing"),
        trend("value", member_date).alias("direction"),
    )


def _status_sql(has_data: str) -> str:
    return f"CASE WHEN dates IS NULL THEN 'which_period' WHEN {has_data} THEN 'answered' ELSE 'no_data' END AS status"


def _build_history_replies(history_steps: DataFrame, plant: Plant) -> DataFrame:
    return _with_label_and_unit(with_entity_names(history_steps, plant)).selectExpr(
        *STEP_KEY,
        _status_sql("first IS NOT NULL"),
        "if(is_trend, direction, first.member) AS subject",
        "if(is_trend, round(closing - opening, 2), first.value) AS value",
        f"{wording.format_history_reply()} AS reply",
    )


def _build_outlier_remarks(
    steps: DataFrame, work: DailyAggregates, log_date_range: tuple
) -> DataFrame:
    outlier_flags = flag_metric_outliers(
        steps.where("breakdown IS NULL"), work, log_date_range
    ).withColumnRenamed("metric_name", "metric")
    flagged_steps = lookup(
        steps, materialize(outlier_flags), ["question", "metric"], "left"
    )
    return _with_label_and_unit(flagged_steps).selectExpr(
        *STEP_KEY, f"{wording.format_outlier_remark()} AS remark"
    )


def _build_report_replies(steps: DataFrame, report_metrics: DataFrame) -> DataFrame:
    """Build report replies, sorting ranks and process step numbers ascending and other metrics descending."""
    sort_key = "if(report IN ('bottleneck', 'process'), figure, -figure)"
    entry = (
        f"struct({sort_key} AS place, subject, subject_name AS label, figure AS value)"
    )
    entries_by_step = (
        report_metrics.where("figure IS NOT NULL")
        .groupBy(*STEP_KEY)
        .agg(F.expr(f"sort_array(collect_list({entry})) AS entries"))
    )
    steps_with_entries = steps.join(entries_by_step, STEP_KEY, "left").withColumn(
        "timeless", F.col("report").isin(*UNDATED_REPORTS)
    )
    return _with_label_and_unit(steps_with_entries, "report", REPORT_SPECS).selectExpr(
        *(*STEP_KEY, _status_sql("entries IS NOT NULL")),
        *(
            "entries[0].subject AS subject",
            "entries[0].value AS value",
            f"{wording.format_report_reply()} AS reply",
        ),
    )


def _build_forecast_replies(steps: DataFrame, plant: Plant) -> DataFrame:
    # Department output is measured as throughput, so map bike metrics to tasks_logged.
    metric = F.expr(
        "if(dept_id IS NOT NULL AND metric LIKE 'bikes%', 'tasks_logged', metric)"
    )
    requests = steps.withColumn("metric", metric).withColumns(
        {
            "request_id": F.struct(*STEP_KEY, "metric"),
            "topic": _lookup_field("metric", METRIC_SPECS, "topic"),
        }
    )
    forecasts = materialize(
        answer_forecast_requests(requests, plant.table("forecast_history"))
    )
    unmatched_requests = materialize(
        requests.join(forecasts, "request_id", "left_anti")
    )
    if not unmatched_requests.isEmpty():
        forecasts = union_by_name(
            [forecasts, forecast_from_log(unmatched_requests, plant)]
        )
    join_condition = F.expr(
        "entity_id = series_id AND entity_kind = if(topic = 'task_duration', 'task', 'department')"
    )
    forecasts_with_names = forecasts.join(
        broadcast_if_small(get_entities(plant, ["task", "department"])),
        join_condition,
        "left",
    )
    return (
        _with_label_and_unit(forecasts_with_names.select("*", "request_id.*"))
        .groupBy(*STEP_KEY)
        .agg(
            F.lit("answered").alias("status"),
            F.expr("if(count(*) = 1, round(max(avg_forecast), 2), NULL) AS value"),
            F.expr(wording.format_forecast_reply()).alias("reply"),
        )
    )


def _fill_ranking_winners(
    pending_steps: DataFrame, resolved_steps: DataFrame
) -> DataFrame:
    """Fill pending steps with the top-ranked entity of the step they reference, or route to ``no_data`` if it has none."""
    for column in ENTITY_COLUMNS.values():
        source_step_col = f"{column}_from"
        top_ranked = resolved_steps.selectExpr(
            "conversation_id",
            f"step AS {source_step_col}",
            "first.member AS winner",
            "true AS settled",
        )
        column_updates = {
            column: F.coalesce("winner", column),
            source_step_col: F.expr(f"if(settled, NULL, {source_step_col})"),
            "route": F.expr("if(settled AND winner IS NULL, 'no_data', route)"),
        }
        pending_steps = pending_steps.join(
            top_ranked, ["conversation_id", source_step_col], "left"
        )
        pending_steps = pending_steps.withColumns(column_updates).drop(
            "winner", "settled"
        )
    return pending_steps


def _resolve_list_steps(
    steps: DataFrame, plant: Plant, work: DailyAggregates
) -> DataFrame:
    """Join each step to the summary of its ranked list.

    Each pass processes all conversations. Follow-ups that depend on an earlier ranking's top result need an additional
    pass, which reads the materialized daily aggregates instead of rescanning the log.
    """
    source_step_cols = ", ".join(f"{column}_from" for column in ENTITY_COLUMNS.values())
    is_pending = F.expr(
        f"route IN ('history', 'report', 'forecast') AND coalesce({source_step_cols}) IS NOT NULL"
    )
    resolved_batches = []
    while True:
        ready_steps = steps.where(~is_pending).withColumn(
            "question", F.when(F.col("route") == "history", question())
        )
        members = ranked_members(
            ready_steps.withColumn("places", F.lit(wording.MAX_REPLY_ENTRIES)),
            plant,
            work,
        )
        summaries = materialize(_summarize_members(members))
        resolved_batches.append(
            materialize(
                shuffled_lookup(
                    ready_steps, summaries, LIST_KEY, "left", F.col("conversation_id")
                )
            )
        )
        if steps.where(is_pending).isEmpty():
            return union_by_name(resolved_batches)
        steps = materialize(
            _fill_ranking_winners(steps.where(is_pending), resolved_batches[-1])
        )


def _build_answer_rows(
    steps: DataFrame, subjects: DataFrame, plant: Plant, work: DailyAggregates
) -> DataFrame:
    list_steps = steps.where("breakdown IS NOT NULL").select(
        *STEP_KEY, *LIST_KEY, "places"
    )
    members = join_requested_members(
        list_steps, ranked_members(list_steps, plant, work)
    )
    detail_dfs = (
        members.selectExpr(
            *STEP_KEY,
            "member AS member_id",
            "name",
            "shown AS metric_value",
            "place AS member_rank",
        ),
        subjects.selectExpr(
            *STEP_KEY,
            "subject AS member_id",
            "subject_name AS name",
            "figure AS metric_value",
        ),
    )
    return union_by_name(detail_dfs).selectExpr(
        *_TURN_AND_PART_COLUMNS,
        "member_id",
        "name AS member_name",
        "metric_value",
        "member_rank",
    )


def answer_conversations(
    questions: DataFrame, plant: Plant, as_of: date | None = None
) -> Answers:
    """Answer each ``(conversation_id, turn, asked_at, question)`` row. ``as_of`` is the reference date for ages.

    A ``status`` other than ``answered`` explains why there is no value; for ``see_report``, ``report`` names the report
    to run. Forecasts use the latest run as of ``asked_at``, falling back to the log if it does not cover the period.
    """
    with session_settings(questions.sparkSession, SHUFFLE_CLEANUP_CONF):
        return _answer_conversations(questions, plant, as_of)


def _answer_conversations(
    questions: DataFrame, plant: Plant, as_of: date | None
) -> Answers:
    spark = questions.sparkSession
    log_date_range = get_log_date_range(plant)
    parsed_steps = with_date_range(parse_questions(questions, plant), plant)
    steps = materialize(
        _with_trend_breakdown(parsed_steps).withColumn("sign", _sort_sign())
    )
    agg_exprs = "min(dates.first_day)", "max(dates.last_day)", "any(asks_unusual)"
    *requested_date_range, needs_history = (
        steps.where("route IN ('history', 'report')").selectExpr(*agg_exprs).first()
    )
    daily_aggregates = DailyAggregates.of(plant).stored(
        F.col("task_date").between(
            *(log_date_range if needs_history else requested_date_range)
        )
    )
    steps = _resolve_list_steps(steps, plant, daily_aggregates)

    history_steps, report_steps, forecast_steps = (
        steps.where(F.col("route") == route)
        for route in ("history", "report", "forecast")
    )
    dept_filter = "coalesce(dept_id = subject, true)"
    jobs = [
        lambda: lookup(
            report_steps,
            compute_report_metrics(report_steps, plant, daily_aggregates, as_of),
            REPORT_KEY,
        ).where(dept_filter),
        lambda: _build_history_replies(history_steps, plant),
        lambda: _build_forecast_replies(forecast_steps, plant),
        lambda: _build_outlier_remarks(
            history_steps.where("asks_unusual"), daily_aggregates, log_date_range
        ),
    ]
    report_metrics, history_replies, forecast_replies, remarks = run_concurrently(
        spark, *(lambda job=job: materialize(job()) for job in jobs)
    )
    replies = (
        steps.join(
            union_by_name(
                [
                    history_replies,
                    forecast_replies,
                    _build_report_replies(report_steps, report_metrics),
                ]
            ),
            STEP_KEY,
            "left",
        )
        .join(remarks, STEP_KEY, "left")
        .withColumn(
            "status",
            F.expr("coalesce(status, if(route = 'forecast', 'no_data', route))"),
        )
        .withColumn(
            "report",
            F.coalesce(_lookup_field("report", REPORT_SPECS, "source"), "report"),
        )
    )
    answer_expr = f"{wording.format_final_answer()} AS answer"
    return Answers(
        replies.selectExpr(
            *_TURN_AND_PART_COLUMNS,
            "text AS question",
            "status",
            *_PARSED_COLUMNS,
            "subject",
            "value",
            answer_expr,
        ),
        partial(_build_answer_rows, steps, report_metrics, plant, daily_aggregates),
    )
