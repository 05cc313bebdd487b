"""Answer a batch of descriptive requests in one run, each with its own period and filters.

The log is aggregated once to daily grain for the requested scopes. Identical requests are deduplicated, and each is
joined only to the aggregates for its own scope and months, so the cost scales with the sum of the log and request
sizes rather than their product.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.metrics import AVG_DURATION, ON_TIME_PCT
from taktline.functions.periods import GRAINS, past_period, period_start
from taktline.operators.filters import completed_units
from taktline.operators.joins import lookup, staff
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import roll_up, aggregate_log
from taktline.questions.names import ENTITY_COLUMNS
from taktline.session import materialize, materialize_all, get_target_partitions
from taktline.sources.plant import Plant

# A question can be broken down by entity type or by calendar grain. Only entity breakdowns need separate aggregates.
_BY_ENTITY = f"if(breakdown IN {tuple(ENTITY_COLUMNS)}, breakdown, NULL) AS entity"


class DailyAggregates(NamedTuple):
    """The pre-aggregated log: ``tallies`` per task, employee and date, and bike ``completions``.

    Bikes completed by the same employees on the same dates are grouped into one ``history`` with a bike count.
    """

    tallies: DataFrame
    completions: DataFrame
    staff: DataFrame

    @classmethod
    def of(cls, plant: Plant) -> DailyAggregates:
        key = ("task_id", "employee_id", "task_date")
        completions = (
            completed_units(plant)
            .groupBy("bike_unit_id", "task_id")
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(employee_id, task_date))) AS history"
                )
            )
            .groupBy("task_id", "history")
            .agg(F.count("*").alias("bikes"))
            .select("*", F.inline("history"))
        )
        return cls(
            aggregate_log(plant.log, *key),
            completions,
            staff(plant).select("employee_id", "dept_id"),
        )

    def stored(self, date_filter: Column) -> DailyAggregates:
        """Filter the aggregates by date and materialize them for reuse across multiple passes."""
        return DailyAggregates(
            *materialize_all(
                self.tallies.where(date_filter),
                self.completions.where(date_filter),
                self.staff,
            )
        )


def with_date_range(requests: DataFrame, plant: Plant, free: bool = True) -> DataFrame:
    """Add ``dates``: the range of ``period_name`` relative to ``asked_at``, or null for an unrecognized period.

    The range is clamped to the log's date range, so that more requests can be deduplicated.
    """
    previous_logged_day = "array_max(filter(logged_days, day -> day < date(asked_at)))"
    log_start = "get(logged_days, 0)"
    log_end = "try_element_at(logged_days, -1)"
    date_range_sql = f"""if(period IS NULL, NULL, struct(
        if(period.first_day < {log_start}, {log_start}, period.first_day) AS first_day,
        if(period.last_day <= {log_end}, period.last_day, {log_end}) AS last_day
    ))"""
    return (
        requests.withColumn(
            "logged_days",
            plant.log.agg(F.sort_array(F.collect_set("task_date"))).scalar(),
        )
        .withColumn(
            "period",
            past_period("period_name", "date(asked_at)", previous_logged_day, free),
        )
        .select(*requests.columns, F.expr(date_range_sql).alias("dates"))
    )


def question() -> Column:
    """Build a struct of a request's filters, ``breakdown`` and date range, or null if ``dates`` is null."""
    return F.expr(
        "if(dates IS NULL, NULL, struct(task_id, employee_id, dept_id, breakdown, dates.*))"
    )


def explode_months(range_col: str) -> Column:
    """Explode a struct with ``first_day`` and ``last_day`` into one row per ``month`` that it overlaps."""
    first_month, last_month = (
        f"trunc({range_col}.{bound}, 'month')" for bound in ("first_day", "last_day")
    )
    return F.expr(
        f"explode(transform(sequence(0, int(months_between({last_month}, {first_month}))), n -> add_months({first_month}, n)))"
    )


def _filter_bit_sql(task_id: str, dept_id: str) -> str:
    """Return SQL that hashes a task and department filter pair to one bit of a 64-bit mask."""
    return f"shiftleft(1L, hash({task_id}, {dept_id}) & 63)"


def _build_employee_filter_shapes(
    questions: DataFrame, work: DailyAggregates
) -> DataFrame:
    """Return each employee's ``dept_id`` and the ``shapes`` of the questions that filter on that employee.

    A shape is a fixed-size summary of any number of questions: their overall date range and a bitmask of their filters.
    Questions without an employee filter are grouped under a null ``employee_id``.
    """
    agg_exprs = (
        f"bit_or({_filter_bit_sql('task_id', 'dept_id')}) AS marks",
        *(
            "min(first_day) AS first_day",
            "max(last_day) AS last_day",
            "bool_or(needs_bikes) AS needs_bikes",
        ),
    )
    group_exprs = (
        "employee_id IS NOT NULL AS of_employee",
        "dept_id IS NOT NULL AS of_dept",
        _BY_ENTITY,
    )
    shapes = questions.groupBy("employee_id", *map(F.expr, group_exprs)).agg(
        *map(F.expr, agg_exprs)
    )
    return materialize(
        union_by_name(
            [
                work.staff,
                shapes.select(
                    "employee_id", F.struct(*shapes.columns[1:]).alias("shape")
                ),
            ]
        )
        .groupBy("employee_id")
        .agg(F.max("dept_id").alias("dept_id"), F.collect_list("shape").alias("shapes"))
    )


def _explode_employee_scopes(
    rows: DataFrame, employee_shapes: DataFrame, shape_filter: str = "true"
) -> DataFrame:
    """Replicate each row for every question shape that satisfies ``shape_filter`` and could match the row.

    ``crew`` holds the employee and department filters (null for no filter) and ``member`` is the row's breakdown key.
    ``task_id`` is set to null when the bitmask shows that no question in the shape filters on that task.
    """
    dept_id = "if(of_dept, dept_id, NULL)"
    crew_sql = f"struct(if(of_employee, employee_id, NULL) AS employee_id, {dept_id} AS dept_id, entity)"
    member_cases = " ".join(
        f"WHEN '{entity}' THEN {column}" for entity, column in ENTITY_COLUMNS.items()
    )
    matches_task, matches_all_tasks = (
        f"(marks & {_filter_bit_sql(task_id, dept_id)}) != 0"
        for task_id in ("task_id", "NULL")
    )
    return (
        lookup(rows, employee_shapes, ["employee_id"], "left")
        .withColumn(
            "common",
            employee_shapes.where("employee_id IS NULL").select("shapes").scalar(),
        )
        .withColumn("shapes", F.explode(F.array("shapes", "common")))
        .select("*", F.inline("shapes"))
        .where(
            f"{shape_filter} AND task_date BETWEEN first_day AND last_day AND (dept_id IS NOT NULL OR NOT of_dept)"
        )
        .where(f"{matches_all_tasks} OR {matches_task}")
        .withColumns(
            {
                "crew": F.expr(crew_sql),
                "member": F.expr(f"CASE entity {member_cases} END"),
            }
        )
        .withColumn("task_id", F.expr(f"if({matches_task}, task_id, NULL)"))
        .select(*rows.columns, "crew", "member")
    )


def add_rollup_rows(rows: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to null (unless already null), for questions that do not filter on it."""
    return rows.withColumn(
        column,
        F.expr(f"explode(if({column} IS NULL, array(NULL), array({column}, NULL)))"),
    )


def count_completed_bikes(completions: DataFrame, *scope: str) -> DataFrame:
    """Count completed ``bikes`` per scope, ``task_date`` and ``previous_date``.

    Distinct counts are not additive across days, so each completion carries the date of the bike's previous completion
    in the same scope. Within any date range, exactly one of a bike's completions has no predecessor in that range.
    """
    return (
        completions.groupBy("history", "bikes", *scope)
        .agg(F.sort_array(F.collect_set("task_date")).alias("dates"))
        .selectExpr("*", "posexplode(dates) AS (nth, task_date)")
        .groupBy(*scope, "task_date", F.expr("get(dates, nth - 1) AS previous_date"))
        .agg(F.sum("bikes").alias("bikes"))
    )


def aggregate_daily_cells(
    cells: DataFrame, first_day: str, *keys: Column | str
) -> DataFrame:
    """Roll up daily cells by ``keys`` into the metrics of ``answer``, for a date range starting on ``first_day``."""
    count_exprs = [
        "count(tasks_logged) AS days",
        f"sum(if(bikes IS NULL OR previous_date >= {first_day}, 0, bikes)) AS bikes_completed",
        "sum(coalesce(bikes, 0)) AS daily_bikes",
    ]
    return roll_up(cells, *keys, also=count_exprs)


def _cells(questions: DataFrame, work: DailyAggregates) -> DataFrame:
    """Aggregate task metrics and completed bikes per ``scope`` (``task_id``, null for all, and ``crew``), member and date.

    Cells that no question selects may be missing or incomplete.
    """
    employee_shapes = _build_employee_filter_shapes(questions, work)
    group_keys = ["task_id", "crew", "member", "task_date"]
    per_task = roll_up(
        _explode_employee_scopes(work.tallies, employee_shapes), *group_keys
    )
    bike_counts = count_completed_bikes(
        _explode_employee_scopes(work.completions, employee_shapes, "needs_bikes"),
        "task_id",
        "crew",
        "member",
    )
    task_aggregates, bike_counts = (
        add_rollup_rows(df, "task_id") for df in (per_task, bike_counts)
    )
    cells = union_by_name([roll_up(task_aggregates, *group_keys), bike_counts])
    return cells.withColumns(
        {"scope": F.struct("task_id", "crew"), "month": period_start("month")}
    )


def join_questions(
    questions: DataFrame, rows: DataFrame, key: list[str], skew_condition: str
) -> DataFrame:
    """Join ``questions`` to rows with a ``member`` column, salting the join keys that satisfy ``skew_condition``.

    Neither side is broadcast: questions compress so well that Spark would mistake millions of them for a small table.
    """
    num_salts = f"if({skew_condition}, {get_target_partitions(rows.sparkSession)}, 1)"
    replicated = questions.withColumn(
        "slice", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    salted = rows.withColumn("slice", F.expr(f"pmod(hash(member), {num_salts})"))
    return replicated.hint("merge").join(salted, [*key, "slice"]).drop("slice")


def answer(
    requests: DataFrame, work: DailyAggregates, needs_bikes: str = "true"
) -> DataFrame:
    """Compute metrics per distinct ``question`` and breakdown ``member``, omitting questions that match no rows.

    Returns the task aggregates, the number of ``days`` with rows, ``bikes_completed`` and ``daily_bikes`` (the sum of
    daily output). Counting bikes takes an extra shuffle, so it is only done for requests that satisfy ``needs_bikes``.
    """
    requests = requests.where("question.first_day <= question.last_day")
    questions = requests.selectExpr("question.*", f"{needs_bikes} AS needs_bikes")
    question_months = (
        requests.select("question", "question.*")
        .distinct()
        .selectExpr(
            "question",
            f"struct(task_id, struct(employee_id, dept_id, {_BY_ENTITY}) AS crew) AS scope",
        )
        .withColumn("month", explode_months("question"))
    )
    cells = _cells(questions, work)
    # Salt these keys: a month of daily rows for all employees is too large for one Spark task.
    skew_condition = (
        "scope.crew.entity <=> 'employee' AND scope.crew.employee_id IS NULL"
    )
    bucket_start = F.coalesce(
        *(
            F.when(F.col("question.breakdown") == grain, period_start(grain))
            for grain in GRAINS
        )
    )
    matched_cells = (
        join_questions(question_months, cells, ["scope", "month"], skew_condition)
        .where("task_date BETWEEN question.first_day AND question.last_day")
        .withColumn("stretch", bucket_start)
    )
    member = F.expr("coalesce(member, string(stretch)) AS member")
    return aggregate_daily_cells(
        matched_cells, "greatest(question.first_day, stretch)", "question", member
    )


def parse_history_requests(requests: DataFrame, plant: Plant) -> DataFrame:
    """Return the ``request_id`` and ``question`` of each request with topic ``history``."""
    history_requests = requests.where("topic = 'history'").withColumn(
        "breakdown", F.lit(None).cast("string")
    )
    return materialize(
        with_date_range(history_requests, plant, free=False).select(
            "request_id", question().alias("question")
        )
    )


def answer_history_requests(requests: DataFrame, plant: Plant) -> DataFrame:
    """Return the metrics for each ``history`` request, with a ``status`` of ``ok``, ``no_data`` or ``bad_period``."""
    parsed = parse_history_requests(requests, plant)
    answers = answer(parsed, DailyAggregates.of(plant)).select(
        "question",
        "tasks_logged",
        "bikes_completed",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        AVG_DURATION.rounded.alias("avg_duration"),
    )
    valid_results = lookup(
        parsed.where("question IS NOT NULL"), materialize(answers), ["question"], "left"
    ).selectExpr(
        "request_id",
        "if(tasks_logged IS NULL, 'no_data', 'ok') AS status",
        "coalesce(tasks_logged, 0) AS tasks_logged",
        "coalesce(bikes_completed, 0) AS bikes_completed",
        "on_time_pct",
        "avg_duration",
    )
    return union_by_name(
        [
            valid_results,
            parsed.where("question IS NULL").selectExpr(
                "request_id", "'bad_period' AS status"
            ),
        ]
    )
