"""Threshold check history and supporting evidence to help managers act on findings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.metrics import ON_TIME_PCT, PCT_OF_BASELINE
from taktline.functions.periods import period_start
from taktline.operators.comparison import with_group_totals, with_prior_period
from taktline.operators.filters import TRAILING_DAYS, next_business_day, trailing_week
from taktline.operators.joins import (
    fits_broadcast,
    with_baseline,
    join_department,
    with_employee,
    with_task_name,
)
from taktline.operators.ranking import with_row_number, rank_with_ties
from taktline.operators.tally import roll_up, aggregate_log
from taktline.reports.production import aggregate_output
from taktline.session import materialize
from taktline.sources.plant import Plant
from taktline.standards import Thresholds

_TASK_ON_TIME_PCT = percent("task_on_time", "task_rows")


def _cross_join_departments(calendar_df: DataFrame, plant: Plant) -> DataFrame:
    """Cross join departments with a calendar (one row per day or week) to include periods with no activity."""
    periods = calendar_df.agg(F.collect_list(F.struct("*"))).scalar()
    return plant.departments.select("dept_id", periods.alias("periods")).select(
        "dept_id", F.inline("periods")
    )


def task_alert_history(
    plant: Plant, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the task on-time and duration checks over a rolling seven-day window ending on each working day.

    The log is pre-aggregated by day before being exploded into the seven overlapping windows.
    """
    daily_df = aggregate_log(plant.log, "task_date", "task_id")
    exploded_df = daily_df.withColumn(
        "ahead", F.explode(F.lit(list(range(TRAILING_DAYS))))
    )
    rolling_df = roll_up(
        exploded_df,
        F.expr("task_date + ahead AS window_end"),
        "task_id",
        also=["min(ahead) AS idle_days"],
    )
    ends_on_working_day = F.min("idle_days").over(Window.partitionBy("window_end")) == 0
    workday_windows_df = with_task_name(
        rolling_df.withColumn("worked", ends_on_working_day).where("worked"), plant
    )
    return with_baseline(workday_windows_df, plant).select(
        "window_end",
        "task_id",
        "task_name",
        "tasks_logged",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        PCT_OF_BASELINE.rounded.alias("duration_pct"),
        (ON_TIME_PCT.value < thresholds.on_time_pct).alias("on_time_breached"),
        (PCT_OF_BASELINE.value > thresholds.duration_pct).alias("duration_breached"),
    )


def dept_throughput_alert_history(
    plant: Plant, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each department's week-over-week change in task count; ``working_days`` helps identify holiday weeks."""
    calendar_df = (
        plant.log.agg(F.collect_set("task_date").alias("days"))
        .selectExpr("transform(days, day -> unix_date(trunc(day, 'week'))) AS mondays")
        .selectExpr(
            "mondays",
            "explode(sequence(array_min(mondays), array_max(mondays), 7)) AS monday",
        )
        .selectExpr(
            "date_from_unix_date(monday) AS week_start",
            "size(filter(mondays, m -> m = monday)) AS working_days",
        )
    )
    employee_weeks_df = aggregate_log(
        plant.log, "employee_id", period_start("week").alias("week_start")
    )
    dept_totals_df = roll_up(
        join_department(employee_weeks_df, plant), "dept_id", "week_start"
    )
    dept_weeks_df = (
        _cross_join_departments(calendar_df, plant)
        .join(dept_totals_df, ["dept_id", "week_start"], "left")
        .fillna(0, "tasks_logged")
    )
    change_pct = Ratio("tasks_logged").percent_change_from(Ratio("prior_tasks_logged"))
    return with_prior_period(
        dept_weeks_df, "week_start", "week", ["tasks_logged"], ["dept_id"]
    ).select(
        "dept_id",
        "week_start",
        "working_days",
        "tasks_logged",
        F.expr("coalesce(prior_tasks_logged, 0) AS prior_tasks"),
        change_pct.rounded.alias("change_pct"),
        (change_pct.value < -thresholds.throughput_drop_pct).alias("breached"),
    )


def staffing_evidence(
    plant: Plant, thresholds: Thresholds = Thresholds(), by_week: bool = True
) -> DataFrame:
    """Compare each department's headcount per working day with its weekly mean, alongside that day's output.

    If ``by_week`` is false, the mean is computed over the entire log.
    """
    attendance_df = join_department(
        plant.log.select("employee_id", "task_date").distinct(), plant
    )
    headcount_df = attendance_df.groupBy("task_date", "dept_id").agg(
        F.count("*").alias("active_employees")
    )
    dept_days_df = (
        _cross_join_departments(
            aggregate_output(plant, "task_date").select("task_date", "bikes_completed"),
            plant,
        )
        .join(headcount_df, ["task_date", "dept_id"], "left")
        .fillna(0, "active_employees")
        .withColumn("week", period_start("week") if by_week else F.lit(0))
    )
    week_mean = Ratio("total_active_employees", "group_size")
    return with_group_totals(
        dept_days_df, ["active_employees"], ["dept_id", "week"]
    ).select(
        "task_date",
        "dept_id",
        "active_employees",
        week_mean.rounded.alias("week_mean"),
        (F.col("active_employees") < week_mean.value).alias("understaffed"),
        "bikes_completed",
        (F.col("bikes_completed") < thresholds.daily_bikes).alias("below_target"),
    )


def _aggregate_flagged_task_employees(
    plant: Plant, as_of: date | None, thresholds: Thresholds
) -> DataFrame:
    """Return trailing-week counts per known employee for each task that failed the on-time check."""
    week_log_df = trailing_week(plant.log, as_of or next_business_day(plant.log))
    group_keys = ["task_id", "employee_id"]
    employee_tasks_df = materialize(
        aggregate_log(week_log_df, *group_keys).select(
            *group_keys, "tasks_logged", "on_time_tasks"
        )
    )
    task_totals_df = employee_tasks_df.groupBy("task_id").agg(
        F.sum("on_time_tasks").alias("task_on_time"),
        F.sum("tasks_logged").alias("task_rows"),
    )
    flagged_df = with_task_name(
        task_totals_df.where(_TASK_ON_TIME_PCT.value < thresholds.on_time_pct), plant
    )
    matched_df = with_employee(employee_tasks_df, plant).select(
        *employee_tasks_df.columns, "department_id"
    )
    # There is at most one flagged row per known task, so the size of the task table bounds the broadcast.
    return matched_df.join(
        F.broadcast(flagged_df) if fits_broadcast(plant.tasks) else flagged_df,
        "task_id",
    )


def task_peer_evidence(
    plant: Plant, as_of: date | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare employee and overall on-time rates for each task that failed the on-time check, ranked lowest first."""
    peers_df = _aggregate_flagged_task_employees(plant, as_of, thresholds).withColumn(
        "rate", ON_TIME_PCT.value
    )
    return rank_with_ties(peers_df, "rate", ["task_id"], name="peer_rank").select(
        "task_id",
        "employee_id",
        "task_name",
        _TASK_ON_TIME_PCT.rounded.alias("task_on_time_pct"),
        "tasks_logged",
        ON_TIME_PCT.rounded.alias("on_time_pct"),
        (ON_TIME_PCT - _TASK_ON_TIME_PCT).rounded.alias("gap_points"),
        "peer_rank",
    )


def peer_pairings(
    plant: Plant,
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
    shared_badges: Collection[str] = (),
) -> DataFrame:
    """Pair each employee below the on-time threshold on a flagged task with a colleague who met it on that task.

    Partners come from the same department and are suggested at most once per task. The employee with the most missed
    deadlines is paired with the colleague with the most on-time tasks. ``partner_id`` is null if no partner remains or
    the employee has no department. IDs in ``shared_badges`` identify terminals rather than people and are excluded.
    """
    group_keys = ["task_id", "department_id"]
    employees_df = _aggregate_flagged_task_employees(plant, as_of, thresholds).where(
        ~F.col("employee_id").isin(list(shared_badges))
    )
    employees_df = employees_df.withColumn(
        "behind", ON_TIME_PCT.value < thresholds.on_time_pct
    )
    priority = F.expr("if(behind, tasks_logged - on_time_tasks, on_time_tasks)")
    ranked_df = with_row_number(
        employees_df,
        [priority.desc(), "employee_id"],
        [*group_keys, "behind"],
        name="pair_no",
    )
    employee_struct = F.struct("employee_id", ON_TIME_PCT.rounded.alias("on_time_pct"))
    pairs_df = ranked_df.groupBy(*group_keys, "task_name", "pair_no").agg(
        F.max(F.when(F.col("behind"), employee_struct)).alias("learner"),
        F.max(
            F.when(F.expr("NOT behind AND department_id IS NOT NULL"), employee_struct)
        ).alias("partner"),
    )
    return pairs_df.where("learner IS NOT NULL").selectExpr(
        "task_id",
        "task_name",
        "department_id",
        "pair_no",
        "learner.*",
        "partner.employee_id AS partner_id",
        "partner.on_time_pct AS partner_on_time_pct",
    )
