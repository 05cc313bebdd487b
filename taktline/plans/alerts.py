"""Jobs for the health check, alert history and supporting evidence for findings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import REPORTING_DAY, SHARED_BADGES
from taktline.plans import sql_parts as sql
from taktline.reports import evidence, findings, health
from taktline.sources.plant import Plant
from taktline.standards import Thresholds

_LAST_WEEK_FILTER = "task_date BETWEEN DATE '2023-12-25' AND DATE '2023-12-31'"


def health_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Run the five threshold checks, returning a severity tier per entity and a suggestion for flagged entities."""
    return health.health_check(Plant.read(spark, data_dir), as_of, thresholds)


# SQL equivalent of health_check, excluding its two free-text columns.
HEALTH_TIERS_SQL = f"""
WITH checks(check_id, entity_id, n, d, bound, side) AS (
    SELECT 'T-1', task_id, 100 * {sql.ON_TIME_COUNT}, count(*), 90, -1 FROM {sql.TASK_ROWS} WHERE {_LAST_WEEK_FILTER}
    GROUP BY task_id
    UNION ALL
    SELECT 'T-2', task_id, 100 * {sql.ACTIVE_MINUTES}, count(actual_end_time) * baseline_min, 120, 1
    FROM {sql.TASK_ROWS} LEFT JOIN task_baseline USING (task_id) WHERE {_LAST_WEEK_FILTER} GROUP BY task_id, baseline_min
    UNION ALL
    SELECT 'T-3', employee_id, 100 * {sql.ACTIVE_MINUTES}, 540, 60, -1 FROM task_log JOIN employee USING (employee_id)
    WHERE task_date = (SELECT max(task_date) FROM task_log WHERE task_date < DATE '2024-01-01') GROUP BY employee_id
    UNION ALL
    SELECT 'T-4', dept_id, 100 * count(*) FILTER ({_LAST_WEEK_FILTER}),
           count(*) FILTER (task_date BETWEEN DATE '2023-12-18' AND DATE '2023-12-24'), 85, -1
    FROM department LEFT JOIN (FROM {sql.DEPT_ROWS}) USING (dept_id) GROUP BY dept_id
    UNION ALL
    SELECT 'T-5', task_date::VARCHAR, {sql.BIKES_COMPLETED}, 1, 25, -1 FROM task_log WHERE {_LAST_WEEK_FILTER} GROUP BY task_date
)
SELECT check_id, entity_id, if(d > 0, {sql.rounded("n", "d")}, NULL) AS metric_value, bound::DOUBLE AS threshold,
       past > 0 AS breached,
       CASE WHEN 100 * past > 15 * bound * d THEN 'CRITICAL'
            WHEN 100 * past > -2 * bound * d THEN 'WARNING'
            WHEN d > 0 THEN 'HEALTHY' END AS tier
FROM (SELECT *, if(d > 0, side * (n - bound * d), NULL) AS past FROM checks)
"""


def health_findings_evidence(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each finding with its contributing employees or understaffed departments and a suggestion citing them."""
    return findings.findings_with_evidence(
        Plant.read(spark, data_dir), as_of, thresholds
    )


# SQL equivalent of health_findings_evidence, excluding the suggestion text.
FINDING_FIGURES_SQL = f"""
WITH people AS (
    FROM task_log JOIN employee USING (employee_id) LEFT JOIN task_baseline USING (task_id) WHERE {_LAST_WEEK_FILTER}
), crews AS (
    SELECT task_date, dept_id, count(DISTINCT employee_id) FILTER (department_id = dept_id) AS n,
           sum(n) OVER (PARTITION BY dept_id) AS total, count(*) OVER (PARTITION BY dept_id) AS days
    FROM (SELECT *, unnest((SELECT list(dept_id) FROM department)) AS dept_id FROM task_log WHERE {_LAST_WEEK_FILTER})
    LEFT JOIN employee USING (employee_id) GROUP BY task_date, dept_id
), evidence(check_id, entity_id, evidence_id, evidence_value, evidence_norm) AS (
    SELECT 'T-1', task_id, employee_id, {sql.ON_TIME_PCT}, 90::DOUBLE FROM people
    GROUP BY task_id, employee_id HAVING 100 * {sql.ON_TIME_COUNT} < 90 * count(*)
    UNION ALL
    SELECT 'T-2', task_id, employee_id,
           {sql.rounded(f"100 * {sql.ACTIVE_MINUTES}", "count(actual_end_time) * baseline_min")}, 120
    FROM people WHERE baseline_min > 0 GROUP BY task_id, employee_id, baseline_min
    HAVING 100 * {sql.ACTIVE_MINUTES} > 120 * count(actual_end_time) * baseline_min
    UNION ALL
    SELECT 'T-5', task_date::VARCHAR, dept_id, n, {sql.rounded("total", "days")} FROM crews WHERE n * days < total
)
SELECT check_id, entity_id, evidence_id, tier, metric_value, threshold, evidence_value, evidence_norm
FROM ({HEALTH_TIERS_SQL}) LEFT JOIN evidence USING (check_id, entity_id) WHERE tier != 'HEALTHY'
"""


def task_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the on-time and duration checks as of every working day."""
    return evidence.task_alert_history(Plant.read(spark, data_dir))


TASK_ALERT_HISTORY_SQL = f"""
SELECT window_end, task_id, task_name, count(*) AS tasks_logged, {sql.ON_TIME_PCT} AS on_time_pct,
       {sql.rounded(f"100 * {sql.ACTIVE_MINUTES}", "baseline_min * count(actual_end_time)")} AS duration_pct,
       100 * {sql.ON_TIME_COUNT} < 90 * count(*) AS on_time_breached,
       100 * sum({sql.DURATION}) > 120 * baseline_min * count(actual_end_time) AS duration_breached
FROM {sql.TASK_ROWS}
LEFT JOIN (FROM task_baseline WHERE baseline_min > 0) USING (task_id)
JOIN (SELECT DISTINCT task_date AS window_end FROM task_log) ON task_date BETWEEN window_end - 6 AND window_end
GROUP BY window_end, task_id, task_name, baseline_min
"""


def dept_throughput_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly task counts per department, flagging week-over-week drops of more than 15%."""
    return evidence.dept_throughput_alert_history(Plant.read(spark, data_dir))


DEPT_THROUGHPUT_ALERT_HISTORY_SQL = f"""
WITH days AS (SELECT {sql.start_of("week")} AS week_start, count(DISTINCT task_date) AS n FROM task_log GROUP BY ALL),
weeks AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS monday FROM days),
counts AS (SELECT dept_id, {sql.start_of("week")} AS week_start, count(*) AS n FROM {sql.DEPT_ROWS} GROUP BY ALL)
SELECT d.dept_id, monday AS week_start, coalesce(days.n, 0)::INT AS working_days, coalesce(w.n, 0) AS tasks_logged,
       coalesce(p.n, 0) AS prior_tasks, {sql.rounded("100 * (tasks_logged - p.n)", "p.n")} AS change_pct,
       100 * tasks_logged < 85 * p.n AS breached
FROM (SELECT dept_id, unnest((SELECT list(monday) FROM weeks)) AS monday FROM department) d
LEFT JOIN days ON days.week_start = monday
LEFT JOIN counts w ON w.dept_id = d.dept_id AND w.week_start = monday
LEFT JOIN counts p ON p.dept_id = d.dept_id AND p.week_start = monday - 7
"""


def staffing_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily output with the target and report each department's staffing level."""
    return evidence.staffing_evidence(Plant.read(spark, data_dir))


STAFFING_EVIDENCE_SQL = f"""
WITH days AS (
    SELECT task_date, {sql.BIKES_COMPLETED} AS bikes, unnest((SELECT list(dept_id) FROM department)) AS dept_id
    FROM task_log GROUP BY task_date
), staffed AS (
    SELECT task_date, dept_id, bikes, coalesce(people, 0) AS n, sum(n) OVER week AS total, count(*) OVER week AS days
    FROM days
    LEFT JOIN (SELECT task_date, dept_id, count(DISTINCT employee_id) AS people FROM {sql.DEPT_ROWS} GROUP BY ALL)
    USING (task_date, dept_id)
    WINDOW week AS (PARTITION BY dept_id, {sql.start_of("week")})
)
SELECT task_date, dept_id, n AS active_employees, {sql.rounded("total", "days")} AS week_mean,
       n * days < total AS understaffed, bikes AS bikes_completed, bikes < 25 AS below_target
FROM staffed
"""


def task_peer_evidence(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare employee and task-level on-time rates for each task under 90% on time in the trailing week."""
    return evidence.task_peer_evidence(Plant.read(spark, data_dir), as_of)


TASK_PEER_EVIDENCE_SQL = f"""
WITH flagged AS (
    SELECT task_id, task_name, 100 * {sql.ON_TIME_COUNT} AS task_k, count(*) AS task_n
    FROM {sql.TASK_ROWS} WHERE {_LAST_WEEK_FILTER} GROUP BY ALL HAVING task_k < 90 * task_n
), people AS (
    SELECT task_id, employee_id, 100 * {sql.ON_TIME_COUNT} AS k, count(*) AS n
    FROM task_log JOIN employee USING (employee_id) WHERE {_LAST_WEEK_FILTER} GROUP BY ALL
)
SELECT task_id, employee_id, task_name, {sql.rounded("task_k", "task_n")} AS task_on_time_pct, n AS tasks_logged,
       {sql.rounded("k", "n")} AS on_time_pct, {sql.rounded("k * task_n - task_k * n", "n * task_n")} AS gap_points,
       rank() OVER (PARTITION BY task_id ORDER BY k / n) AS peer_rank
FROM flagged JOIN people USING (task_id)
"""


def peer_pairings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    shared_badges: Collection[str] = SHARED_BADGES,
) -> DataFrame:
    """Suggest a partner for each underperforming employee on a flagged task, excluding ``shared_badges``."""
    return evidence.peer_pairings(
        Plant.read(spark, data_dir), as_of, shared_badges=shared_badges
    )


PEER_PAIRINGS_SQL = f"""
WITH people AS (
    SELECT task_id, task_name, department_id, employee_id, {sql.ON_TIME_PCT} AS pct,
           100 * {sql.ON_TIME_COUNT} < 90 * count(*) AS behind, if(behind, count(*) - {sql.ON_TIME_COUNT}, {sql.ON_TIME_COUNT}) AS weight
    FROM {sql.TASK_ROWS} JOIN employee USING (employee_id)
    WHERE {_LAST_WEEK_FILTER} AND task_id IN (SELECT task_id FROM ({TASK_PEER_EVIDENCE_SQL}))
      AND employee_id NOT IN {list(SHARED_BADGES)}
    GROUP BY task_id, task_name, department_id, employee_id
), queued AS (
    SELECT *,
           row_number() OVER (PARTITION BY task_id, department_id, behind ORDER BY weight DESC, employee_id) AS pair_no
    FROM people
)
SELECT task_id, l.task_name, department_id, pair_no, l.employee_id, l.pct AS on_time_pct,
       p.employee_id AS partner_id, p.pct AS partner_on_time_pct
FROM (FROM queued WHERE behind) l LEFT JOIN (FROM queued WHERE NOT behind) p USING (task_id, department_id, pair_no)
"""
