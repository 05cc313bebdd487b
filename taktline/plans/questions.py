"""Jobs for entity resolution and for answering structured requests and natural-language questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.plans import REPORTING_DAY
from taktline.plans import sql_parts as sql
from taktline.questions import names, set_forms
from taktline.questions.english import answer_conversations
from taktline.questions.extremes import flag_extreme_answers
from taktline.questions.forecasts import answer_forecast_requests
from taktline.questions.requests import answer_history_requests
from taktline.sources.plant import Plant, read_table

_CATALOGS = {
    "employee": "SELECT 'employee', employee_id, first_name || ' ' || last_name FROM employee",
    "task": "SELECT 'task', task_id, description FROM assembly_task",
    "department": "SELECT 'department', dept_id, description FROM department",
}
_STAGES = {
    "id": """
        SELECT mention_id, entity_id, 0 AS distance FROM mention JOIN entities USING (entity_kind)
        WHERE lower(trim(phrase, ' ')) = lower(trim(entity_id, ' '))""",
    "alias": """
        SELECT DISTINCT mention_id, entity_id, 0 AS distance
        FROM mention JOIN entities USING (entity_kind) JOIN entity_alias USING (entity_kind, entity_id)
        WHERE lower(trim(phrase, ' ')) = lower(trim(alias_text, ' '))""",
    "words": r"""
        WITH asked AS (
            SELECT mention_id, entity_kind, len(words) AS n, unnest(words) AS a, generate_subscripts(words, 1) AS place
            FROM (
                SELECT *, [lower(w) FOR w IN regexp_extract_all(phrase, '[\pL\p{Nd}]+')
                           IF entity_kind = 'employee' OR lower(w) NOT IN ('the', 'task', 'team', 'department')
                ] AS words
                FROM mention
            )
        ), known AS (SELECT *, lower(unnest(regexp_extract_all(name, '[\pL\p{Nd}]+'))) AS b FROM entities)
        SELECT mention_id, entity_id, sum(edits)::INT AS distance FROM (
            SELECT mention_id, entity_id, n, place, min(edits) AS edits FROM (
                -- levenshtein counts bytes, so each pair's characters are first recoded to single bytes.
                SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
                       array_to_string([chr(i::INT) FOR i IN range(1, 1 + length(alphabet))], '') AS codes,
                       levenshtein(translate(a, alphabet, codes), translate(b, alphabet, codes)) AS edits
                FROM asked JOIN known USING (entity_kind) WHERE a[:2] = b[:2]
            ) WHERE 10 * edits <= 3 * greatest(length(a), length(b)) GROUP BY ALL
        ) GROUP BY mention_id, entity_id, n HAVING count(*) = n""",
}


def _build_resolution_sql(entity_kinds: list[str], stages: list[str]) -> str:
    """Build SQL that finds each mention's best matches by brute-force comparison with every entity."""
    candidates_sql = " UNION ALL ".join(
        f"SELECT *, {priority} AS stage, '{stage}' AS matched_by FROM ({_STAGES[stage]})"
        for priority, stage in enumerate(stages)
    )
    return f"""(
        WITH entities(entity_kind, entity_id, name) AS ({" UNION ALL ".join(_CATALOGS[kind] for kind in entity_kinds)}),
        best AS (FROM ({candidates_sql}) QUALIFY rank() OVER (PARTITION BY mention_id ORDER BY stage, distance) = 1)
        SELECT mention_id, entity_kind, if(count(entity_id) = 1, min(entity_id), NULL) AS entity_id, matched_by,
               distance,
               count(entity_id) AS candidates, candidates > 1 AS ambiguous
        FROM mention LEFT JOIN best USING (mention_id) GROUP BY mention_id, entity_kind, matched_by, distance
    )"""


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-entered IDs and aliases to employees, tasks and departments."""
    return names.resolve_aliases(
        read_table(spark, data_dir, "mention"), Plant.read(spark, data_dir)
    )


RESOLVE_ALIASES_SQL = f"SELECT * EXCLUDE (entity_kind, distance) FROM {_build_resolution_sql(list(_CATALOGS), ['id', 'alias'])}"


def resolve_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match partial or misspelled employee names to employee IDs."""
    return names.resolve_employees(
        read_table(spark, data_dir, "mention"), Plant.read(spark, data_dir)
    )


RESOLVE_EMPLOYEES_SQL = f"""
SELECT mention_id, entity_id AS employee_id, distance, candidates, ambiguous
FROM {_build_resolution_sql(["employee"], ["id", "words"])} WHERE entity_kind = 'employee'
"""


def resolve_tasks_and_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve task and department mentions by ID, then alias, then fuzzy token match."""
    return names.resolve_tasks_and_departments(
        read_table(spark, data_dir, "mention"), Plant.read(spark, data_dir)
    )


RESOLVE_TASKS_AND_DEPARTMENTS_SQL = f"""
SELECT * FROM {_build_resolution_sql(["task", "department"], list(_STAGES))} WHERE entity_kind IN ('task', 'department')
"""


def named_employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics for each mention that resolves to exactly one employee."""
    return names.named_employee_performance(
        read_table(spark, data_dir, "mention"), Plant.read(spark, data_dir)
    )


NAMED_EMPLOYEE_PERFORMANCE_SQL = f"""
SELECT mention_id, employee_id, coalesce(n, 0) AS tasks_logged, on_time_pct, avg_duration
FROM ({RESOLVE_EMPLOYEES_SQL}) LEFT JOIN (
    SELECT employee_id, count(*) AS n, {sql.ON_TIME_PCT} AS on_time_pct, {sql.AVG_DURATION} AS avg_duration
    FROM task_log GROUP BY employee_id
) USING (employee_id) WHERE candidates = 1
"""


def request_batch_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all history requests, applying each request's own period and filters."""
    return answer_history_requests(
        read_table(spark, data_dir, "manager_request"), Plant.read(spark, data_dir)
    )


_FILTERS_APPLY = """coalesce(s.task_id = l.task_id, true) AND coalesce(s.employee_id = l.employee_id, true)
    AND (s.dept_id IS NULL OR s.dept_id = l.dept_id)"""

# CTEs for the history requests and the log rows matching each request's filters and period.
_REQUESTED_ROWS = rf"""
WITH requests AS (
    SELECT *, asked_at::DATE AS d, period_name IS NULL OR regexp_full_match(
        period_name,
        '\d{{4}}(-Q[1-4]|-0[1-9]|-1[0-2])?|last_week|last_month|year_to_date|trailing_[1-9]\d?\d?|prior_business_day'
    ) AS valid
    FROM manager_request WHERE topic = 'history'
), selected AS (
    SELECT request_id, task_id, employee_id, dept_id, day
    FROM (SELECT *, unnest((SELECT list(DISTINCT task_date) FROM task_log)) AS day FROM requests WHERE valid)
    QUALIFY CASE
        WHEN period_name IS NULL THEN true
        WHEN period_name = 'prior_business_day' THEN day = max(day) FILTER (day < d) OVER (PARTITION BY request_id)
        WHEN period_name = 'last_week' THEN date_trunc('week', day) = date_trunc('week', d - 7)
        WHEN period_name = 'last_month' THEN date_diff('month', day, d) = 1
        WHEN period_name = 'year_to_date' THEN day < d AND year(day) = year(d - 1)
        WHEN period_name LIKE 'trailing%' THEN d - day BETWEEN 1 AND try_cast(period_name[10:] AS INT)
        ELSE period_name IN (strftime(day, '%Y'), strftime(day, '%Y-%m'), strftime(day, '%Y-Q') || quarter(day))
    END
), logged AS (
    FROM task_log LEFT JOIN {sql.STAFF} USING (employee_id)
), requested AS (
    SELECT request_id, l.* FROM selected s JOIN logged l ON task_date = day WHERE {_FILTERS_APPLY}
)"""
REQUEST_BATCH_ANSWERS_SQL = f"""{_REQUESTED_ROWS}, figures AS (
    SELECT request_id, count(*) AS n, {sql.BIKES_COMPLETED} AS bikes, {sql.ON_TIME_PCT} AS on_time_pct,
           {sql.AVG_DURATION} AS avg_duration
    FROM requested GROUP BY request_id
)
SELECT request_id, CASE WHEN NOT valid THEN 'bad_period' WHEN n IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       if(valid, coalesce(n, 0), NULL) AS tasks_logged, if(valid, coalesce(bikes, 0), NULL) AS bikes_completed,
       on_time_pct, avg_duration
FROM requests LEFT JOIN figures USING (request_id)
"""


def extreme_answer_flags(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Flag each history request's metrics as high, low or normal against the daily history for the same filters."""
    return flag_extreme_answers(
        read_table(spark, data_dir, "manager_request"),
        Plant.read(spark, data_dir),
        deviations,
    )


_DAILY_FIGURES = f"""
    unnest(['tasks_logged', 'bikes_completed', 'on_time_pct', 'avg_duration']) AS metric_name,
    unnest([count(*) / count(DISTINCT task_date), {sql.BIKES_COMPLETED} / count(DISTINCT task_date),
            100 * {sql.ON_TIME_COUNT} / count(*), avg({sql.DURATION})]) AS figure"""

# Outlier flags only, without the explanatory note.
ANSWER_FLAGS_SQL = f"""{_REQUESTED_ROWS}, answers AS (
    SELECT request_id, count(DISTINCT task_date) AS answer_days, {_DAILY_FIGURES} FROM requested GROUP BY request_id
), history AS (
    SELECT request_id, metric_name, avg(figure) AS history_mean,
           if(count(DISTINCT figure) > 1, stddev_samp(figure), NULL) AS history_stdev
    FROM (
        SELECT request_id, {_DAILY_FIGURES}
        FROM (SELECT request_id, l.* FROM requests s JOIN logged l ON {_FILTERS_APPLY}) GROUP BY request_id, task_date
    )
    GROUP BY request_id, metric_name
)
SELECT request_id, metric_name, answer_days, figure AS answer_value, history_mean, history_stdev,
       CASE WHEN metric_name = 'on_time_pct' AND figure = 0 THEN 'low'
            WHEN abs(figure - history_mean) > 3 * history_stdev / sqrt(answer_days)
                THEN if(figure > history_mean, 'high', 'low')
            ELSE 'normal' END AS flag
FROM answers JOIN history USING (request_id, metric_name) WHERE figure IS NOT NULL
"""


def english_question_answering(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Generate a reply for each turn of the managers' conversations."""
    return answer_conversations(
        read_table(spark, data_dir, "manager_question"),
        Plant.read(spark, data_dir),
        as_of,
    ).replies


def english_answer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all result rows for templated ranking, threshold and breakdown questions."""
    return set_forms.answer_rows(
        read_table(spark, data_dir, "manager_question"), Plant.read(spark, data_dir)
    )


def english_report_answers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the metrics of each report requested by name, over that question's period."""
    return set_forms.report_rows(
        read_table(spark, data_dir, "manager_question"),
        Plant.read(spark, data_dir),
        as_of,
    )


def request_forecast_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each forecast request from the latest forecast run as of the request time."""
    requests, history = (
        read_table(spark, data_dir, name)
        for name in ("manager_request", "forecast_history")
    )
    return answer_forecast_requests(requests, history).drop("trend")


REQUEST_FORECAST_ANSWERS_SQL = rf"""
WITH requests AS (
    SELECT r.*, asked_at::DATE AS d, run_timestamp FROM manager_request r
    ASOF JOIN (SELECT DISTINCT topic, run_timestamp FROM forecast_history) h
    ON r.topic = h.topic AND asked_at >= run_timestamp
)
SELECT request_id, series_id, topic, run_timestamp, count(*) AS n_periods, avg(forecast) AS avg_forecast,
       avg(lower_bound) AS avg_lower_bound, avg(upper_bound) AS avg_upper_bound
FROM requests JOIN {sql.STORED_FORECASTS} USING (topic, run_timestamp)
WHERE coalesce(series_id = CASE topic WHEN 'task_duration' THEN task_id WHEN 'dept_throughput' THEN dept_id END, true)
  AND CASE
      WHEN period_name IS NULL THEN true
      WHEN period_name = 'next_month' THEN date_diff('month', d, ts) = 1
      WHEN regexp_full_match(period_name, 'next_[1-9]\d?\d?') THEN ts - d BETWEEN 1 AND try_cast(period_name[6:] AS INT)
      ELSE period_name = ts::VARCHAR
  END
GROUP BY ALL
"""
