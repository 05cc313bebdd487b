"""DuckDB SQL fragments shared across job definitions."""


def rounded(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers and rounds to two decimal places, half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    hundredths = f"((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"((sign({dividend}) * sign({divisor}) * {hundredths})::DOUBLE / 100)"


def start_of(grain: str, date_expr: str = "task_date") -> str:
    return f"date_trunc('{grain}', {date_expr})::DATE"


DURATION = "(floor(actual_end_time / 60) - floor(start_time / 60))::INT"
VARIANCE = "(floor(actual_end_time / 60) - floor(scheduled_end_time / 60))::INT"
ON_TIME_COUNT = "count(*) FILTER (actual_end_time <= scheduled_end_time)"
LATE_COUNT = "count(*) FILTER (actual_end_time > scheduled_end_time)"
BIKES_COMPLETED = "count(DISTINCT bike_unit_id) FILTER (task_id = 'T14')"
ACTIVE_MINUTES = f"coalesce(sum({DURATION}), 0)::BIGINT"
SHIFT_COUNT = "count(DISTINCT (employee_id, task_date))"

ON_TIME_PCT = rounded(f"100 * {ON_TIME_COUNT}", "count(*)")
AVG_DURATION = rounded(ACTIVE_MINUTES, "count(actual_end_time)")
AVG_EXACT_DURATION = rounded(
    "sum(actual_end_time - start_time)", "60 * count(actual_end_time)"
)
AVG_VARIANCE = rounded(f"sum({VARIANCE})", "count(actual_end_time)")
AVG_DELAY = rounded(
    f"sum({VARIANCE}) FILTER (actual_end_time > scheduled_end_time)", LATE_COUNT
)
DURATION_STDEV = f"round(stddev_samp({DURATION})::DECIMAL(30, 11), 2)::DOUBLE"
UTILIZATION_PCT = rounded(f"100 * {ACTIVE_MINUTES}", f"540 * {SHIFT_COUNT}")

TASKS = "(SELECT task_id, description AS task_name FROM assembly_task)"
STAFF = "(SELECT e.*, dept_id, description AS dept_name FROM employee e JOIN department ON department_id = dept_id)"
TASK_ROWS = f"task_log JOIN {TASKS} USING (task_id)"
DEPT_ROWS = f"task_log JOIN {STAFF} USING (employee_id)"
DEPT_TASK_ROWS = f"{DEPT_ROWS} JOIN {TASKS} USING (task_id)"

SERIES_POINTS = f"""(SELECT topic, series_id, ds, y::DOUBLE AS y FROM (
    SELECT 'bike_output' AS topic, 'ALL' AS series_id, task_date AS ds, {BIKES_COMPLETED} AS y
    FROM task_log WHERE task_id = 'T14' GROUP BY task_date
    UNION ALL SELECT 'on_time_rate', 'ALL', {start_of("week")} AS ds, {ON_TIME_PCT} FROM task_log GROUP BY ds
    UNION ALL SELECT 'task_duration', task_id, task_date, {AVG_EXACT_DURATION} FROM task_log GROUP BY task_id, task_date
    UNION ALL SELECT 'dept_throughput', dept_id, task_date, count(*) FROM {DEPT_ROWS} GROUP BY dept_id, task_date
) WHERE y IS NOT NULL)"""

EXECUTION_KEY = "bike_unit_id, task_id, task_date, start_time"
LATEST_REPORTS = f"""(
    SELECT * FROM task_feed
    QUALIFY row_number() OVER (PARTITION BY {EXECUTION_KEY} ORDER BY reported_at DESC, report_id DESC) = 1
)"""

STORED_FORECASTS = """(
    SELECT * REPLACE (coalesce(series_id, 'ALL') AS series_id) FROM (SELECT DISTINCT * FROM forecast_history)
)"""
