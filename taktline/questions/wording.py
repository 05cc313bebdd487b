"""SQL expressions that format replies. Values are shown with at most one decimal place and their unit."""

from taktline.questions.names import ENTITY_COLUMNS

# Replies that need no metric values, keyed by status.
_CANNED_REPLIES = {
    "read_only": "'I can look things up, but I cannot change any record.'",
    "out_of_scope": "'I only cover the assembly line: output, punctuality, durations, throughput and their forecasts.'",
    "see_report": "'That takes more than one figure; the ' || report || ' report has the answer.'",
    "which_metric": "'Do you mean output, the on-time rate, task duration or throughput?'",
    "which_forecast": "'I forecast plant output, the on-time rate, task durations and department throughput. Which?'",
    "which_name": """'"' || unclear || '" fits more than one. Which one do you mean?'""",
    "unknown_name": """'I know no task, department or employee called "' || unknown || '". Is it spelt right?'""",
    "unread_words": """'I cannot tell what "' || unread || '" asks for here. Could you put it another way?'""",
    "which_period": "'Which period do you mean? A year, a quarter, a month, a day or a range of days would do.'",
    "no_data": "'I have no figures for that selection. A wider period or fewer filters may help.'",
}
# Maximum number of list entries named in a reply. The underlying result rows still include all of them.
MAX_REPLY_ENTRIES = 5
_FORECAST_CAVEAT = "These are statistical estimates, not facts."
_ROOT_CAUSE_CAVEAT = "The log shows what happened but not why; these figures are a place to start looking."


def _format_value(value: str) -> str:
    return f"format_number({value}, '#,##0.#') || unit"


def _format_entry(entry: str) -> str:
    return f"{entry}.label || ' at ' || {_format_value(f'{entry}.value')}"


def named(entity_id: str, name: str) -> str:
    """Format an entity as ``Name (id)``, or as the id alone if the name is null."""
    return f"coalesce({name} || ' (' || {entity_id} || ')', {entity_id})"


def _format_scope() -> str:
    date_prefix = "if(question.first_day = question.last_day, 'on ', 'from ' || question.first_day || ' to ')"
    return f"""concat_ws(' ',
        'for ' || {named("task_id", "task_name")},
        'by ' || {named("employee_id", "employee_name")},
        'in ' || {named("dept_id", "department_name")},
        {date_prefix} || question.last_day
    )"""


def format_history_reply() -> str:
    """Format a single value, a trend, or a ranking's top and last entries. Time breakdowns add start and end values."""
    is_time_breakdown = f"breakdown NOT IN {tuple(ENTITY_COLUMNS)}"
    threshold_text = f"coalesce(' below ' || {_format_value('cutoff.below')}, ' above ' || {_format_value('cutoff.above')}, '')"
    entry_limit = f"least(coalesce(places, if(singles_out AND {threshold_text} = '', 1, NULL)), {MAX_REPLY_ENTRIES})"
    runners_up = f"array_join(transform(slice(leaders, 2, int({entry_limit}) - 1), next -> {_format_entry('next')}), ', ')"
    start_end_text = f"'began at ' || {_format_value('opening')} || ' and ended at ' || {_format_value('closing')}"
    ranking_reply = f"""concat_ws(' ',
        if({is_time_breakdown}, 'The ' || breakdown || ' of', NULL),
        first.label || ' had the ' || if(sign > 0, 'lowest ', 'highest ') || label || ',',
        {_format_value("first.value")} || ', ' || {_format_scope()} || '.',
        if(least({entry_limit}, compared) > 1, 'Next came ' || {runners_up} || '.', NULL),
        if(compared > {entry_limit}, 'Last of the ' || compared || {threshold_text} || ' was ' || {_format_entry("trailer")} || '.', NULL),
        if({is_time_breakdown} AND compared > 1, 'It ' || {start_end_text} || '.', NULL)
    )"""
    trend_reply = f"""concat(
        'By ', breakdown, ', the ', label, ' ', {start_end_text}, ' ', {_format_scope()}, '; the trend is ', direction, '.'
    )"""
    value_reply = f"'The ' || label || ' was ' || {_format_value('first.value')} || ' ' || {_format_scope()} || '.'"
    return f"CASE WHEN breakdown IS NULL THEN {value_reply} WHEN is_trend THEN {trend_reply} ELSE {ranking_reply} END"


def format_outlier_remark() -> str:
    """Format a remark on whether a value is an outlier, based on its ``flag``."""
    baseline_text = f"'; a day with these filters averages ' || {_format_value('history_mean')} || '.'"
    remark = f"if(flag = 'normal', 'That is within the usual range', 'That is extremely ' || flag) || {baseline_text}"
    return f"coalesce({remark}, 'I can only judge a single figure of throughput, output, punctuality or duration.')"


def format_report_reply() -> str:
    """Format all ``entries`` of a report, with their date range where applicable."""
    date_range_text = (
        "if(timeless, '', ' from ' || dates.first_day || ' to ' || dates.last_day)"
    )
    return f"label || {date_range_text} || ': ' || array_join(transform(entries, each -> {_format_entry('each')}), '; ') || '.'"


def format_forecast_reply() -> str:
    """Aggregate a request's series into one reply: each forecast with its interval and trend, then the caveat."""
    sentence = f"""concat(
        if(topic = 'on_time_rate', 'The weekly ', 'The daily '), label,
        ' of ', if(series_id = 'ALL', 'the plant', {named("series_id", "name")}),
        ' is projected at ', {_format_value("avg_forecast")},
        ', likely between ', {_format_value("avg_lower_bound")}, ' and ', {_format_value("avg_upper_bound")},
        '; the trend is ', trend, '.'
    )"""
    return f"concat_ws(' ', sort_array(collect_list({sentence})), '{_FORECAST_CAVEAT}')"


def format_final_answer() -> str:
    """Select the canned reply for the row's ``status``, falling back to its ``reply`` and ``remark``."""
    status_cases = " ".join(
        f"WHEN '{status}' THEN {reply}" for status, reply in _CANNED_REPLIES.items()
    )
    return f"CASE status {status_cases} ELSE concat_ws(' ', reply, remark, if(asks_why, '{_ROOT_CAUSE_CAVEAT}', NULL)) END"
