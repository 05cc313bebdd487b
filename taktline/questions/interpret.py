"""Parse a table of plain-English questions into structured fields using keyword cues and the name resolver.

No grammar is used. Keywords identify the metric, period and breakdown; the remaining words are either entity names or
trigger a clarification request. A follow-up inherits any unspecified fields from earlier turns.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.periods import PRIOR_BUSINESS_DAY, past_period
from taktline.operators.joins import lookup
from taktline.operators.running import cumulative_aggregate
from taktline.questions import vocabulary as words
from taktline.questions.names import ENTITY_COLUMNS, resolve_phrases
from taktline.questions.report_figures import REPORT_SPECS
from taktline.questions.set_forms import FIELDS, parse_template_questions
from taktline.session import run_concurrently, materialize, spread
from taktline.sources.plant import Plant

STEP_KEY = ["conversation_id", "step"]


def _whole_word_pattern(cue: str) -> str:
    return rf"(?i)(?<![\pL\d-])(?:{cue})(?![\pL\d-])"


def _matches_cue(cue: str, text: str = "text") -> str:
    return f"{text} RLIKE r'{_whole_word_pattern(cue)}'"


def _extract_cue(cue: str, text: str = "text") -> str:
    """Return SQL that extracts the cue's first capture group in lowercase."""
    return f"lower(regexp_extract({text}, r'{_whole_word_pattern(cue)}'))"


def _extract_number(cue: str) -> str:
    return f"try_cast({_extract_cue(cue)} AS DOUBLE)"


def _first_matching_cue(cues: dict[str, str], text: str = "text") -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {_matches_cue(cue, text)} THEN '{name}'"
            for name, cue in cues.items()
        )
        + " END"
    )


def _period_cues() -> dict[str, str]:
    """Map each period cue to a SQL expression for the period name.

    A month or quarter without a year resolves to the most recent one that has started.
    """
    date = r"\d{4}-\d\d-\d\d"
    year = r"(?<!top |bottom |below |under |above |than )((?:19|20)\d\d)"
    period_literal = r"(\d{4}-(?:\d\d-\d\d|\d\d|q\d))"
    date_range = f"(?:from|between) ({date} (?:to|and) {date})"
    month = rf"{words.MONTH_PATTERN}( \d\d?(?:st|nd|rd|th)?)?"
    quarter = r"q(\d)"
    last_n_months = r"(?:last|past) (\d{1,4}) months?"
    trailing = r"(?:last|past|previous) (\d{1,4}) (?:days?|weeks?)"
    upcoming = r"next (\d{1,4}) (?:days?|weeks?)"
    matches = partial(_matches_cue, text="period_words")
    extract = partial(_extract_cue, text="period_words")
    month_no = f"find_in_set(left({extract(month)}, 3), '{','.join(name[:3] for name in words.MONTHS)}')"
    quarter_no = f"int({extract(quarter)})"
    day_no = f"lpad(nullif({extract(r'(\d\d?)(?:st|nd|rd|th)?')}, ''), 2, '0')"
    days_per_unit = f"if({matches('weeks?')}, 7, 1)"

    def resolve_year(date_part: str, number: str) -> str:
        default_year = f"year(date(asked_at) - 1) - int({number} > {date_part}(date(asked_at) - 1))"
        return f"if({matches(year)}, int({extract(year)}), {default_year})"

    return {
        date_range: f"regexp_replace({extract(date_range)}, ' .+ ', '..')",
        period_literal: f"upper({extract(period_literal)})",
        quarter: f"format_string('%d-Q%d', {resolve_year('quarter', quarter_no)}, {quarter_no})",
        month: f"concat_ws('-', format_string('%d-%02d', {resolve_year('month', month_no)}, {month_no}), {day_no})",
        last_n_months: f"concat('last_', {extract(last_n_months)}, '_months')",
        year: extract(year),
        trailing: f"concat('trailing_', int({extract(trailing)}) * {days_per_unit})",
        upcoming: f"concat('next_', int({extract(upcoming)}) * {days_per_unit})",
        "yesterday|(last|previous|prior) (business|working) day": f"'{PRIOR_BUSINESS_DAY}'",
        "today": "string(date(asked_at))",
        "tomorrow": "string(date(asked_at) + 1)",
        "last week": "'last_week'",
        "this week": "'trailing_7'",
        "next week": "'next_7'",
        "last month": "'last_month'",
        "this month": "left(string(date(asked_at) - 1), 7)",
        "next month": "'next_month'",
        "last quarter": "year(add_months(date(asked_at), -3)) || '-Q' || quarter(add_months(date(asked_at), -3))",
        "last year": "string(year(asked_at) - 1)",
        "this year|over the year|year[- ]to[- ]date|ytd": "'year_to_date'",
    }


def _split_into_steps(questions: DataFrame) -> DataFrame:
    """Split compound questions into one row per step.

    "Which ... and who ..." becomes two steps, so that the second can build on the first. So does a question about
    "both" of two metrics, which is rewritten as a question about the first and a follow-up about the second.
    """
    metric_pattern = (
        f"(?:{'|'.join(spec.cue for spec in words.METRIC_SPECS.values())})(?: rate)?"
    )
    both_pattern = f"(?i)both (?<one>{metric_pattern}) and (?<other>{metric_pattern})(?<rest>[^?]*)"
    rewritten = F.regexp_replace(
        F.coalesce("question", F.lit("")),
        both_pattern,
        "${one}${rest} and what about ${other}",
    )
    parts = F.posexplode(
        F.split(F.trim(rewritten), r"(?i),? and (?=(who|which|what|how)\b)")
    ).alias("part", "text")
    return questions.select("conversation_id", "turn", "asked_at", parts).selectExpr(
        "conversation_id", "struct(turn, part + 1 AS part) AS step", "asked_at", "text"
    )


def _period_bound_cue() -> str:
    return f"(since|after|before|until)(?= (?:{'|'.join(_period_cues())})\\b)"


def _parse_cues(texts: DataFrame) -> DataFrame:
    """Extract fields from the cues in each text. The period depends on the request date, so only its text is kept."""
    metric_cues = {name: spec.cue for name, spec in words.METRIC_SPECS.items()}
    periods, metrics = (
        f"regexp_extract_all(text, r'{_whole_word_pattern('|'.join(cues))}', 0)"
        for cues in (_period_cues(), metric_cues.values())
    )
    breakdowns = ", ".join(
        f"if({_matches_cue(cue)}, '{name}', NULL)"
        for name, cue in words.BREAKDOWN_CUES.items()
    )
    array_exprs = (
        f"{periods} AS periods",
        f"array_distinct(transform({metrics}, cue -> {_first_matching_cue(metric_cues, 'cue')})) AS metrics",
        f"array_compact(array({breakdowns})) AS breakdowns",
    )
    return texts.selectExpr("text", *array_exprs).selectExpr(
        "text",
        # In "how many tasks were late", the other metric takes precedence over the task count.
        "if(size(metrics) > 1, array_remove(metrics, 'tasks_logged'), metrics) AS meant",
        "if(size(meant) > 1, 'several', get(meant, 0)) AS metric",
        "array_join(periods, ' ') AS period_words",
        r"size(periods) - int(exists(periods, words -> words RLIKE r'^\d+$')) > 1 AS several_periods",
        f"{_extract_cue(_period_bound_cue())} AS bound",
        f"{_first_matching_cue(words.REPORT_CUES)} AS report",
        f"if(report NOT IN {tuple(REPORT_SPECS)}, NULL, get(breakdowns, 0)) AS breakdown",
        "'by ' || get(breakdowns, 1) AS second_breakdown",
        f"{_first_matching_cue(words.SORT_ORDER_CUES)} AS first_place",
        f"try_cast({_extract_cue(words.TOP_N)} AS BIGINT) AS places",
        f"struct({_extract_number(words.BELOW)} AS below, {_extract_number(words.ABOVE)} AS above) AS cutoff",
        f"{_matches_cue(words.TREND)} AS asks_trend",
        f"{_matches_cue(words.UNUSUAL)} AS asks_unusual",
        f"{_matches_cue('which|who')} AS singles_out",
        f"{_matches_cue(words.FORECAST)} AS looks_ahead",
        f"{_matches_cue(words.FOLLOW_UP)} AS follows_up",
        f"{_matches_cue(words.SENTENCE_START)} AS is_sentence",
        f"{_matches_cue(words.CHANGE_REQUEST)} AS wants_change",
        f"{_matches_cue(words.ROOT_CAUSE)} AS asks_why",
        f"{_matches_cue(words.ON_TOPIC)} AS on_topic",
    )


def _extract_name_candidates(texts: DataFrame) -> DataFrame:
    """Return ``(text, span, phrase, entity_kind)`` candidates for each span of unrecognized words.

    Each span is emitted whole and in parts, once per possible entity kind. An adjacent noun, as in "the packing team",
    determines the kind. Such a noun, a capital letter or a digit sets ``marked``, indicating a likely name; only marked
    phrases can be employee names.
    """
    noun_pattern = "|".join(words.ENTITY_NOUNS.values())
    cues = [
        *_period_cues(),
        _period_bound_cue(),
        *words.REPORT_CUES.values(),
        *words.BREAKDOWN_CUES.values(),
        *(spec.cue for spec in words.METRIC_SPECS.values()),
        *(words.TOP_N, words.BELOW, words.ABOVE, words.LOWEST_FIRST),
        *(
            words.FORECAST,
            words.FOLLOW_UP,
            words.ROOT_CAUSE,
            words.TREND,
            words.UNUSUAL,
        ),
        f"we|our|i|(?-i:a)|({noun_pattern})s",
        *words.STOP_WORDS,
    ]
    delimiter_pattern = rf"{_whole_word_pattern('|'.join(cues))}|['’]s\b|[?!;:]"
    trim_pattern = rf"(?:[\s,.]|\b(?:{words.CONNECTORS}|{noun_pattern})\b)+"

    def trim_span(span: Column) -> Column:
        return F.regexp_replace(span, rf"(?iU)^{trim_pattern}|{trim_pattern}$", "")

    parts = F.split("span", rf"(?i) (?:{words.CONNECTORS}) ")
    kind_hint = F.expr(_first_matching_cue(words.ENTITY_NOUNS, "piece"))
    kinds = F.when(kind_hint.isNull(), F.lit(list(words.ENTITY_NOUNS))).otherwise(
        F.array(kind_hint)
    )
    return (
        texts.withColumn("span", F.explode(F.split("text", delimiter_pattern)))
        .withColumn("piece", F.explode(F.array_union(F.array("span"), parts)))
        .select(
            "text",
            trim_span(F.col("span")).alias("span"),
            trim_span(F.col("piece")).alias("phrase"),
            (kind_hint.isNotNull() | F.col("piece").rlike(r"[\p{Lu}\d]")).alias(
                "marked"
            ),
            F.explode(kinds).alias("entity_kind"),
        )
        .where("phrase != '' AND (marked OR entity_kind != 'employee')")
    )


def _resolve_names(candidates: DataFrame, plant: Plant) -> DataFrame:
    """Resolve the task, employee and department in each text, reporting ambiguous (``unclear``) or ``unknown`` names.

    Each phrase resolves to its best-matching entity kind. Parts of a span are used only if the whole span has no match.
    Unmatched words that are not marked as a name are returned in ``unread``.
    """
    matches = materialize(resolve_phrases(candidates, plant))
    match_rank = f"""if(matched_by IS NULL, NULL, struct(
        find_in_set(matched_by, 'id,alias,words') AS stage, distance, candidates,
        find_in_set(entity_kind, '{",".join(words.ENTITY_NOUNS)}') AS preference, entity_kind, entity_id
    ))"""
    phrases = (
        lookup(candidates, matches, ["entity_kind", "phrase"], "left")
        .repartition("text")
        .groupBy("text", "span", "phrase")
        .agg(F.expr(f"min({match_rank}) AS fit"), F.bool_or("marked").alias("marked"))
        .selectExpr(
            "*",
            "bool_or(phrase = span AND fit IS NOT NULL) OVER (PARTITION BY text, span) AS whole",
            "count(*) OVER (PARTITION BY text, span) = 1 AS undivided",
        )
        .where("undivided OR whole = (phrase = span)")
    )
    id_exprs = {
        column: f"if(fit.entity_kind = '{kind}', fit.entity_id, NULL)"
        for kind, column in ENTITY_COLUMNS.items()
    }
    has_conflicting_ids = " OR ".join(
        f"min({id_expr}) != max({id_expr})" for id_expr in id_exprs.values()
    )
    return phrases.groupBy("text").agg(
        *(
            F.expr(f"min(if(fit.candidates = 1, {id_expr}, NULL)) AS {column}")
            for column, id_expr in id_exprs.items()
        ),
        F.expr(
            f"coalesce(min(if(fit.candidates > 1, phrase, NULL)), if({has_conflicting_ids}, min(span), NULL)) AS unclear"
        ),
        F.expr("min(if(fit IS NULL AND marked, phrase, NULL)) AS unknown"),
        F.expr("min(if(fit IS NULL AND NOT marked, phrase, NULL)) AS unread"),
    )


def _with_context(steps: DataFrame) -> DataFrame:
    """Forward-fill a follow-up's unspecified fields from earlier steps; any other question resets the context.

    After "which department ...?", a follow-up refers to the top-ranked department, which is not known yet. In that case
    ``<column>_from`` holds the step whose answer will supply it.
    """

    def build_context_entry(value: str, is_specified: str) -> Column:
        return F.expr(
            f"if({is_specified} OR NOT follows_up, struct(step, {value}), NULL)"
        )

    context = {
        name: build_context_entry(
            f"{name} AS value", "coalesce(metric, report) IS NOT NULL"
        )
        for name in ("metric", "report")
    }
    context |= {
        name: build_context_entry(f"{name} AS value", f"{name} IS NOT NULL")
        for name in ("period_name", "unread")
    }
    context["looks_ahead"] = build_context_entry(
        "looks_ahead AS value", "looks_ahead OR period_name IS NOT NULL"
    )
    mentions_entity = (
        f"coalesce(unclear, unknown, {', '.join(ENTITY_COLUMNS.values())}) IS NOT NULL"
    )
    context |= {
        name: build_context_entry(f"{name} AS value", mentions_entity)
        for name in ("unclear", "unknown")
    }
    resolved = {name: F.col(f"{name}.value") for name in context}
    for kind, column in ENTITY_COLUMNS.items():
        selects_entity = f"(singles_out AND breakdown <=> '{kind}')"
        context[column] = build_context_entry(
            f"{column} AS value, {selects_entity} AS awaited",
            f"{column} IS NOT NULL OR {selects_entity}",
        )
        resolved[f"{column}_from"] = F.expr(
            f"if({column}.awaited AND NOT breakdown <=> '{kind}', {column}.step, NULL)"
        )
        resolved[column] = F.expr(f"if(breakdown <=> '{kind}', NULL, {column}.value)")
    return cumulative_aggregate(
        steps.withColumns(context), list(context), F.max, ["step"], ["conversation_id"]
    ).withColumns(resolved)


def _route_step() -> Column:
    """Return the route: ``history``, ``report`` or ``forecast`` for an answerable step, otherwise a reason code."""
    no_task_filter, no_employee_filter, no_dept_filter = (
        f"{name} IS NULL AND {name}_from IS NULL" for name in ENTITY_COLUMNS.values()
    )
    has_forecast = f"""{no_employee_filter} AND CASE
        WHEN metric = 'on_time_pct' THEN {no_task_filter} AND {no_dept_filter}
        WHEN metric = 'avg_duration' THEN {no_dept_filter}
        ELSE metric IN ('bikes_completed', 'bikes_per_day', 'tasks_logged') AND {no_task_filter}
    END"""
    department_reports = tuple(
        name for name, spec in REPORT_SPECS.items() if spec.per_department
    )
    has_report_metrics = f"""report IN {tuple(REPORT_SPECS)} AND {no_task_filter} AND {no_employee_filter} AND NOT looks_ahead
        AND (report IN {department_reports} OR {no_dept_filter}) AND coalesce(breakdown = 'department', true)
        AND coalesce(cutoff.below, cutoff.above) IS NULL AND NOT asks_trend"""
    is_employee_utilization = f"metric <=> 'utilization_pct' AND (NOT ({no_employee_filter}) OR breakdown <=> 'employee')"
    needs_report = f"report IS NOT NULL AND NOT ({is_employee_utilization})"
    has_no_entity = "coalesce(unclear, task_id, employee_id, dept_id) IS NULL"
    return F.expr(f"""CASE
        WHEN wants_change THEN 'read_only'
        WHEN {needs_report} AND NOT ({has_report_metrics}) THEN 'see_report'
        WHEN coalesce(metric, report) IS NULL AND NOT on_topic AND ({has_no_entity} OR unread IS NOT NULL)
            THEN 'out_of_scope'
        WHEN report IS NULL AND coalesce(metric = 'several', true) THEN 'which_metric'
        WHEN unknown IS NOT NULL THEN 'unknown_name'
        WHEN unclear IS NOT NULL THEN 'which_name'
        WHEN unread IS NOT NULL THEN 'unread_words'
        WHEN {needs_report} THEN 'report'
        WHEN looks_ahead THEN if({has_forecast}, 'forecast', 'which_forecast')
        ELSE 'history'
    END""")


def _with_period_name(steps: DataFrame) -> DataFrame:
    """Add each step's ``period_name``. A step that mentions multiple periods gets a name that cannot be resolved."""
    period_cases = " ".join(
        f"WHEN {_matches_cue(cue, 'period_words')} THEN {name}"
        for cue, name in _period_cues().items()
    )
    bounded_range = """CASE bound
        WHEN 'since' THEN span.first_day || '..' || date(asked_at)
        WHEN 'after' THEN (span.last_day + 1) || '..' || date(asked_at)
        WHEN 'before' THEN '..' || (span.first_day - 1)
        WHEN 'until' THEN '..' || span.last_day
    END"""
    # An output comparison of two quarters is best answered by the report covering all quarters.
    compares_quarters = (
        "report <=> 'quarter_comparison' AND metric <=> 'bikes_completed'"
    )
    return (
        steps.withColumn(
            "named",
            F.expr(f"CASE WHEN several_periods THEN period_words {period_cases} END"),
        )
        .withColumn(
            "span", past_period("named", "date(asked_at)", "date(asked_at) - 1")
        )
        .withColumn(
            "period_name",
            F.expr(f"if({compares_quarters}, NULL, coalesce({bounded_range}, named))"),
        )
        .withColumn("report", F.expr(f"if({compares_quarters}, 'quarter', report)"))
        .drop("named", "span")
    )


def _apply_template_overrides(steps: DataFrame) -> DataFrame:
    """Override the cue-derived fields with the template's fields for turns that match a question template."""
    overrides = {name: f"form.{name}" for name in FIELDS if name != "sign"}
    overrides["first_place"] = "if(form.sign > 0, 'lowest', NULL)"
    source_step_columns = (name for name in steps.columns if name.endswith("_from"))
    overrides |= dict.fromkeys(
        ["unknown", "unclear", "unread", *source_step_columns], "NULL"
    )
    overrides |= dict.fromkeys(["follows_up", "looks_ahead", "asks_trend"], "false")
    return steps.withColumns(
        {
            name: F.expr(f"if(form IS NULL, {name}, {value})")
            for name, value in overrides.items()
        }
    )


def parse_questions(questions: DataFrame, plant: Plant) -> DataFrame:
    """Parse each ``(conversation_id, turn, asked_at, question)`` into one row per step, with fields and ``route``."""
    steps = materialize(_split_into_steps(questions))
    texts = spread(steps.select("text").distinct())
    template_exprs = (
        "conversation_id",
        "struct(turn, 1 AS part) AS step",
        f"struct({', '.join(FIELDS)}) AS form",
    )
    steps_with_cues, names, template_matches = run_concurrently(
        questions.sparkSession,
        lambda: materialize(
            _with_period_name(lookup(steps, materialize(_parse_cues(texts)), ["text"]))
        ),
        lambda: materialize(
            _resolve_names(materialize(_extract_name_candidates(texts)), plant)
        ),
        lambda: materialize(
            parse_template_questions(questions, plant).selectExpr(*template_exprs)
        ),
    )
    # A bare metric, period or name is a reply to a clarification request, so it completes the previous step.
    has_parsed_field = "coalesce(metric, period_name, breakdown, task_id, employee_id, dept_id) IS NOT NULL"
    parsed_steps = (
        lookup(steps_with_cues, names, ["text"], "left")
        .join(template_matches, STEP_KEY, "left")
        .withColumn(
            "follows_up",
            F.expr(
                f"follows_up OR step.part > 1 OR (NOT is_sentence AND {has_parsed_field})"
            ),
        )
        .withColumn("unread", F.coalesce("unread", "second_breakdown"))
    )
    return (
        _apply_template_overrides(
            _with_context(_apply_template_overrides(parsed_steps))
        )
        .withColumn("route", _route_step())
        .drop("form")
    )
