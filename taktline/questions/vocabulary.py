"""English vocabulary for parsing questions. Each cue is a case-insensitive regular expression matched on whole words."""

from typing import NamedTuple

from taktline.functions.exact import StandardDeviation, Ratio, percent
from taktline.functions.metrics import (
    AVG_DELAY_LATE_ONLY,
    AVG_DURATION,
    AVG_VARIANCE,
    DURATION_STDEV,
    ON_TIME_PCT,
)


class MetricSpec(NamedTuple):
    """A metric's match pattern, display label, unit, calculation and forecast topic."""

    cue: str
    label: str
    unit: str
    figure: Ratio | StandardDeviation
    more_is_better: bool = False
    topic: str | None = None


MONTHS = "january february march april may june july august september october november december".split()
MONTH_PATTERN = f"({'|'.join([*MONTHS, 'sept', *(month[:3] for month in MONTHS)])})"

_UTILIZATION = "utili[sz]ation|(much|share) of the shift"

# When cues overlap, the first one takes precedence.
METRIC_SPECS = {
    "duration_stdev": MetricSpec(
        r"((in)?consisten\w+|unpredictable|standard deviation|varies( most| least)?)(( in| of)? durations?)?",
        "spread of durations",
        " minutes",
        DURATION_STDEV,
    ),
    "max_duration": MetricSpec(
        "max(imum)? durations?|longest (that|time|ever)",
        "longest duration",
        " minutes",
        Ratio("max_duration"),
    ),
    "missed_tasks": MetricSpec(
        r"(not|\w+n[\x27’]t)( \w+)? on[- ](time|schedule)|missed",
        "number of tasks not on time",
        "",
        Ratio("tasks_logged - on_time_tasks"),
    ),
    "bikes_per_day": MetricSpec(
        "(average|mean) daily (bike )?(output|production)|bikes a day",
        "mean daily output",
        " bikes",
        Ratio("daily_bikes", "days"),
        True,
        "bike_output",
    ),
    # Only valid per employee, where each day is one shift. Department utilization is handled by a report.
    "utilization_pct": MetricSpec(
        _UTILIZATION,
        "utilization",
        "%",
        percent("active_minutes", "shift_minutes * days"),
        True,
    ),
    "avg_variance": MetricSpec(
        "variance", "mean schedule variance", " minutes", AVG_VARIANCE
    ),
    "max_overrun": MetricSpec(
        "overruns?", "worst overrun", " minutes", Ratio("max_overrun")
    ),
    "avg_delay_late_only": MetricSpec(
        "(average|mean) delay|how late", "mean delay", " minutes", AVG_DELAY_LATE_ONLY
    ),
    "on_time_pct": MetricSpec(
        r"on[- ]time|punctual\w*|adherence|(on|(kept|keeps?) to( the)?) schedule",
        "on-time rate",
        "%",
        ON_TIME_PCT,
        True,
        "on_time_rate",
    ),
    "late_tasks": MetricSpec(
        "late|delays?|delayed", "number of late tasks", "", Ratio("late_tasks")
    ),
    "avg_duration": MetricSpec(
        "durations?|how long|(fast|quick|slow|long|short)(er|est)",
        "mean duration",
        " minutes",
        AVG_DURATION,
        topic="task_duration",
    ),
    "bikes_completed": MetricSpec(
        r"bikes?|output|produc\w+",
        "output",
        " bikes",
        Ratio("bikes_completed"),
        True,
        "bike_output",
    ),
    "tasks_logged": MetricSpec(
        "throughput|volume|task count|busiest|(many|most|fewest) tasks|tasks (completed|logged)",
        "throughput",
        " tasks",
        Ratio("tasks_logged"),
        True,
        "dept_throughput",
    ),
}

# Topics that need more than a filtered metric. The first six are answered with the report's metrics; for the others,
# the reply names the report to run.
REPORT_CUES = {
    "bottleneck": "bottlenecks?",
    "utilization": _UTILIZATION,
    "cycle time": "cycle times?",
    "age": "(average|mean) age|how old|(old|young)est( workforce)?",
    "headcount": "headcount|workforce|how many (employees|people)( work)?",
    "weekday": "(mon|tues|wednes|thurs|fri|week)days|days? of the week",
    "health_check": r"health check|performance issues?|underperform\w*|alerts?",
    "gender_distribution": "gender",
    "parallel_tasks": "in parallel",
    "department_tasks": "what does(?= .+ (department|team) do)",
    "task_prerequisites": rf"prerequisites?|depends? on|(done|completed|finished|come|comes) before(?! {MONTH_PATTERN}\b)",
    "quarter_comparison": r"q\d(?= .*\bq\d)",
}

ENTITY_NOUNS = {
    "task": "task|step",
    "department": "department|team",
    "employee": "employee|worker|badge",
}

_BREAKDOWN_PREFIX = r"(which|what|by|per|each|every|all|(top|bottom) \d+|(fast|quick|slow|busi|b)est|worst)"
_PLURAL_OR_UNNAMED = r"(s|(?! (?-i:[\p{Lu}\d])))"
_FILTER_LOOKAHEAD = "(?= (with|whose|below|under|above) )"
BREAKDOWN_CUES = {
    "task": f"{_BREAKDOWN_PREFIX} (task|step){_PLURAL_OR_UNNAMED}(?! (completed|logged|duration|volume|count))|tasks{_FILTER_LOOKAHEAD}",
    "department": f"{_BREAKDOWN_PREFIX} (department|team){_PLURAL_OR_UNNAMED}|(department|team)s{_FILTER_LOOKAHEAD}",
    "employee": f"{_BREAKDOWN_PREFIX} ((employee|worker){_PLURAL_OR_UNNAMED}|people)|(employees|workers|people){_FILTER_LOOKAHEAD}|who",
    "day": f"{_BREAKDOWN_PREFIX} days?|(?<!average |mean )daily",
    "week": f"{_BREAKDOWN_PREFIX} weeks?|weekly|week over week",
    "month": f"{_BREAKDOWN_PREFIX} months?|monthly|month over month",
    "quarter": f"{_BREAKDOWN_PREFIX} quarters?|quarterly",
}

TOP_N = r"((?<=top |bottom )[1-9]\d*|[1-9]\d*(?= (?:\w+est|worst|most|least)\b))"
BELOW = r"(?:below|under) (\d+(?:\.\d+)?)(?: ?%| percent| minutes)?"
ABOVE = r"(?:above|more than) (\d+(?:\.\d+)?)(?: ?%| percent| minutes)?"
LOWEST_FIRST = "lowest|bottom|fewest|fastest|quickest|shortest|most consistent|least(?! consistent)"
SORT_ORDER_CUES = {
    "lowest": f"{LOWEST_FIRST}|{BELOW}",
    "worst": "worst",
    "best": "best",
}
FORECAST = r"will|forecasts?|predict\w*|expect\w*|likely|projected|next|tomorrow|future|going forward"
TREND = (
    r"trend\w*|improv\w+|declin\w+|getting( better| worse)?|up or down|better or worse"
)
UNUSUAL = "unusual|normal|extreme"
FOLLOW_UP = r"^(and|now|what about|how about)|that|it|its|they|them|their|those|there|same|this (department|team|task)"
SENTENCE_START = (
    "what|which|who|where|how|why|any|is|are|was|were|has|have|do|does|did|will"
    "|show|give|tell|name|list|rank|set|compare|forecast|predict"
)
_CHANGE = (
    "add|change|delete|drop|insert|move|overwrite|remove|set(?! .+ against)|update"
)
CHANGE_REQUEST = f"^(please |can you |could you )*({_CHANGE})"
ROOT_CAUSE = r"why|caus\w+"
ON_TOPIC = r"we|our|assembly|line|plant|performance|numbers|figures|(task|step|department|team|employee|worker)s?"

# Words that do not affect the result. Any word that is not a stop word, cue or entity name prompts a clarification.
STOP_WORDS = """
    about across again against all also an any are as assembly at average be been best break broken build built by
    can compare compared complete completed completion could data did do does doing done down during each every
    exactly fewer figures finish finished from get give go had has have higher highest how in is just left like line
    list log logged look lower made make many me mean more most much my name need news number numbers of often okay
    on one only or over overall percentage performance period plant please problem rank rate rates report responsible
    run runs schedule set should show slowest so spend spent split take takes tell than the these this through time
    to took top total typical typically up us usually was were what when where which whose with worst would you
""".split()

# Words that can appear within a name, as in "Rim and Spoke Shop", or separate two names.
CONNECTORS = "and|for"
