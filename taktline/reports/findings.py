"""Health check findings joined with their supporting evidence.

Evidence identifies who or what breached the same threshold, not the root cause. Employees are reported only by badge
ID and logged work.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.metrics import ON_TIME_PCT, PCT_OF_BASELINE
from taktline.operators.filters import next_business_day, trailing_week
from taktline.operators.joins import (
    lookup,
    with_baseline,
    with_dept_name,
    with_employee,
)
from taktline.operators.stacking import union_by_name
from taktline.operators.tally import aggregate_log
from taktline.reports.evidence import staffing_evidence
from taktline.reports.health import severity_order, evaluate_threshold, health_check
from taktline.session import materialize_all
from taktline.sources.plant import Plant
from taktline.standards import Thresholds

_FINDING_KEY = ["check_id", "entity_id"]

# Templates appended to a finding's suggestion, formatted with evidence_name, evidence_value and evidence_norm.
_EVIDENCE_TEMPLATES = {
    "T-1": "Under badge %s it was on time in %s%% of runs, also short of %s%%; a word about that work may help.",
    "T-2": "Under badge %s it took %s%% of the baseline, also over %s%%; a word about that work may help.",
    "T-5": "%s had %s people logging work that day, against a mean of %s that week.",
}


def _find_breaching_employees(week_plant: Plant, thresholds: Thresholds) -> DataFrame:
    """Return known employees whose own work on a task breaches the on-time or duration threshold."""
    checks = {
        "T-1": evaluate_threshold(ON_TIME_PCT, thresholds.on_time_pct, thresholds),
        "T-2": evaluate_threshold(
            PCT_OF_BASELINE, thresholds.duration_pct, thresholds, is_maximum=True
        ),
    }
    check_results = F.inline(
        F.array(
            *(
                F.struct(F.lit(check_id).alias("check_id"), *cols)
                for check_id, cols in checks.items()
            )
        )
    )
    employee_tasks_df = with_baseline(
        with_employee(
            aggregate_log(week_plant.log, "task_id", "employee_id"), week_plant
        ),
        week_plant,
    )
    return (
        employee_tasks_df.select("task_id", "employee_id", check_results)
        .where("breached")
        .selectExpr(
            *(
                "check_id",
                "task_id AS entity_id",
                "employee_id AS evidence_id",
                "employee_id AS evidence_name",
            ),
            *("metric_value AS evidence_value", "threshold AS evidence_norm"),
        )
    )


def _find_understaffed_departments(week_plant: Plant) -> DataFrame:
    return with_dept_name(
        staffing_evidence(week_plant, by_week=False).where("understaffed"), week_plant
    ).selectExpr(
        *("'T-5' AS check_id", "string(task_date) AS entity_id"),
        *("dept_id AS evidence_id", "dept_name AS evidence_name"),
        *("double(active_employees) AS evidence_value", "week_mean AS evidence_norm"),
    )


def findings_with_evidence(
    plant: Plant,
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
    with_healthy: bool = False,
) -> DataFrame:
    """Return one row per flagged item and piece of evidence, most severe first. Items without evidence get one row.

    Evidence for a task lists the employees who individually breached its threshold. Evidence for a day lists the
    departments with a headcount below their trailing-week mean. ``with_healthy`` appends the healthy items.
    """
    as_of = as_of or next_business_day(plant.log)
    week_plant = plant.with_log(trailing_week(plant.log, as_of))
    results_df, evidence_df = materialize_all(
        health_check(plant, as_of, thresholds),
        union_by_name(
            [
                _find_breaching_employees(week_plant, thresholds),
                _find_understaffed_departments(week_plant),
            ]
        ),
    )
    flagged_df = results_df.where("tier != 'HEALTHY'")
    matched_df = lookup(evidence_df, flagged_df, _FINDING_KEY)
    unmatched_df = flagged_df.join(
        evidence_df.select(*_FINDING_KEY).distinct(), _FINDING_KEY, "left_anti"
    )
    findings_df = union_by_name(
        [
            matched_df,
            unmatched_df,
            *([results_df.where("tier = 'HEALTHY'")] if with_healthy else []),
        ]
    )

    formatted_values = [
        F.expr(f"format_number({col_name}, '0.##')")
        for col_name in ("evidence_value", "evidence_norm")
    ]
    template_exprs = (
        F.when(F.col("check_id") == check_id, template)
        for check_id, template in _EVIDENCE_TEMPLATES.items()
    )
    evidence_text = F.when(
        F.col("evidence_id").isNotNull(),
        F.printf(F.coalesce(*template_exprs), "evidence_name", *formatted_values),
    )
    return findings_df.orderBy(severity_order(), *_FINDING_KEY, "evidence_id").select(
        *(
            *_FINDING_KEY,
            "evidence_id",
            "tier",
            "metric_value",
            "threshold",
            "evidence_value",
            "evidence_norm",
        ),
        F.nullif(F.concat_ws(" ", "suggestion", evidence_text), F.lit("")).alias(
            "suggestion"
        ),
    )


def performance_alert(
    plant: Plant, as_of: date | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return findings followed by healthy items. If nothing is flagged, every row gets an all-healthy message."""
    findings_df = findings_with_evidence(plant, as_of, thresholds, with_healthy=True)
    all_healthy = findings_df.where("tier != 'HEALTHY'").isEmpty()
    return findings_df.fillna(
        "All items are healthy; no action is suggested." if all_healthy else "Healthy.",
        "suggestion",
    )
