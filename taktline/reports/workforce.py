"""Headcount and demographics by department. Employees without a known department are excluded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio, percent
from taktline.functions.facts import employee_age
from taktline.operators.comparison import with_group_totals
from taktline.operators.joins import staff
from taktline.operators.ranking import position
from taktline.sources.plant import Plant

_HEADCOUNT_PCT = percent("headcount", "total_headcount")


def workforce_by_department(plant: Plant, as_of: date | None = None) -> DataFrame:
    """Return headcount, workforce share and mean age per department, ranked by descending mean age."""
    departments = (
        staff(plant)
        .groupBy("dept_id", "dept_name")
        .agg(
            F.count("*").alias("headcount"),
            F.sum(employee_age(as_of)).alias("years"),
            F.count("birthday").alias("ages"),
        )
    )
    avg_age = Ratio("years", "ages")
    return with_group_totals(departments, ["headcount"]).select(
        "dept_id",
        "dept_name",
        "headcount",
        _HEADCOUNT_PCT.rounded.alias("share_pct"),
        avg_age.rounded.alias("avg_age"),
        position([avg_age.value.desc_nulls_last(), "dept_id"]).alias("age_rank"),
    )


def gender_distribution(plant: Plant, by_department: bool = True) -> DataFrame:
    """Return headcount and share by gender. Values are not normalized, and null is a separate group."""
    group_cols, label_cols = (["dept_id"], ["dept_name"]) if by_department else ([], [])
    counts = (
        staff(plant)
        .groupBy(*group_cols, "gender", *label_cols)
        .agg(F.count("*").alias("headcount"))
    )
    return with_group_totals(counts, ["headcount"], group_cols).select(
        *counts.columns, _HEADCOUNT_PCT.rounded.alias("share_pct")
    )
