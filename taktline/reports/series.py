"""The four time series used for forecasting. Dates with no activity are omitted rather than zero-filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import Ratio
from taktline.functions.metrics import AVG_EXACT_DURATION, ON_TIME_PCT
from taktline.functions.periods import period_start
from taktline.operators.comparison import with_group_totals
from taktline.operators.filters import completed_units
from taktline.operators.joins import join_department
from taktline.operators.stacking import union_by_name, union_with_label
from taktline.operators.tally import roll_up, aggregate_log
from taktline.sources.plant import Plant

WHOLE_PLANT = "ALL"
SERIES_KEY = ["topic", "series_id"]


def daily_bike_output(plant: Plant) -> DataFrame:
    """Return ``(ds, y)``: the number of distinct bikes that reached the final task on each date."""
    by_date = completed_units(plant).groupBy(F.col("task_date").alias("ds"))
    return by_date.agg(F.count_distinct("bike_unit_id").alias("y"))


def weekly_on_time_rate(plant: Plant) -> DataFrame:
    """Return ``(ds, y)``: the weekly on-time percentage, where ``ds`` is the Monday of the week."""
    return aggregate_log(plant.log, period_start("week").alias("ds")).select(
        "ds", ON_TIME_PCT.rounded.alias("y")
    )


def daily_task_duration(plant: Plant) -> DataFrame:
    """Return ``(ds, series_id, y)``: the mean duration per logged task and date, in minutes measured to the second."""
    daily_totals = aggregate_log(
        plant.log, F.col("task_date").alias("ds"), F.col("task_id").alias("series_id")
    )
    return daily_totals.select("ds", "series_id", AVG_EXACT_DURATION.rounded.alias("y"))


def daily_dept_throughput(plant: Plant) -> DataFrame:
    """Return ``(ds, series_id, y)``: the number of log rows per department and date."""
    shifts = join_department(
        aggregate_log(plant.log, "task_date", "employee_id"), plant
    )
    daily_totals = roll_up(shifts, "task_date", "dept_id")
    return daily_totals.selectExpr(
        "task_date AS ds", "dept_id AS series_id", "tasks_logged AS y"
    )


SERIES = {
    "bike_output": daily_bike_output,
    "on_time_rate": weekly_on_time_rate,
    "task_duration": daily_task_duration,
    "dept_throughput": daily_dept_throughput,
}


def register_series_view(plant: Plant, topic: str) -> DataFrame:
    """Return a topic's series sorted by date and register it as a temp view named after its builder function."""
    build_series = SERIES[topic]
    series = build_series(plant)
    sorted_series = series.orderBy(*(name for name in series.columns if name != "y"))
    sorted_series.createOrReplaceTempView(build_series.__name__)
    return sorted_series


def series_points(plant: Plant, topics: tuple[str, ...] = tuple(SERIES)) -> DataFrame:
    """Return ``(topic, series_id, ds, y)`` for the given topics, dropping rows where ``y`` is null."""

    def normalize_series(series: DataFrame) -> DataFrame:
        series_id = (
            F.col("series_id") if "series_id" in series.columns else F.lit(WHOLE_PLANT)
        )
        return series.select(
            series_id.alias("series_id"), "ds", F.col("y").cast("double")
        ).where("y IS NOT NULL")

    shared_scan_topics = {"on_time_rate", "task_duration"}
    if not shared_scan_topics <= set(topics):
        return union_with_label(
            "topic", {topic: normalize_series(SERIES[topic](plant)) for topic in topics}
        )
    other_series = (
        series_points(plant, (topic,))
        for topic in topics
        if topic not in shared_scan_topics
    )
    return union_by_name([_on_time_and_duration_points(plant), *other_series])


def _on_time_and_duration_points(plant: Plant) -> DataFrame:
    """Compute the ``on_time_rate`` and ``task_duration`` series in a single scan of the log."""
    keys_expr = f"""stack(2, 'task_duration', task_id, task_date, 'on_time_rate', '{WHOLE_PLANT}', trunc(task_date, 'week'))
        AS (topic, series_id, ds)"""
    totals = roll_up(
        aggregate_log(plant.log, "task_date", "task_id").selectExpr("*", keys_expr),
        *SERIES_KEY,
        "ds",
    )
    y = F.when(F.col("topic") == "on_time_rate", ON_TIME_PCT.rounded).otherwise(
        AVG_EXACT_DURATION.rounded
    )
    return totals.select(*SERIES_KEY, "ds", y.alias("y")).where("y IS NOT NULL")


def flag_outliers(
    points: DataFrame, z: float = 3, baseline: float | None = None
) -> DataFrame:
    """Compute z-scores per series and flag points more than ``z`` standard deviations from the mean as ``outlier``.

    ``gap_pct`` is the percentage difference from ``baseline``, which defaults to the series mean. Values are scaled to
    integer hundredths, so a constant series has exactly zero variance and a point exactly at the threshold is not
    flagged.
    """
    y_scaled = F.expr("CAST(round(100 * y) AS DECIMAL(18, 0))")
    sums = with_group_totals(
        points.withColumns({"h": y_scaled, "hh": y_scaled * y_scaled}),
        ["h", "hh"],
        SERIES_KEY,
    )
    scaled_deviation = "(group_size * h - total_h)"
    scaled_variance = "group_size * (group_size * total_hh - total_h * total_h)"
    z_squared = Ratio(
        f"{scaled_deviation} * {scaled_deviation} * (group_size - 1)", scaled_variance
    ).value
    mean = Ratio("total_h", "100 * group_size").value
    reference = mean if baseline is None else F.lit(float(baseline))
    return sums.select(
        *points.columns,
        mean.alias("series_mean"),
        (F.signum(F.expr(scaled_deviation)) * F.sqrt(z_squared)).alias("z_score"),
        F.try_divide(100 * (F.col("y") - reference), F.abs(reference)).alias("gap_pct"),
        F.coalesce(z_squared > z * z, F.lit(False)).alias("outlier"),
    )
