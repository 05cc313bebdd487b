"""Forecasting model used for all series: a linear trend, day-of-week offsets and a recent level shift.

* The trend and offsets are fitted by least squares. Demeaning within each weekday (Frisch and Waugh 1933) reduces the
  fit to sums, so all series are fitted at once with column expressions and a single shuffle.
* Points more than three standard deviations from the initial fit are outliers. They are excluded from the refit but
  widen the prediction interval. Consecutive trailing outliers, or a single one after a long gap, are instead treated
  as a new level that replaces the previous trend.
* The trend, offsets and level shift are each shrunk by the fraction attributable to noise (James and Stein 1961).
  A noise-free pattern is extrapolated exactly; a short, noisy series is forecast near its mean.
* For a noisy series with a full window of recent points, forecasts are clamped to within two of the series' standard
  deviations of the recent mean, regardless of the trend.

Each series has one point per date, so every window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.sources.schemas import column_names

MIN_POINTS = 10
DEFAULT_INTERVAL = 0.8
FORECAST_COLUMNS = ["forecast", "lower_bound", "upper_bound"]

MODEL_DDL = (
    "n_points bigint, first_ds date, last_ds date, mean_y double, fitted boolean, fit_rmse double, "
    "mid_x double, level double, slope double, offsets array<double>, step double, step_from date, "
    "noise double, slope_variance double, level_variances array<double>, "
    "new_level double, lowest double, highest double, most_error double"
)

# Minimum gap, in days, after which a single trailing outlier is treated as a new level.
_GAP_DAYS = 28
# A series is noise-free if its residual variance is no more than that caused by rounding to two decimals.
_ROUNDING_NOISE = 3e-5
# Maximum forecast drift from the recent mean and maximum standard error, in standard deviations of the series.
_MOST_DRIFT, _MOST_ERROR = 1.98, 1.5


def _with_sql_columns(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def _shrinkage_factor(signal: str, noise: str) -> str:
    """Return SQL for an effect's shrinkage factor, given its explained sum of squares and that expected from noise."""
    return f"greatest(1 - try_divide({noise}, {signal}), 0)"


def _weekday_array_sql(value: str, default: str) -> str:
    weekday_exprs = (
        f"coalesce(max(if(weekday = {day}, {value}, NULL)), {default})"
        for day in range(7)
    )
    return f"array({', '.join(weekday_exprs)})"


def _fit_least_squares(points: DataFrame, keys_sql: str) -> DataFrame:
    """Fit on the points flagged ``used`` and add the series' ``slope`` and ``noise`` (residual variance) to each row."""
    over_series = f"OVER (PARTITION BY {keys_sql})"
    over_weekday = f"OVER (PARTITION BY {keys_sql}, weekday)"
    with_weekday_means = _with_sql_columns(
        points,
        day_n=f"count(if(used, 1, NULL)) {over_weekday}",
        day_x=f"avg(if(used, x, NULL)) {over_weekday}",
        day_y=f"avg(if(used, y, NULL)) {over_weekday}",
    )
    with_sums = _with_sql_columns(
        with_weekday_means,
        odd=f"avg(if(used, 0, 1)) {over_series}",
        n=f"count(if(used, 1, NULL)) {over_series}",
        weekdays=f"sum(if(used, 1 / day_n, 0)) {over_series}",
        mid_x=f"avg(if(used, x, NULL)) {over_series}",
        level=f"avg(if(used, y, NULL)) {over_series}",
        sxx=f"sum(if(used, (x - day_x) * (x - day_x), 0)) {over_series}",
        sxy=f"sum(if(used, (x - day_x) * (y - day_y), 0)) {over_series}",
        syy=f"sum(if(used, (y - day_y) * (y - day_y), 0)) {over_series}",
    )
    return _with_sql_columns(
        with_sums,
        slope="try_divide(sxy, sxx)",
        noise="try_divide(greatest(syy - try_divide(sxy * sxy, sxx), 0), n - round(weekdays) - 1)",
    )


def _compute_residuals(points: DataFrame, keys_sql: str) -> DataFrame:
    """Fit, refit without outliers, shrink the trend and offsets, and add each point's residual as ``miss``."""
    initial_fit = _fit_least_squares(
        _with_sql_columns(
            points, x="double(unix_date(ds))", weekday="weekday(ds)", used="true"
        ),
        keys_sql,
    )
    # The tolerance term prevents floating-point error from being flagged as an outlier in a noise-free series.
    is_inlier = (
        "power(y - day_y - slope * (x - day_x), 2) <= 9 * noise + 1e-12 * (syy + 1)"
    )
    df = _fit_least_squares(
        _with_sql_columns(
            initial_fit, used=f"coalesce({is_inlier}, true)", raw_noise="noise"
        ),
        keys_sql,
    )
    df = _with_sql_columns(
        df, trails=f"age < min(if(used, age, NULL)) OVER (PARTITION BY {keys_sql})"
    )
    df = _with_sql_columns(
        df, slope_trust=_shrinkage_factor("slope * sxy", "2 * noise")
    )
    df = _with_sql_columns(
        df, offset="coalesce(day_y - level - slope_trust * slope * (day_x - mid_x), 0)"
    )
    explained_ss = f"sum(if(used, offset * offset, 0)) OVER (PARTITION BY {keys_sql})"
    df = _with_sql_columns(
        df, offset_trust=_shrinkage_factor(explained_ss, "(weekdays - 1) * noise")
    )
    return _with_sql_columns(
        df, miss="y - level - slope_trust * slope * (x - mid_x) - offset_trust * offset"
    )


# Aggregates that reduce the residuals to one row per series.
_SUMMARY_AGGREGATES = {
    "n_points": "count(*)",
    "first_ds": "min(ds)",
    "last_ds": "max(ds)",
    "mean_y": "avg(y)",
    "spread": "stddev_pop(y)",
    "mid_x": "max(mid_x)",
    "level": "max(level)",
    "slope": "max(slope_trust * slope)",
    "offsets": _weekday_array_sql("offset_trust * offset", "0"),
    # Outliers contribute as if just over three standard deviations from the fit. Trailing outliers contribute in full.
    "noise": "if(any(trails), max(raw_noise), max(noise * (1 + 8 * odd) + odd * odd * raw_noise))",
    "slope_variance": "max(try_divide(slope_trust * noise, sxx))",
    "level_variances": _weekday_array_sql(
        "noise * ((1 - offset_trust) / n + try_divide(offset_trust, day_n))",
        "max(noise / n)",
    ),
    "step_from": "min(if(recent, ds, NULL))",
    "recent_n": "count(if(recent, 1, NULL))",
    "drift": "avg(if(recent, miss, NULL))",
    "raw_noise": "max(raw_noise)",
    "squared_miss": "sum(miss * miss)",
    "recent_mean": "avg(if(recent, y, NULL))",
    "has_window": "max(age >= window)",
    "new_level": "avg(if(trails, y - offset_trust * offset, NULL))",
    "restarts": f"count_if(trails) > 1 OR max(x) - max(if(trails, NULL, x)) >= {_GAP_DAYS}",
}

# Mean-only fallback model, used when excluding outliers makes the fit markedly worse than predicting the mean.
_FLAT_MODEL = {
    "level": "mean_y",
    "slope": "0",
    "offsets": "array_repeat(0D, 7)",
    "step": "0",
    "noise": "spread * spread",
    "fit_rmse": "spread",
}


def fit(
    points: DataFrame, keys: Sequence[str], recent_points: int | Column = 30
) -> DataFrame:
    """Return one model row per series of ``(*keys, ds, y)`` points. ``fitted`` is false below ``MIN_POINTS`` points.

    ``recent_points`` is the number of most recent points used to estimate the level shift.
    """
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ds")))
    observations = points.where("y IS NOT NULL").select(
        *keys, "ds", F.col("y").cast("double")
    )
    ranked = observations.withColumns(
        {"age": recency_rank, "window": F.lit(recent_points)}
    )
    residuals = _compute_residuals(
        _with_sql_columns(ranked, recent="age <= window"), ", ".join(keys)
    )
    models = residuals.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in _SUMMARY_AGGREGATES.items())
    )
    level_shift = (
        f"drift * {_shrinkage_factor('recent_n * drift * drift', '4 * raw_noise')}"
    )
    models = _with_sql_columns(
        models, fitted=f"n_points >= {MIN_POINTS}", step=level_shift
    )
    rmse = "sqrt(greatest(squared_miss - recent_n * step * (2 * drift - step), 0) / n_points)"
    models = _with_sql_columns(models, fit_rmse=f"if(fitted, {rmse}, NULL)")
    fallback_exprs = {
        name: f"if(fit_rmse > 1.05 * spread, {sql}, {name})"
        for name, sql in _FLAT_MODEL.items()
    }
    should_clamp = (
        f"has_window AND raw_noise > {_ROUNDING_NOISE} + 1e-12 * spread * spread"
    )
    # The bounds apply to the level before offsets are added, so subtract the mean Monday-to-Friday offset.
    recent_level = "recent_mean - aggregate(slice(offsets, 1, 5), 0D, (total, offset) -> total + offset) / 5"
    models = _with_sql_columns(
        _with_sql_columns(models, **fallback_exprs),
        new_level="if(restarts, new_level, NULL)",
        lowest=f"if({should_clamp}, {recent_level} - {_MOST_DRIFT} * spread, NULL)",
        highest=f"if({should_clamp}, {recent_level} + {_MOST_DRIFT} * spread, NULL)",
        most_error=f"{_MOST_ERROR} * spread",
    )
    return models.selectExpr(*keys, *column_names(MODEL_DDL))


def predict(
    dated_models: DataFrame,
    interval: float = DEFAULT_INTERVAL,
    ceiling: float | Column | None = None,
) -> DataFrame:
    """Add ``forecast`` and its prediction interval to fitted model rows, each with a target date ``ts``.

    The interval accounts for noise and parameter uncertainty. All three values are clamped between 0 and ``ceiling``.
    """
    if not 0 < interval < 1:
        raise ValueError("the interval must lie between 0 and 1")
    centered_x = "(unix_date(ts) - mid_x)"
    trend_line = f"level + slope * {centered_x} + if(ts >= step_from, step, 0)"
    extrapolated = (
        f"least(greatest(coalesce(new_level, {trend_line}), lowest), highest)"
    )
    estimate = f"if(ts > last_ds, {extrapolated}, {trend_line}) + offsets[weekday(ts)]"
    std_error = f"least(sqrt(noise + level_variances[weekday(ts)] + slope_variance * {centered_x} * {centered_x}), most_error)"
    margin = f"{NormalDist().inv_cdf((1 + interval) / 2)}D * {std_error}"
    forecast_exprs = zip(
        FORECAST_COLUMNS, (estimate, f"{estimate} - {margin}", f"{estimate} + {margin}")
    )
    max_value = F.lit(ceiling).cast("double")
    return dated_models.where("fitted").withColumns(
        {
            name: F.least(F.expr(f"round(greatest({sql}, 0), 4)"), max_value)
            for name, sql in forecast_exprs
        }
    )


def weekdays_after(day: str, count: str) -> Column:
    """Return an array of the next ``count`` Monday-to-Friday dates. Both arguments are SQL expressions."""
    offset = f"(least(weekday({day}), 4) + i)"
    return F.expr(
        f"transform(sequence(1, {count}), i -> trunc({day}, 'week') + int({offset} div 5 * 7 + {offset} % 5))"
    )


def weeks_after(day: str, count: str) -> Column:
    """Return an array of the next ``count`` dates that fall on the same weekday as ``day``."""
    return F.expr(f"transform(sequence(1, {count}), i -> {day} + 7 * i)")
