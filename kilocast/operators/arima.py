"""ARIMA for date-indexed series: candidate fitting, automatic model selection, and forecasts with intervals.

Each model is one DataFrame row containing the orders ``p``, ``d`` and ``q``; ``drift``; the ``ar`` and ``ma``
coefficients, lag 1 first; the residual ``variance``; and the final state of the series, newest first: the
``recent`` values and the last residuals, ``shocks``. Forecasts are column expressions over these rows.
"""

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.vectors import dot, total
from kilocast.operators.arma import ORDERS, WARM_UP, fit_orders
from kilocast.operators.decomposition import (
    SEASONS,
    Season,
    compute_model_components,
    with_off_grid_rows,
)
from kilocast.operators.frequency import resample_to_grid
from kilocast.operators.series import Layout, collect_sorted, repartition_series
from kilocast.operators.stationarity import (
    differences,
    with_differences,
    with_differencing_order,
)
from kilocast.operators.windows import labelled_windows

MAX_ORDER = WARM_UP
MAX_DIFFERENCES = 2
MIN_OBSERVATIONS = 30
MIN_VARIANCE = 1e-18


def with_candidate_fits(
    series: DataFrame, values_col: str, with_drift: Column
) -> DataFrame:
    """Replace the array column ``values_col`` with ``fits`` for all orders ``p + q <= 5``, lowest ``aic`` first.

    The date range bounds the size of each array. Orders with too few residuals to estimate are counted in
    ``skipped_orders``, but order (0, 0) is always fitted.
    """

    def score_fit(fit: Column) -> Column:
        log_likelihood = (
            -fit["n"]
            / 2
            * (F.ln(2 * math.pi * F.greatest(fit["variance"], F.lit(MIN_VARIANCE))) + 1)
        )
        aic = 2 * (fit["p"] + fit["q"] + 2) - 2 * log_likelihood
        field_names = (
            "p",
            "q",
            "n",
            "drift",
            "ar",
            "ma",
            "variance",
            "shocks",
            "converged",
        )
        fields = (fit[name].alias(name) for name in field_names)
        return F.struct(
            aic.alias("aic"), *fields, log_likelihood.alias("log_likelihood")
        )

    fitted = series.withColumn("fits", fit_orders(values_col, with_drift)).drop(
        values_col
    )
    return fitted.withColumns(
        {
            "fits": F.sort_array(F.transform("fits", score_fit)),
            "skipped_orders": len(ORDERS) - F.size("fits"),
        }
    )


def decompose(
    df: DataFrame, layout: Layout, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Infer each series' frequency, fill its gaps and decompose it. This is the first stage of auto-ARIMA.

    The grid is aligned with as many observations as possible. The rest are kept as rows with ``on_grid`` false.
    """
    resampled = resample_to_grid(
        repartition_series(df, layout), layout, through_most=True
    )
    return with_off_grid_rows(
        compute_model_components(resampled, layout, seasons), layout, seasons
    )


def fit_auto_arima(
    components: DataFrame, layout: Layout, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Fit one model per series to the ``adjusted`` values from :func:`decompose` (Hyndman and Khandakar 2008).

    KPSS tests select ``d``, then ``p`` and ``q`` are selected by lowest AIC. Drift is disabled when ``d`` is 2,
    where it would add a quadratic trend. Each model also includes the series' ``last_date``, ``last_value``,
    ``step_days``, final ``level_shift``, seasonal effects by phase, and all ``candidates``. Series with fewer
    than 30 observations are skipped.
    """
    time, on_grid = layout.time, F.col("on_grid")
    latest = F.max(
        F.struct(
            F.col(time).alias("last_date"), F.col(layout.value).alias("last_value")
        )
    )
    effects = (
        F.collect_set(F.when(on_grid, F.struct(season.phase(time), season.name)))
        for season in seasons
    )
    aggregated = (
        components.filter(F.col("observations") >= MIN_OBSERVATIONS)
        .groupBy(*layout.keys)
        .agg(
            collect_sorted(time, F.when(on_grid, F.col("adjusted"))).alias("_levels"),
            *(latest[name].alias(name) for name in ("last_date", "last_value")),
            F.first("step_days").alias("step_days"),
            F.max_by("level_shift", F.when(on_grid, F.col(time))).alias("level_shift"),
            *(
                F.map_from_entries(entries).alias(season.name)
                for season, entries in zip(seasons, effects)
            ),
        )
        .withColumn(
            "recent", F.slice(F.reverse("_levels"), 1, MAX_ORDER + MAX_DIFFERENCES)
        )
    )
    d = F.col("d")
    differenced = (
        F.when(d == 0, F.col("_levels"))
        .when(d == 1, F.col("changes"))
        .otherwise(differences("changes"))
    )
    kpss_results = with_differencing_order(aggregated, "_levels")
    series = kpss_results.select(
        *aggregated.columns, "d", differenced.alias("_values")
    ).drop("_levels")
    summaries = F.transform(
        "fits", lambda fit: fit.dropFields("drift", "ar", "ma", "shocks")
    )
    return (
        with_candidate_fits(series, "_values", F.col("d") < MAX_DIFFERENCES)
        .withColumns({"_best": F.get("fits", 0), "candidates": summaries})
        .select("*", "_best.*")
        .drop("_best", "fits")
    )


def build_difference_windows(df: DataFrame, layout: Layout, p: int) -> DataFrame:
    """Build ARIMA(p, 1, 0) training examples: each first difference, ``change``, with its ``p`` lags as ``x``."""
    return labelled_windows(with_differences(df, layout), layout.of("change"), p)


def critical_value(confidence: float) -> float:
    """Return the two-sided standard normal critical value for the given confidence level."""
    if not 0 <= confidence < 1:
        raise ValueError("The confidence level must be at least 0 and below 1")
    return NormalDist().inv_cdf((1 + confidence) / 2)


def forecast(models: DataFrame, horizon: int) -> DataFrame:
    """Return one row per model and ``step`` from 1 to ``horizon``, with its ``prediction`` and ``stderr``."""
    if horizon < 1:
        raise ValueError("The horizon must be at least 1")
    forecast_path = _run_ar_recursion(
        F.col("recent"),
        horizon,
        lambda step: F.col("drift")
        + dot(F.slice("ma", step, MAX_ORDER), F.col("shocks")),
    )
    # The impulse response (psi weights) determines how much each future residual adds to the forecast variance.
    weights = _run_ar_recursion(
        F.array(F.lit(1.0)),
        horizon,
        lambda step: F.coalesce(F.get("ma", step - 1), F.lit(0.0)),
    )
    variance = F.col("variance") * total(
        F.transform(F.slice("_response", 1, F.col("step")), lambda psi: psi * psi)
    )
    return (
        models.withColumn("_level_ar", _undifferenced_ar())
        .withColumn("_response", F.reverse(weights))
        .select(
            "*",
            F.posexplode(F.reverse(F.slice(forecast_path, 1, horizon))).alias(
                "_offset", "prediction"
            ),
        )
        .withColumn("step", F.col("_offset") + 1)
        .select(*models.columns, "step", "prediction", F.sqrt(variance).alias("stderr"))
    )


def forecast_auto_arima(
    models: DataFrame, horizon: int, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Run :func:`forecast` on auto-ARIMA models, add ``forecast_date`` and restore level shift and seasonality."""
    effects = {
        season.name: F.coalesce(
            F.try_element_at(season.name, season.phase("forecast_date")), F.lit(0.0)
        )
        for season in seasons
    }
    return (
        forecast(models, horizon)
        .withColumnRenamed("prediction", "trend")
        .withColumn(
            "forecast_date", F.date_add("last_date", F.col("step") * F.col("step_days"))
        )
        .withColumns(effects)
        .withColumn(
            "prediction", F.expr(" + ".join(["trend", "level_shift", *effects]))
        )
    )


def with_interval(forecasts: DataFrame, confidence: float) -> DataFrame:
    """Add the ``lower`` and ``upper`` bounds of the two-sided prediction interval."""
    half_width = critical_value(confidence) * F.col("stderr")
    return forecasts.withColumns(
        {
            "lower": F.col("prediction") - half_width,
            "upper": F.col("prediction") + half_width,
        }
    )


def _undifferenced_ar() -> Column:
    """Convert the ``ar`` coefficients on ``d``-th differences to coefficients on the undifferenced series."""

    def integrate(coefficients: Column, _: Column) -> Column:
        return F.zip_with(
            F.array_append(coefficients, 0.0),
            F.array_prepend(coefficients, -1.0),
            lambda a, b: a - b,
        )

    return F.aggregate(F.array_repeat(F.lit(0), F.col("d")), F.col("ar"), integrate)


def _run_ar_recursion(
    history: Column, steps: int, forcing_term: Callable[[Column], Column]
) -> Column:
    """Prepend ``steps`` values to ``history`` (newest first), each the AR prediction plus ``forcing_term(step)``."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        history,
        lambda acc, step: F.array_prepend(
            acc, forcing_term(step) + dot(F.col("_level_ar"), acc)
        ),
    )
