"""Jobs that decompose daily series, test them for stationarity, and fit and apply ARIMA models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.errors import absolute_error, mae
from kilocast.operators import arima
from kilocast.operators.decomposition import SEASONS, classical_decomposition
from kilocast.operators.regression import fit_linear, predict
from kilocast.operators.series import (
    collect_sorted,
    collect_last_values,
    repartition_series,
    with_position,
)
from kilocast.operators.splits import TRAIN, split_at_date
from kilocast.operators.stationarity import (
    varies,
    with_differences,
    with_differencing_order,
)
from kilocast.plans.defaults import CONFIDENCE_LEVEL, EVAL_START
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.models import ModelStore
from kilocast.sources.series import DAILY, get_daily_values, read_daily
from kilocast.sources.tables import MULTIYEAR_DEMAND

MIN_ROWS = 60
WEEK_OF_LAGS = 7
COMPONENTS = (
    "trend",
    *(season.name for season in SEASONS),
    "spike",
    "level_shift",
    "remainder",
)


def seasonal_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each daily series into trend (centred 7-day mean), day-of-week seasonality and remainder."""
    components_df = classical_decomposition(
        read_daily(spark, source), DAILY.of("demand")
    )
    return components_df.select(
        "zone_id", "times", "demand", "trend", "seasonal", "remainder"
    )


def differencing_order_selection(spark: SparkSession, source: str) -> DataFrame:
    """Select the differencing order of each daily series with at least 30 rows using KPSS stationarity tests."""
    aggs = F.count("*").alias("n"), collect_sorted("times", "demand").alias("demands")
    series_df = (
        read_daily(spark, source)
        .groupBy("zone_id")
        .agg(*aggs)
        .filter(F.col("n") >= arima.MIN_OBSERVATIONS)
    )
    return with_differencing_order(series_df, "demands").select(
        "zone_id", "n", "kpss_level", "kpss_diff", "d"
    )


def arima_candidate_report(spark: SparkSession, source: str) -> DataFrame:
    """Fit all orders with ``p + q <= 5`` to each series' first differences and flag the fit with the lowest AIC.

    Series with fewer than 60 rows or with constant differences are excluded.
    """
    has_variation = varies(F.min("change"), F.max("change"), F.max(F.abs("value")))
    series_df = (
        with_differences(repartition_series(read_daily(spark, source), DAILY), DAILY)
        .filter("change IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            collect_sorted("times", "change").alias("changes"),
            has_variation.alias("changing"),
        )
        .filter(F.col("changing") & (F.size("changes") >= MIN_ROWS - 1))
    )
    fits_df = arima.with_candidate_fits(series_df, "changes", F.lit(True)).select(
        "zone_id", F.posexplode("fits")
    )
    fit_cols = (
        f"col.{name}"
        for name in (
            "p",
            "q",
            "n",
            "drift",
            "ar",
            "ma",
            "variance",
            "log_likelihood",
            "aic",
        )
    )
    return fits_df.select("zone_id", *fit_cols, (F.col("pos") == 0).alias("chosen"))


def arima_horizon_forecast(
    spark: SparkSession,
    source: str,
    *,
    p: int = WEEK_OF_LAGS,
    horizon: int = 14,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each series of at least 60 rows using ARIMA(p, 1, 0) with drift, including prediction intervals."""
    daily_df = read_daily(spark, source)
    fits_df = _fit_differenced_ar(arima.build_difference_windows(daily_df, DAILY, p), p)
    origin_aggs = [
        F.max("times").alias("origin"),
        collect_last_values("value", p + 1).alias("recent"),
    ]
    origins_df = with_position(daily_df, DAILY).groupBy("zone_id").agg(*origin_aggs)
    empty_array = F.array().cast("array<double>")
    models_df = fits_df.join(origins_df, "zone_id").withColumns(
        {
            "d": F.lit(1),
            "drift": F.col("bias"),
            "ar": F.reverse("weights"),
            "ma": empty_array,
            "shocks": empty_array,
        }
    )
    forecasts_df = arima.with_interval(arima.forecast(models_df, horizon), confidence)
    return forecasts_df.select(
        "zone_id", "step", "origin", "prediction", "stderr", "lower", "upper"
    )


def arima_interval_backtest(
    spark: SparkSession,
    source: str,
    *,
    p: int = WEEK_OF_LAGS,
    eval_start: date = EVAL_START,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Fit ARIMA(p, 1, 0) to the training period and report one-step holdout error and interval coverage."""
    examples_df = arima.build_difference_windows(read_daily(spark, source), DAILY, p)
    is_train = split_at_date("times", eval_start) == TRAIN
    half_width = arima.critical_value(confidence) * F.sqrt("variance")
    return (
        examples_df.filter(~is_train)
        .join(_fit_differenced_ar(examples_df.filter(is_train), p), "zone_id")
        .withColumns({"expected": predict("x", p), "half_width": half_width})
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            mae("change", "expected").alias("mae"),
            F.first("half_width").alias("half_width"),
            F.count_if(
                absolute_error("change", "expected") <= F.col("half_width")
            ).alias("covered"),
        )
    )


def arima_baseline_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "arima",
    eval_start: date = EVAL_START,
    horizon: int = 1,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Fit auto-ARIMA to each zone's training period and join the forecasts to the evaluation rows.

    Each row matches the first forecast step on or after its date; rows past the horizon use the last step. The
    models, with their orders, variance and AIC, overwrite those saved as ``model_name``.
    """
    daily_df = read_daily(spark, source)
    is_train = split_at_date("times", eval_start) == TRAIN
    store = ModelStore(spark, resolve_output_folder(spark, output))
    fit_and_save(store, model_name, daily_df.filter(is_train))
    forecasts_df = arima.with_interval(
        arima.forecast_auto_arima(store.load(model_name), horizon), confidence
    )
    steps_ahead = F.ceil(F.datediff("times", "last_date") / F.col("step_days"))
    forecast_cols = ["forecast_date", "p", "d", "q", "prediction", "lower", "upper"]
    return (
        daily_df.filter(~is_train)
        .join(forecasts_df, "zone_id")
        .filter(F.col("step") == F.least(steps_ahead, F.lit(horizon)))
        .select("zone_id", "times", F.col("value").alias("actual"), *forecast_cols)
    )


def fit_and_save(store: ModelStore, model_name: str, history: DataFrame) -> None:
    """Fit and save auto-ARIMA models and their decomposition, ``<model_name>_components``, overwriting both.

    Each model row includes the step size, orders, variance and AIC of the selected and rejected candidates.
    """
    components_df = store.save(
        f"{model_name}_components", arima.decompose(history, DAILY)
    )
    store.save(
        model_name,
        arima.fit_auto_arima(repartition_series(components_df, DAILY), DAILY),
    )


def arima_model_report(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    model_name: str = "arima",
    eval_start: date = EVAL_START,
    all_candidates: bool = False,
) -> DataFrame:
    """Summarise each zone's auto-ARIMA model: step size, orders, fit statistics, seasonality and level shifts.

    If ``store`` is set to the output folder of an earlier job, load ``model_name`` from it instead of fitting.
    """
    return _describe_models(
        _get_models(spark, source, store, model_name, eval_start), all_candidates
    )


def multiyear_season_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the auto-ARIMA model of each ``multiyear_demand`` series, where yearly seasonality is detectable."""
    daily_df = get_daily_values(MULTIYEAR_DEMAND.read(spark, source))
    return _describe_models(
        arima.fit_auto_arima(arima.decompose(daily_df, DAILY), DAILY),
        all_candidates=False,
    )


def arima_holdout_report(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    model_name: str = "arima",
    eval_start: date = EVAL_START,
    horizon: int = 14,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Report auto-ARIMA holdout error by forecast step, aggregated over all zones.

    ``naive_mae`` is the error of repeating the last known value, and ``coverage`` is the fraction of actual
    values within the prediction interval. See :func:`arima_model_report` for ``store``.
    """
    daily_df = read_daily(spark, source)
    is_train = split_at_date("times", eval_start) == TRAIN
    models_df = _get_models(spark, source, store, model_name, eval_start)
    forecasts_df = arima.with_interval(
        arima.forecast_auto_arima(models_df, horizon), confidence
    )
    return (
        daily_df.filter(~is_train)
        .join(
            forecasts_df.withColumnRenamed("forecast_date", "times"),
            ["zone_id", "times"],
        )
        .groupBy("step")
        .agg(
            F.count("*").alias("zones"),
            mae("value", "prediction").alias("mae"),
            mae("value", "last_value").alias("naive_mae"),
            F.avg(F.expr("int(value BETWEEN lower AND upper)")).alias("coverage"),
        )
    )


def arima_model_components(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = 14,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Decompose each zone's history and auto-ARIMA forecast into components that sum to ``value``.

    Every observation has a row. Its ``role`` is ``history`` if it was used for fitting, ``off_grid`` if it is
    not aligned to the zone's time step, and ``too_short`` if the zone has fewer than 30 observations and so no
    model. Additional rows are ``filled`` (imputed gaps) or ``forecast``; only forecasts have prediction intervals.
    """
    components = materialize(arima.decompose(read_daily(spark, source), DAILY))
    role = (
        F.when(~F.col("observed"), "filled")
        .when(F.col("observations") < arima.MIN_OBSERVATIONS, "too_short")
        .when(F.col("on_grid"), "history")
        .otherwise("off_grid")
    )
    history_df = components.select(
        "zone_id", "times", role.alias("role"), "value", *COMPONENTS
    )
    forecasts = arima.forecast_auto_arima(
        arima.fit_auto_arima(repartition_series(components, DAILY), DAILY), horizon
    )
    future_df = (
        arima.with_interval(forecasts, confidence)
        .withColumnsRenamed({"forecast_date": "times", "prediction": "value"})
        .withColumns(
            {"role": F.lit("forecast"), "spike": F.lit(0.0), "remainder": F.lit(0.0)}
        )
    )
    return history_df.unionByName(
        future_df.select(*history_df.columns, "lower", "upper"),
        allowMissingColumns=True,
    )


def _fit_differenced_ar(examples_df: DataFrame, p: int) -> DataFrame:
    fits_df = fit_linear(examples_df, DAILY.keys, "x", "change").withColumnRenamed(
        "mse", "variance"
    )
    return fits_df.filter(F.col("examples") + p + 1 >= MIN_ROWS)


def _get_models(
    spark: SparkSession,
    source: str,
    store: str | None,
    model_name: str,
    eval_start: date,
) -> DataFrame:
    if store:
        return ModelStore(spark, store).load(model_name)
    train_df = read_daily(spark, source).filter(
        split_at_date("times", eval_start) == TRAIN
    )
    return arima.fit_auto_arima(arima.decompose(train_df, DAILY), DAILY)


def _describe_models(models_df: DataFrame, all_candidates: bool) -> DataFrame:
    seasonality_flags = (
        F.exists(F.map_values(season.name), lambda effect: effect != 0).alias(
            f"has_{season.name}_season"
        )
        for season in SEASONS
    )
    candidates = F.col("candidates") if all_candidates else F.slice("candidates", 1, 1)
    return models_df.select(
        "*", F.posexplode(candidates).alias("place", "candidate")
    ).select(
        "zone_id",
        "step_days",
        "candidate.p",
        "d",
        "candidate.q",
        "candidate.variance",
        "candidate.log_likelihood",
        "candidate.aic",
        (F.col("place") == 0).alias("chosen"),
        *seasonality_flags,
        (F.col("level_shift") != 0).alias("has_level_shift"),
        "candidate.converged",
        "skipped_orders",
    )
