"""Jobs that fit unregularised linear models on lag features or on trend and seasonality."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.errors import mae
from kilocast.functions.seasonality import season_phase, season_profile
from kilocast.operators.baselines import backtest_report
from kilocast.operators.networks.descent import TrainingConfig
from kilocast.operators.networks.model import Network, linear_unit
from kilocast.operators.networks.per_series import history_per_series, train_per_series
from kilocast.operators.regression import (
    fit_expanding,
    fit_linear,
    predict,
    weights_by_lag,
)
from kilocast.operators.series import join_series, with_position
from kilocast.operators.windows import labelled_windows
from kilocast.plans.defaults import FEEDER_SPLIT, FEEDER_WINDOW, LAGS
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.models import ModelStore
from kilocast.sources.series import (
    DAILY,
    FEEDER,
    INTRADAY,
    read_daily,
    read_feeders,
    read_readings,
)

DAYS_PER_YEAR = 365


def linear_ar_weights(
    spark: SparkSession,
    source: str,
    *,
    split: int = FEEDER_SPLIT,
    window: int = FEEDER_WINDOW,
) -> DataFrame:
    """Fit an autoregression to each feeder's first ``split`` values and return its bias and weights by lag.

    Feeders without a unique solution, such as those with constant load, are excluded.
    """
    train_df = labelled_windows(read_feeders(spark, source), FEEDER, window).filter(
        F.col("pos") < split
    )
    models_df = fit_linear(train_df, FEEDER.keys, "x", "value")
    return weights_by_lag(models_df).select("feeder_id", "lag", "weight", "examples")


def linear_ar_backtest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "linear_ar",
    split: int = FEEDER_SPLIT,
    window: int = FEEDER_WINDOW,
) -> DataFrame:
    """Fit an autoregression to each feeder's first ``split`` values and backtest one step ahead on the rest.

    Each feeder's weights and bias are saved under ``model_name``.
    """
    loads_df = read_feeders(spark, source)
    examples_df = labelled_windows(loads_df, FEEDER, window)
    store = ModelStore(spark, resolve_output_folder(spark, output))
    models_df = store.save(
        model_name,
        fit_linear(examples_df.filter(F.col("pos") < split), FEEDER.keys, "x", "value"),
    )
    validation_df = join_series(
        examples_df.filter(F.col("pos") >= split), models_df, FEEDER, scan=loads_df
    )
    return backtest_report(
        validation_df.withColumn("prediction", predict("x", window)), FEEDER
    )


def linear_ar_pooled_fit(
    spark: SparkSession, source: str, *, window: int = LAGS
) -> DataFrame:
    """Fit a pooled autoregression to the intraday readings of all zones and return its bias and weights by lag."""
    examples_df = labelled_windows(
        materialize(read_readings(spark, source)), INTRADAY, window
    )
    return weights_by_lag(fit_linear(examples_df, (), "x", "dem")).select(
        "lag", "weight", "examples", "mse"
    )


def linear_ar_momentum_history(
    spark: SparkSession,
    source: str,
    *,
    split: int = FEEDER_SPLIT,
    window: int = FEEDER_WINDOW,
    rate: float = 1e-6,
    epochs: int = 100,
) -> DataFrame:
    """Train a zero-initialised autoregression per feeder using SGD with momentum and return per-epoch metrics."""
    architecture = linear_unit(window)
    initial_model = Network(
        architecture, np.zeros(architecture.size), np.zeros(architecture.size)
    )
    positioned_df = with_position(read_feeders(spark, source), FEEDER)
    config = TrainingConfig(batch_size=32, rate=rate)
    models_df = train_per_series(
        positioned_df,
        FEEDER,
        initial_model,
        config,
        split=split,
        epochs=epochs,
        shuffle=False,
        precision=np.float64,
    )
    return history_per_series(models_df, FEEDER)


def monthly_refit_backtest(
    spark: SparkSession, source: str, *, window: int = LAGS, min_examples: int = 60
) -> DataFrame:
    """Refit each zone's autoregression on an expanding window at the start of each month and evaluate on that month."""
    join_keys = ["zone_id", "month_start"]
    examples_df = labelled_windows(read_daily(spark, source), DAILY, window)
    examples_df = examples_df.withColumn("month_start", F.trunc("times", "month"))
    models_df = fit_expanding(examples_df, DAILY.keys, "month_start", "x", "value")
    return (
        examples_df.join(models_df.filter(F.col("examples") >= min_examples), join_keys)
        .withColumns(
            {"prediction": predict("x", window), "naive": F.element_at("x", -1)}
        )
        .groupBy(*join_keys, F.col("examples").alias("train_rows"))
        .agg(
            F.count("*").alias("valid_rows"),
            mae("value", "prediction").alias("mae"),
            mae("value", "naive").alias("naive_mae"),
        )
    )


def trend_season_regression(
    spark: SparkSession, source: str, *, split: int = FEEDER_SPLIT
) -> DataFrame:
    """Estimate each feeder's baseline, slope and seasonal amplitude, and report the validation error.

    Feeders with less than a year of training data are excluded.
    """
    seasonal_profile = season_profile(season_phase(F.col("day_no"), DAYS_PER_YEAR))
    loads_df = read_feeders(spark, source)
    features_df = with_position(loads_df, FEEDER).withColumn(
        "x", F.array("day_no", seasonal_profile)
    )
    models_df = fit_linear(
        features_df.filter(F.col("pos") < split), FEEDER.keys, "x", "value"
    )
    coefficients = [
        F.first("bias").alias("baseline"),
        F.first(F.col("weights")[0]).alias("slope"),
        F.first(F.col("weights")[1]).alias("amplitude"),
    ]
    # Also keep each feeder's first row so that feeders without validation data are still reported.
    return (
        join_series(
            features_df.filter(~F.col("pos").between(1, split - 1)),
            models_df,
            FEEDER,
            scan=loads_df,
        )
        .filter(F.col("examples") >= DAYS_PER_YEAR)
        .withColumn("prediction", F.when(F.col("pos") >= split, predict("x", 2)))
        .groupBy("feeder_id")
        .agg(
            *coefficients,
            F.count("prediction").alias("valid_rows"),
            mae("value", "prediction").alias("mae"),
        )
    )
