"""L1-regularised linear models on weekday and lag features of daily series, tuned on a chronological holdout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.errors import mae, mape, median_ae, mse, r2
from kilocast.operators.penalties import lasso
from kilocast.operators.regression import fit_linear
from kilocast.operators.selection import mark_best
from kilocast.operators.series import Layout, join_series, with_series_aggregates
from kilocast.operators.splits import TRAIN, split_by_percent
from kilocast.operators.windows import lag_means, lag_names, with_lags
from kilocast.session import broadcast_if_small, materialize

L1_STRENGTHS = (0.0, 0.001, 0.01, 1.0)
MIN_HISTORY = 100
TRAIN_PERCENT = 70
TIE_TOLERANCE = 1e-12


def feature_names(num_lags: int) -> list[str]:
    """Return the feature columns of a lag table, in the same order as the model weights."""
    return ["dow", *lag_names(num_lags)]


def lag_table(df: DataFrame, layout: Layout, num_lags: int) -> DataFrame:
    """Add ``pos``, the series ``length``, the day of week ``dow`` (Sunday = 1) and the lag columns."""
    return with_lags(df, layout, num_lags).withColumn("dow", F.dayofweek(layout.time))


def run_l1_trials(
    history_df: DataFrame,
    layout: Layout,
    num_lags: int,
    strengths: Sequence[float] = L1_STRENGTHS,
) -> DataFrame:
    """Fit one model per ``l1`` strength on the first 70% of each series with enough history in a lag table.

    Returns one row per series and 1-based ``trial``, with the model, its holdout metrics and a ``best`` flag
    based on mean absolute error. Missing lags are imputed with their training means, which therefore equal
    the model's ``means``. All strengths share a single pass over the training rows.
    """
    eligible_df = history_df.filter(F.col("length") >= MIN_HISTORY)
    is_train = split_by_percent(TRAIN_PERCENT) == TRAIN
    with_train_size_df = eligible_df.withColumn(
        "trained", F.expr(f"length * {TRAIN_PERCENT} div 100")
    )
    means_df = materialize(
        with_train_size_df.groupBy(*layout.keys).agg(
            *lag_means(layout.value, num_lags, "trained", "mean")
        )
    )
    features = F.array(
        "dow",
        *(
            F.coalesce(*names)
            for names in zip(lag_names(num_lags), lag_names(num_lags, "mean"))
        ),
    )
    train_df = eligible_df.filter(is_train).join(
        broadcast_if_small(means_df), list(layout.keys)
    )
    fits_df = fit_linear(
        train_df, layout.keys, features, layout.value, lasso(strengths)
    )
    models_df = materialize(fits_df.drop("examples", "mse"))
    holdout_df = predict_lags(
        eligible_df.filter(~is_train), layout, models_df, num_lags
    )
    metrics = (
        metric(layout.value, "prediction").alias(metric.__name__)
        for metric in (mae, mse, median_ae, r2)
    )
    scores_df = holdout_df.groupBy(*layout.keys, "penalty").agg(
        F.count("*").alias("holdout_rows"), *metrics
    )
    trials_df = scores_df.join(models_df, [*layout.keys, "penalty"]).withColumnRenamed(
        "penalty", "l1"
    )
    trial_id = F.array_position(
        F.lit([float(strength) for strength in strengths]), F.col("l1")
    ).cast("int")
    return mark_best(
        trials_df.withColumn("trial", trial_id),
        layout.keys,
        "mae",
        ["l1"],
        TIE_TOLERANCE,
    )


def predict_lags(
    df: DataFrame,
    layout: Layout,
    models_df: DataFrame,
    num_lags: int,
    how: str = "inner",
) -> DataFrame:
    """Join each model to its series in a lag table and add a ``prediction`` column."""
    terms = (
        f"weights[{i}] * coalesce({name}, means[{i}])"
        for i, name in enumerate(feature_names(num_lags))
    )
    return join_series(df, models_df, layout, how).withColumn(
        "prediction", F.expr(" + ".join(["bias", *terms]))
    )


def evaluate(
    df: DataFrame, layout: Layout, models_df: DataFrame, num_lags: int
) -> DataFrame:
    """Return each row's ``actual`` and ``prediction``, with the model's ``l1`` and the per-series ``mape``."""
    predictions_df = predict_lags(df, layout, models_df, num_lags).select(
        *layout.keys,
        layout.time,
        F.col(layout.value).alias("actual"),
        "l1",
        "prediction",
    )
    return with_series_aggregates(
        predictions_df, layout, mape=mape("actual", "prediction")
    )
