"""Jobs that prepare model inputs: splits, lags, sliding windows, batches and calendar regressors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.seasonality import season_phase, season_profile
from kilocast.operators import splits, windows
from kilocast.operators.intraday import build_feature_table
from kilocast.operators.lag_models import feature_names, lag_table
from kilocast.operators.series import with_position, with_series_aggregates
from kilocast.plans.defaults import (
    DAILY_SPLIT,
    DAILY_WINDOW,
    EVAL_START,
    LAGS,
    SEQUENCE_WINDOW,
)
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.catalog import Namespace
from kilocast.sources.series import (
    DAILY,
    FEEDER,
    INTRADAY,
    read_daily,
    read_feeders,
    read_pairs,
    read_readings,
)
from kilocast.sources.tables import FEEDER_LOADS


def time_split_labels(
    spark: SparkSession,
    source: str,
    *,
    split: int = DAILY_SPLIT,
    tail: int = 30,
    train_percent: int = 70,
) -> DataFrame:
    """Label each daily row using three train/validation splits: by index, by last N rows and by percentage."""
    return with_position(read_daily(spark, source, keep_nulls=True), DAILY).select(
        "zone_id",
        "times",
        "pos",
        "demand",
        splits.split_at_index(split).alias("by_index"),
        splits.split_last_rows(tail).alias("by_tail"),
        splits.split_by_percent(train_percent).alias("by_fraction"),
    )


def series_slice(
    spark: SparkSession,
    source: str,
    *,
    start: int = DAILY_SPLIT + 7,
    end: int | None = None,
) -> DataFrame:
    """Slice each daily series by position. Defaults to the validation set without its first week."""
    sliced = splits.slice_rows(
        read_daily(spark, source, keep_nulls=True), DAILY, start, end
    )
    return sliced.select("zone_id", "times", "pos", "demand")


def lag_table_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str | None = None,
    eval_start: date = EVAL_START,
    lags: int = LAGS,
) -> DataFrame:
    """Overwrite the catalog table ``lag_table`` with weekday and lag features, computed within each split."""
    daily = read_daily(spark, source, keep_nulls=True).withColumn(
        "dataset", splits.split_at_date("times", eval_start)
    )
    features = lag_table(daily, DAILY.within("dataset"), lags).withColumnRenamed(
        "value", "scaled"
    )
    warehouse = Namespace(
        spark, f"{resolve_output_folder(spark, output)}/warehouse", namespace
    )
    warehouse.replace(
        "lag_table",
        features.select("zone_id", "times", "dataset", "scaled", *feature_names(lags)),
    )
    return warehouse.table("lag_table")


def lag_imputation(
    spark: SparkSession, source: str, *, eval_start: date = EVAL_START, lags: int = LAGS
) -> DataFrame:
    """Compute each evaluation row's lags in two ways: imputed with training means, and from the full history.

    ``imputed`` is the number of mean-imputed entries in ``lags``.
    """
    lag_cols = windows.lag_names(lags)
    mean_cols = windows.lag_names(lags, "mean")
    is_train = splits.split_at_date("times", eval_start) == splits.TRAIN
    lagged = windows.with_lags(read_daily(spark, source, keep_nulls=True), DAILY, lags)
    zone_means = (
        with_series_aggregates(lagged, DAILY, train_rows=F.count(F.when(is_train, 1)))
        .groupBy("zone_id", "train_rows")
        .agg(*windows.lag_means("value", lags, length="train_rows", prefix="mean"))
    )
    # Evaluation lags match the full-history lags, but are null where they would refer to a training row.
    eval_lags = [
        f"if(pos - train_rows >= {lag}, {name}, NULL)"
        for lag, name in enumerate(lag_cols, 1)
    ]
    filled_lags = ", ".join(
        f"coalesce({lag}, {mean})" for lag, mean in zip(eval_lags, mean_cols)
    )
    n_imputed = " + ".join(
        f"int({lag} IS NULL AND {mean} IS NOT NULL)"
        for lag, mean in zip(eval_lags, mean_cols)
    )
    return (
        lagged.filter(~is_train)
        .join(zone_means, "zone_id")
        .withColumn("history_lags", F.array(*lag_cols))
        .selectExpr(
            "zone_id",
            "times",
            f"array({filled_lags}) AS lags",
            f"{n_imputed} AS imputed",
            "history_lags",
        )
    )


def intraday_feature_table(spark: SparkSession, source: str) -> DataFrame:
    """Join plan and actuals and add calendar, lag and vector features for training and next-step scoring."""
    return build_feature_table(read_pairs(spark, source), INTRADAY).select(
        "zone_id",
        "pos",
        "ts",
        F.col("dem").alias("label"),
        "epoch_id",
        "hour",
        "weekday",
        "pro",
        "pre",
        "pro_lag1",
        "pre_lag1",
        "features",
        "next_features",
    )


def intraday_lag_matrix(
    spark: SparkSession, source: str, *, lags: int = LAGS
) -> DataFrame:
    """Add a position and a lag array (most recent first) to each zone's intraday readings, for any series length."""
    lagged = windows.with_lags(
        materialize(read_readings(spark, source)), INTRADAY, lags
    )
    return lagged.select(
        "zone_id", "ts", "pos", "dem", F.array(*windows.lag_names(lags)).alias("lags")
    )


def windows_to_one(
    spark: SparkSession, source: str, *, window: int = DAILY_WINDOW
) -> DataFrame:
    """Build sliding-window examples from each daily series: inputs ``x`` and the next value ``y``, in GWh."""
    examples = windows.labelled_windows(
        read_daily(spark, source, keep_nulls=True), DAILY, window
    )
    return examples.select(
        "zone_id",
        "times",
        F.col("first_time").alias("first_day"),
        "x",
        F.col("value").alias("y"),
    )


def windows_to_sequence(
    spark: SparkSession, source: str, *, window: int = SEQUENCE_WINDOW
) -> DataFrame:
    """Build sequence-to-sequence examples per feeder, where the label is the input shifted by one step."""
    examples = windows.sequence_windows(
        read_feeders(spark, source, keep_nulls=True), FEEDER, window
    )
    return examples.select("feeder_id", "day_no", "x", "y")


def windows_unlabelled(
    spark: SparkSession, source: str, *, window: int = SEQUENCE_WINDOW
) -> DataFrame:
    """Build all scoring windows for each feeder, including the last one, which has no next day yet."""
    examples = windows.scoring_windows(
        read_feeders(spark, source, keep_nulls=True), FEEDER, window
    )
    return examples.select("feeder_id", "day_no", "x", "next_day_no")


def shuffled_example_batches(
    spark: SparkSession,
    source: str,
    *,
    window: int = DAILY_WINDOW,
    epochs: int = 2,
    batch_size: int = 16,
    seed: int = 51,
) -> DataFrame:
    """Shuffle each zone's window examples per epoch using ``seed``, and assign them to batches."""
    examples = splits.slice_rows(read_daily(spark, source), DAILY, window)
    batches = windows.shuffled_batches(examples, DAILY, epochs, batch_size, seed)
    return batches.select("zone_id", "times", "epoch", "examples", "rank", "batch_id")


def trend_season_features(
    spark: SparkSession,
    source: str,
    *,
    slope: float = 0.05,
    amplitude: float = 40.0,
    period: int = 365,
) -> DataFrame:
    """Add a linear trend and a seasonal profile to the feeder table, as regressor columns."""
    phase = season_phase(F.col("day_no"), period)
    regressors = {
        "trend": slope * F.col("day_no"),
        "phase": phase,
        "seasonal": amplitude * season_profile(phase),
    }
    return FEEDER_LOADS.read(spark, source).withColumns(regressors)
