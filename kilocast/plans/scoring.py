"""Jobs that store, apply and compare saved models.

Networks are looked up by name in the input table or, if ``store`` is set, in a training job's output folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilocast.functions.calendar import day
from kilocast.functions.errors import mae
from kilocast.functions.vectors import last_elements, total
from kilocast.operators.networks.model import Network
from kilocast.operators.networks.scoring import forecast
from kilocast.operators.regression import predict_from_history, weights_by_lag
from kilocast.operators.series import Layout
from kilocast.operators.splits import slice_rows
from kilocast.operators.windows import (
    labelled_windows,
    scoring_windows,
    with_history,
    with_trailing_window,
)
from kilocast.plans.defaults import (
    DAILY_SPLIT,
    DAILY_WINDOW,
    EVAL_START,
    MOVING_AVERAGE_ROWS,
    RECENT_END,
    RECENT_START,
)
from kilocast.session import resolve_output_folder
from kilocast.sources.models import (
    SAVE_ORDER,
    ModelStore,
    find_network,
    get_max_linear_window,
    read_linear_models,
)
from kilocast.sources.series import DAILY, FEEDER, KWH_PER_GWH, read_daily, read_feeders
from kilocast.sources.tables import SAVED_LINEAR_MODELS


def model_store_replace(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "linear",
) -> DataFrame:
    """Upsert each zone's latest linear model into the store and return the reloaded weights by lag.

    The ``saves`` column counts all model versions submitted for the zone, including those from earlier runs.
    """
    versions_df = SAVED_LINEAR_MODELS.read(spark, source)
    store = ModelStore(spark, resolve_output_folder(spark, output))
    save_log_df = (
        store.table(f"{model_name}_saves")
        .insert_missing(versions_df.select("zone_id", "model_id"))
        .read()
    )
    models_df = (
        store.table(model_name, key=["zone_id"])
        .upsert_newer(versions_df, SAVE_ORDER)
        .read()
    )
    with_counts_df = models_df.join(
        save_log_df.groupBy("zone_id").agg(F.count("*").alias("saves")), "zone_id"
    )
    return weights_by_lag(with_counts_df).select(
        "zone_id", "lag", "model_id", "weight", "saves"
    )


def linear_batch_score(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the next value, in kWh, for every window using the zone's saved linear model."""
    models_df = read_linear_models(spark, source)
    max_window_size = get_max_linear_window(spark, source)
    return (
        with_trailing_window(
            read_daily(spark, source), DAILY, max_window_size, following=["demand"]
        )
        .join(models_df, "zone_id")
        .filter("size(x) >= size(weights)")
        .select(
            "zone_id",
            "times",
            "model_id",
            (KWH_PER_GWH * predict_from_history("x")).alias("prediction"),
            F.col("next_demand").alias("next_actual"),
        )
    )


def first_predictions(
    spark: SparkSession, source: str, *, eval_start: date = EVAL_START, count: int = 3
) -> DataFrame:
    """Preview the first evaluation rows that each zone's saved linear model can predict."""
    models_df = read_linear_models(spark, source)
    max_window_size = get_max_linear_window(spark, source)
    return (
        with_history(read_daily(spark, source), DAILY, max_window_size)
        .filter(F.col("times") >= day(eval_start))
        .join(models_df, "zone_id")
        .filter("size(x) >= size(weights)")
        .withColumn("rank", F.row_number().over(DAILY.ordered()))
        .filter(F.col("rank") <= count)
        .withColumns(
            {"actual": F.col("value"), "prediction": predict_from_history("x")}
        )
        .select("zone_id", "rank", "times", "actual", "prediction")
    )


def forecast_report_stack(
    spark: SparkSession,
    source: str,
    *,
    skip: int = DAILY_SPLIT,
    eval_start: date = EVAL_START,
    first_day: date = RECENT_START,
    last_day: date = RECENT_END,
) -> DataFrame:
    """Union the ``history`` tail, the ``recent`` range and its linear ``forecast`` in long format for plotting."""
    daily_df = read_daily(spark, source)
    models_df = read_linear_models(spark, source)
    max_window_size = get_max_linear_window(spark, source)
    history_df = slice_rows(
        daily_df.filter(F.col("times") < day(eval_start)), DAILY, skip
    )
    recent = with_history(
        daily_df.filter(F.col("times").between(day(first_day), day(last_day))),
        DAILY,
        max_window_size,
    )
    recent_long_df = (
        recent.join(models_df, "zone_id", "left")
        .withColumns({"recent": F.col("value"), "forecast": predict_from_history("x")})
        .unpivot(["zone_id", "times"], ["recent", "forecast"], "role", "scaled")
        .filter("scaled IS NOT NULL")
    )
    tail_df = history_df.select(
        "zone_id",
        F.lit("history").alias("role"),
        "times",
        F.col("value").alias("scaled"),
    )
    return tail_df.unionByName(recent_long_df)


def dense_batch_score(
    spark: SparkSession,
    source: str,
    *,
    model_name: str = "dense",
    store: str | None = None,
) -> DataFrame:
    """Score every window of every zone, in GWh, with the saved dense network."""
    return _score(
        read_daily(spark, source), DAILY, find_network(spark, source, model_name, store)
    )


def rnn_batch_score(
    spark: SparkSession,
    source: str,
    *,
    model_name: str = "rnn",
    store: str | None = None,
) -> DataFrame:
    """Score every window of every zone, in GWh, with the saved stacked recurrent network."""
    return _score(
        read_daily(spark, source), DAILY, find_network(spark, source, model_name, store)
    )


def conv_lstm_batch_score(
    spark: SparkSession,
    source: str,
    *,
    model_name: str = "conv_lstm",
    store: str | None = None,
) -> DataFrame:
    """Score every window of every feeder with the saved CNN-LSTM network."""
    return _score(
        read_feeders(spark, source),
        FEEDER,
        find_network(spark, source, model_name, store),
    )


def conv_bilstm_batch_score(
    spark: SparkSession,
    source: str,
    *,
    model_name: str = "conv_bilstm",
    store: str | None = None,
) -> DataFrame:
    """Score every window of every feeder with the saved CNN-BiLSTM network."""
    return _score(
        read_feeders(spark, source),
        FEEDER,
        find_network(spark, source, model_name, store),
    )


def model_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    eval_start: date = EVAL_START,
    store: str | None = None,
) -> DataFrame:
    """Rank the baselines, saved linear model and saved dense network by MAE per zone, over the same days."""
    network = find_network(spark, source, "dense", store)
    window_size = network.architecture.window if network else DAILY_WINDOW
    forecast_exprs = {
        "naive": F.element_at("x", -1),
        "moving_average": total(last_elements(F.col("x"), MOVING_AVERAGE_ROWS))
        / MOVING_AVERAGE_ROWS,
        "linear": predict_from_history("x"),
        "dense": forecast(network, "x") if network else F.lit(None).cast("double"),
    }
    rank_window = Window.partitionBy("zone_id").orderBy(F.round("mae", 9), "model")
    return (
        labelled_windows(read_daily(spark, source), DAILY, window_size)
        .filter(F.col("times") >= day(eval_start))
        .join(read_linear_models(spark, source), "zone_id", "left")
        .withColumns(forecast_exprs)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            *(mae("value", name).alias(name) for name in forecast_exprs),
        )
        .unpivot(["zone_id", "n"], list(forecast_exprs), "model", "mae")
        .filter("mae IS NOT NULL")
        .select(
            "zone_id",
            "model",
            "n",
            "mae",
            F.row_number().over(rank_window).alias("rank"),
        )
    )


def _score(rows: DataFrame, layout: Layout, network: Network | None) -> DataFrame:
    """Return one forecast per window, keyed by the window's last timestamp, or no rows if ``network`` is None."""
    key_cols = [*layout.keys, layout.time]
    if network is None:
        return rows.limit(0).selectExpr(
            *key_cols, "bigint(NULL) AS network_id", "double(NULL) AS prediction"
        )
    return scoring_windows(rows, layout, network.architecture.window).select(
        *key_cols,
        F.lit(network.network_id).cast("long").alias("network_id"),
        forecast(network, "x").alias("prediction"),
    )
