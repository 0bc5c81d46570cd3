"""Streaming jobs that update models and forecasts as daily values arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.calendar import month_number
from kilocast.operators.networks import shared
from kilocast.operators.networks.descent import TrainingConfig
from kilocast.operators.networks.model import Network
from kilocast.operators.networks.scoring import forecast
from kilocast.operators.networks.shards import deal
from kilocast.operators.windows import labelled_windows
from kilocast.session import cached, materialize, run_concurrently
from kilocast.sources.folders import Folder
from kilocast.sources.models import ModelStore, find_network
from kilocast.sources.series import DAILY, KWH_PER_GWH, get_daily_values
from kilocast.sources.stored import by_bucket, by_month
from kilocast.sources.tables import DAILY_DEMAND
from kilocast.streaming.history import DailyHistory, get_batch_values
from kilocast.streaming.runner import StreamOutput

ONLINE = TrainingConfig(
    max_epochs=50, patience=250, tolerance=0.1, max_gradient=1.0, sync_every=16_000
)
# Fraction of each refit's parameter update to apply. A full update overfits to the latest period's weather.
REFIT_SHARE = 0.5

DAY = ["zone_id", "times"]
LINE_SCHEMA = (
    "zone_id bigint, pairs bigint, slope double, intercept double, prediction double"
)
NEXT_DAY_SCHEMA = (
    "zone_id bigint, first_day date, origin date, prediction double, network_id bigint, network_digest string,"
    " latest array<struct<times: date, value: double>>"
)
ONLINE_SCHEMA = (
    "zone_id bigint, times date, actual double, prediction double, saved_prediction double,"
    " epochs_trained int, batch_id bigint, month_start date"
)


def stream_next_day_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "dense",
    store: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each zone's one-step-ahead forecast, in kWh, in the ``forecasts`` table.

    Each row also stores the zone's latest input window, which is the job's only state. A row is rewritten
    when its window changes, or when the job starts with a different network from the one that produced it.
    """
    job = StreamOutput(spark, output, "stream_next_day_forecast")
    forecasts = job.table(
        "forecasts", NEXT_DAY_SCHEMA, key=DAILY.keys, partition=by_bucket("zone_id")
    )
    network = find_network(spark, source, model_name, store)

    def write_forecasts(windows: DataFrame) -> None:
        lineage = {
            "network_id": F.lit(network.network_id),
            "network_digest": F.lit(network.digest()),
        }
        forecasts.append(
            windows.withColumns(
                {
                    "prediction": KWH_PER_GWH * forecast(network, "latest.value"),
                    **lineage,
                }
            )
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        existing = forecasts.read_matching(batch, DAILY.keys)
        values = (
            get_daily_values(batch)
            .drop("demand")
            .unionByName(existing.select("zone_id", F.inline("latest")))
        )
        changed_windows = (
            values.withColumn(
                "age", F.dense_rank().over(DAILY.whole().orderBy(F.desc("times")))
            )
            .filter(F.col("age") <= network.architecture.window)
            .groupBy("zone_id")
            .agg(
                F.min("times").alias("first_day"),
                F.max("times").alias("origin"),
                F.sort_array(F.collect_set(F.struct("times", "value"))).alias("latest"),
            )
            .join(existing, ["zone_id", "latest"], "anti")
        )
        write_forecasts(changed_windows)

    if network is not None:
        stale_forecasts = forecasts.read().filter(
            F.col("network_digest") != network.digest()
        )
        if not stale_forecasts.isEmpty():
            write_forecasts(stale_forecasts)
        job.run(
            DAILY_DEMAND.stream(spark, source, files_per_batch),
            process_batch,
            poll_seconds,
        )
    return (
        forecasts.read()
        .filter("prediction IS NOT NULL")
        .select("zone_id", "first_day", "origin", "prediction")
    )


def stream_one_lag_refit(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a lag-1 linear regression per zone, fitted to its full history, in the ``models`` table.

    A late-arriving value splits the lag pair it falls between, even across month boundaries.
    """
    job = StreamOutput(spark, output, "stream_one_lag_refit")
    history = DailyHistory(job)
    models = job.table(
        "models", LINE_SCHEMA, key=DAILY.keys, partition=by_bucket("zone_id")
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(get_batch_values(batch)) as incoming:
            history.add(incoming)
            regressions = history.lines(incoming)
            models.append(
                regressions.withColumn(
                    "prediction", F.expr("intercept + slope * last_value")
                )
            )

    job.run(
        DAILY_DEMAND.stream(spark, source, files_per_batch), process_batch, poll_seconds
    )
    return models.read()


def stream_dense_online_refit(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "dense",
    store: str | None = None,
    refit_months: int = 1,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Forecast each daily value with the current network before training on it (prequential evaluation).

    Each value is forecast once, as soon as a full window of earlier values is available. Any backlog is
    processed chronologically, with a refit every ``refit_months`` calendar months. The ``forecasts`` table
    stores each ``prediction`` in GWh, the ``epochs_trained`` before it and, as a baseline, the original
    network's ``saved_prediction``. The network is saved as ``<model_name>_online`` with its last batch ID,
    so it is never trained on a batch twice. Unlike in the other streaming jobs, the result depends on
    arrival order, because that determines the training order.
    """
    job = StreamOutput(spark, output, "stream_dense_online_refit")
    history = DailyHistory(job)
    model_store = ModelStore(spark, job.folder)
    forecasts = job.table(
        "forecasts", ONLINE_SCHEMA, key=DAY, partition=by_month("month_start")
    )
    baseline = find_network(spark, source, model_name, store)
    online_name = f"{model_name}_online"
    period = F.floor(month_number("times") / refit_months)

    def forecast_and_refit(
        network: Network, examples: DataFrame, batch_id: int
    ) -> Network:
        output_columns = {
            "actual": F.col("value"),
            "prediction": forecast(network, "x"),
            "saved_prediction": forecast(baseline, "x"),
            "epochs_trained": F.lit(len(network.history)),
            "batch_id": F.lit(batch_id),
        }
        write_forecasts = partial(
            forecasts.append, examples.withColumns(output_columns)
        )
        return run_concurrently(
            spark, write_forecasts, partial(_refit, network, examples)
        )[1]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        network = model_store.load_network(online_name) or replace(
            baseline, history=(), last_batch=None
        )
        if network.last_batch == batch_id:
            return
        window_size = network.architecture.window
        with cached(get_batch_values(batch)) as incoming:
            history.add(incoming)
            months = materialize(history.months_around(incoming, window_size))
        scored = forecasts.read(near=months).filter(F.col("batch_id") < batch_id)
        unscored = labelled_windows(history.values_in(months), DAILY, window_size).join(
            scored, DAY, "anti"
        )
        with Folder.scratch(spark) as tmp_dir:
            unscored.withColumn("period", period).hint(
                "rebalance", "period"
            ).write.partitionBy("period").parquet(tmp_dir)
            for period_id in Folder(spark, tmp_dir).numbers("period="):
                examples = spark.read.schema(unscored.schema).parquet(
                    f"{tmp_dir}/period={period_id}"
                )
                network = forecast_and_refit(network, examples, batch_id)
        model_store.save_network(online_name, replace(network, last_batch=batch_id))

    if baseline is not None:
        job.run(
            DAILY_DEMAND.stream(spark, source, files_per_batch),
            process_batch,
            poll_seconds,
        )
    return forecasts.read().drop("batch_id", "month_start")


def _refit(network: Network, examples: DataFrame) -> Network:
    sequences = examples.select(*DAY, F.array_append("x", F.col("value")).alias("run"))
    with deal(sequences, network.architecture.window, ONLINE) as shards:
        trained = shared.train(network, shards, ONLINE)
    return replace(
        trained,
        parameters=network.parameters
        + REFIT_SHARE * (trained.parameters - network.parameters),
    )
