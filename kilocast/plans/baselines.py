"""Jobs that evaluate baseline forecasts: simple heuristics and the grid operator's plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.errors import absolute_error, huber, mae, mape, mse
from kilocast.operators.baselines import (
    line_aggregates,
    with_line,
    with_moving_averages,
)
from kilocast.operators.selection import mark_best
from kilocast.operators.series import Layout, with_series_aggregates
from kilocast.operators.splits import TRAIN, VALID, split_by_percent, split_last_rows
from kilocast.plans.defaults import MOVING_AVERAGE_ROWS
from kilocast.session import materialize
from kilocast.sources.series import (
    DAILY,
    INTRADAY,
    KWH_PER_GWH,
    read_aligned_feeds,
    read_daily,
    read_daily_feed,
    read_readings,
)

MIN_COMPARISON_ROWS = 10
WINDOW_TIE_TOLERANCE = 1e-6
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def naive_baseline_score(
    spark: SparkSession, source: str, *, tail: int = 30
) -> DataFrame:
    """Evaluate the naive (previous-value) forecast within the last ``tail`` values of each zone's daily feed."""
    lagged_df = with_moving_averages(
        read_daily_feed(spark, source), DAILY, previous=1
    ).filter("length >= 2")
    split = split_last_rows(tail)
    return (
        lagged_df.withColumn(
            "naive", F.when(F.col("length") - F.col("pos") < tail, F.col("previous"))
        )
        .groupBy("zone_id")
        .agg(
            F.count_if(split == TRAIN).alias("train_rows"),
            F.min(F.when(split == VALID, F.col("times"))).alias("first_valid"),
            F.count("naive").alias("forecasts"),
            mse("value", "naive").alias("mse"),
            mae("value", "naive").alias("mae"),
        )
    )


def moving_average_forecast(
    spark: SparkSession, source: str, *, window: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Return daily demand with naive and moving-average forecasts, which are null during warm-up."""
    forecasts_df = with_moving_averages(
        read_daily(spark, source), DAILY.of("demand"), naive=1, prediction=window
    )
    return forecasts_df.select(
        "zone_id", "times", F.col("demand").alias("actual"), "naive", "prediction"
    )


def system_total_forecast(
    spark: SparkSession, source: str, *, window: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Aggregate all zones into daily system-wide totals in GWh and add naive and moving-average forecasts."""
    totals_df = (
        read_daily(spark, source)
        .groupBy("times")
        .agg(
            F.count("*").alias("zones"), (F.sum("demand") / KWH_PER_GWH).alias("total")
        )
    )
    system_layout = Layout(keys=(), time="times", value="total")
    return with_moving_averages(
        totals_df, system_layout, naive=1, prediction=window
    ).drop("pos", "length")


def best_moving_average_window(
    spark: SparkSession, source: str, *, sizes: tuple[int, ...] = (1, 3, 7, 20, 30)
) -> DataFrame:
    """Select the moving-average window size with the lowest MAE on each zone's intraday readings.

    All sizes are evaluated on the same readings: those with enough history for the largest window.
    """
    columns = {f"mean_{size}": size for size in sizes}
    forecasts_df = with_moving_averages(
        materialize(read_readings(spark, source)), INTRADAY, naive=1, **columns
    )
    scores = (
        F.struct(F.lit(size).alias("window_size"), mae("dem", name).alias("mae"))
        for name, size in columns.items()
    )
    scores_df = (
        forecasts_df.filter(F.col("pos") >= max(sizes))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n"),
            F.array(*scores).alias("scores"),
            mae("dem", "naive").alias("naive_mae"),
        )
        .select("zone_id", "n", F.inline("scores"), "naive_mae")
    )
    return (
        mark_best(scores_df, ["zone_id"], "mae", ["window_size"], WINDOW_TIE_TOLERANCE)
        .filter("best")
        .drop("best")
    )


def baseline_comparison(
    spark: SparkSession, source: str, *, window: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Compare a lag-1 linear regression with the naive and moving-average forecasts on each series' last 30%."""
    forecasts_df = with_moving_averages(
        read_daily(spark, source), DAILY.of("demand"), naive=1, moving_average=window
    )
    forecasts_df = forecasts_df.filter(F.col("length") >= MIN_COMPARISON_ROWS)
    is_train = split_by_percent() == TRAIN
    regression_aggs = line_aggregates(F.col("demand"), F.when(is_train, F.col("naive")))
    mae_aggs = (
        mae("demand", name).alias(f"{name}_mae")
        for name in ("naive", "moving_average", "one_lag")
    )
    return (
        with_line(with_series_aggregates(forecasts_df, DAILY, **regression_aggs))
        .filter(~is_train)
        .withColumn("one_lag", F.expr("intercept + slope * naive"))
        .groupBy("zone_id")
        .agg(F.count("*").alias("valid_rows"), *mae_aggs)
    )


def plan_error_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-zone error metrics for scheduled (``pro``) and expected (``pre``) demand against actuals."""
    unpivoted_df = read_aligned_feeds(spark, source).unpivot(
        ["zone_id", "dem"], ["pro", "pre"], "source", "planned"
    )
    return (
        unpivoted_df.dropna()
        .groupBy("zone_id", "source")
        .agg(
            F.count("*").alias("n"),
            mae("dem", "planned").alias("mae"),
            mse("dem", "planned").alias("mse"),
            mape("dem", "planned").alias("mape"),
            huber("dem", "planned").alias("huber"),
        )
    )


def approx_error_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error of expected demand by hour of day, across all zones."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "error", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_aligned_feeds(spark, source)
        .select(F.hour("ts").alias("hour"), absolute_error("dem", "pre").alias("error"))
        .filter("error IS NOT NULL")
        .groupBy("hour")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )
