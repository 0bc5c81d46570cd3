"""Incremental daily refresh: fetch missing data, upsert it into the stored series, and forecast the next step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators.networks.model import Network
from kilocast.operators.networks.scoring import forecast
from kilocast.operators.series import collect_last_values, with_position
from kilocast.plans.fetching import (
    responses_to_payloads,
    fetch_and_store_responses,
    landed_responses_table,
)
from kilocast.session import materialize, resolve_output_folder, create_small_dataframe
from kilocast.sources import daily_feed
from kilocast.sources.catalog import validate_name
from kilocast.sources.models import find_network
from kilocast.sources.requests import FetchPolicy, plan_requests
from kilocast.sources.series import DAILY, KWH_PER_GWH, get_daily_values, read_daily
from kilocast.sources.stored import StoredTable, by_month
from kilocast.sources.tables import DAILY_DEMAND, FEED_ENDPOINTS, FETCH_RANGES

KEY = list(daily_feed.POINT_KEY)


def daily_refresh(
    spark: SparkSession,
    source: str,
    *,
    base_url: str,
    output: str | None = None,
    table: str = "daily_series",
    model_name: str = "dense",
    store: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch the requested daily ranges that have missing dates, upsert them, and forecast each zone's next step.

    ``table`` is initialized from ``daily_demand``. Response bodies are stored in ``landed`` and never refetched.
    ``failed_requests`` records why a request returned no valid points; ``next_forecasts`` holds forecasts in kWh.
    Returns this run's counts of ``requests``, ``failed`` requests and ``inserted`` dates per zone, with the forecast.
    """
    output = resolve_output_folder(spark, output)
    location = f"{output}/{validate_name(table)}"
    series = StoredTable(
        spark, location, DAILY_DEMAND.schema, key=KEY, partition=by_month("times")
    )
    if not series.exists():
        series.replace(read_daily(spark, source))

    endpoint = create_small_dataframe(
        spark,
        [{"feed": "daily", "cadence": "daily", "base_url": base_url}],
        FEED_ENDPOINTS.schema,
    )
    planned_requests = plan_requests(FETCH_RANGES.read(spark, source), endpoint)
    requests = materialize(
        _filter_uncovered_requests(planned_requests, get_daily_values(series.read()))
    )
    payloads = responses_to_payloads(
        fetch_and_store_responses(requests, output, FetchPolicy(tasks=tasks))
    )

    # Include earlier responses for these zones so that a restart cannot overwrite their values with stale ones.
    responses = (
        landed_responses_table(spark, output)
        .read()
        .filter("cadence = 'daily'")
        .join(requests, "zone_id", "semi")
    )
    points = materialize(daily_feed.read_points(responses_to_payloads(responses)))
    failed = (
        StoredTable(spark, f"{output}/failed_requests")
        .replace(_get_failed_requests(payloads, points))
        .read()
    )
    changes = materialize(
        _get_changed_rows(
            daily_feed.newest_points(daily_feed.good_points(points)), series
        )
    )
    series.append(changes)

    forecasts = _forecast_next_step(
        get_daily_values(series.read()), find_network(spark, source, model_name, store)
    )
    report = StoredTable(spark, f"{output}/next_forecasts").replace(forecasts).read()
    rows_by_metric = {
        "requests": requests,
        "failed": failed,
        "inserted": changes.filter("stored IS NULL"),
    }
    for metric, rows in rows_by_metric.items():
        report = report.join(
            rows.groupBy("zone_id").agg(F.count("*").alias(metric)), "zone_id", "full"
        )
    return report.fillna(0, list(rows_by_metric)).select(
        "zone_id", *rows_by_metric, "origin", "prediction"
    )


def _filter_uncovered_requests(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the requests not fully covered by a contiguous range of their zone's dates (gaps and islands)."""
    islands = with_position(existing, DAILY).groupBy(
        F.col("zone_id").alias("zone"), F.unix_date("times") - F.col("pos")
    )
    covered_ranges = islands.agg(
        F.min("times").alias("since"), F.max("times").alias("until")
    )
    return requests.join(
        covered_ranges,
        F.expr("zone_id = zone AND since <= first_day AND last_day <= until"),
        "anti",
    )


def _get_failed_requests(payloads: DataFrame, points: DataFrame) -> DataFrame:
    statuses = points.groupBy("payload_id").agg(
        F.every(F.isnotnull("reason")).alias("failed"), F.min("reason")
    )
    failed = payloads.join(
        statuses.toDF("payload_id", "failed", "reason").filter("failed"), "payload_id"
    )
    return failed.select(
        "zone_id",
        "first_day",
        "last_day",
        "url",
        F.coalesce("error", "reason").alias("reason"),
    )


def _get_changed_rows(fetched: DataFrame, series: StoredTable) -> DataFrame:
    existing = series.read(near=fetched).withColumnRenamed("demand", "stored")
    return fetched.join(existing, KEY, "left").filter("demand IS DISTINCT FROM stored")


def _forecast_next_step(values: DataFrame, network: Network | None) -> DataFrame:
    window = F.reverse(
        collect_last_values("value", network.architecture.window if network else 1)
    )
    inputs = (
        with_position(values, DAILY)
        .groupBy("zone_id")
        .agg(F.max("times").alias("origin"), window.alias("x"))
    )
    prediction = (
        KWH_PER_GWH * forecast(network, "x") if network else F.lit(None).cast("double")
    )
    return inputs.select("zone_id", "origin", prediction.alias("prediction"))
