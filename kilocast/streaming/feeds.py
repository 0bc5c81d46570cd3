"""Streaming jobs that incrementally update the cleaned feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators.intraday import join_feeds
from kilocast.session import cached, repartition_small_scan
from kilocast.sources import daily_feed
from kilocast.sources.series import INTRADAY, union_feeds, parse_timestamps
from kilocast.sources.stored import by_day, by_month
from kilocast.sources.tables import DAILY_PAYLOADS, INTRADAY_ACTUALS, INTRADAY_PLAN
from kilocast.streaming.runner import StreamOutput, merge_with_stored

SERIES_SCHEMA = "zone_id bigint, times date, demand double, fetched_at timestamp_ntz"
ACTUALS_SCHEMA = "zone_id bigint, ts timestamp_ntz, dem double"
PAIR_SCHEMA = "zone_id bigint, ts timestamp_ntz, pro double, pre double, dem double"


def stream_daily_feed_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest value per zone and date into the ``series`` table, regardless of arrival order."""
    job = StreamOutput(spark, output, "stream_daily_feed_upsert")
    series = job.table(
        "series", SERIES_SCHEMA, key=daily_feed.POINT_KEY, partition=by_month("times")
    )

    def process_batch(payloads: DataFrame, _: int) -> None:
        points = daily_feed.read_points(
            repartition_small_scan(payloads, DAILY_PAYLOADS.document_id)
        )
        with cached(daily_feed.good_points(points)) as valid_points:
            series.upsert_newer(valid_points, daily_feed.REVISION_ORDER)

    job.run(
        DAILY_PAYLOADS.stream(spark, source, files_per_batch),
        process_batch,
        poll_seconds,
    )
    return series.read()


def stream_actuals_dedup(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate intraday records into the ``actuals`` table, no matter how late duplicates arrive."""
    job = StreamOutput(spark, output, "stream_actuals_dedup")
    actuals = job.table("actuals", ACTUALS_SCHEMA, partition=by_day("ts"))

    def process_batch(records: DataFrame, _: int) -> None:
        actuals.insert_missing(records)

    actuals_stream = parse_timestamps(
        INTRADAY_ACTUALS.stream(spark, source, files_per_batch)
    )
    job.run(actuals_stream.select("zone_id", "ts", "dem"), process_batch, poll_seconds)
    return actuals.read()


def stream_feed_join(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join plan and actual records on zone and timestamp, appending each pair to the ``pairs`` table once.

    Both sides of the join are buffered in the ``records`` table, so either can arrive first.
    """
    job = StreamOutput(spark, output, "stream_feed_join")
    records = job.table(
        "records", f"feed string, {PAIR_SCHEMA}", partition=by_day("ts")
    )
    pairs = job.table("pairs", PAIR_SCHEMA, partition=by_day("ts"))

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as incoming:
            existing = records.read_matching(incoming, ["zone_id", "ts"])
            with cached(merge_with_stored(incoming, existing)) as merged:
                plan, actuals = (
                    merged.filter(F.col("feed") == feed) for feed in ("plan", "actuals")
                )
                pairs.insert_missing(join_feeds(plan, actuals, INTRADAY), near=incoming)
                records.append(merged.filter("new"))

    feeds = (
        table.stream(spark, source, files_per_batch)
        for table in (INTRADAY_PLAN, INTRADAY_ACTUALS)
    )
    job.run(
        parse_timestamps(union_feeds(*feeds)).drop("feed_day", "fetched_at"),
        process_batch,
        poll_seconds,
    )
    return pairs.read()
