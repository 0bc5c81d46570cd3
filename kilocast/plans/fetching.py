"""Jobs that plan feed requests, fetch them, and find pending requests to backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.session import resolve_output_folder
from kilocast.sources import intraday_feed
from kilocast.sources.folders import Folder
from kilocast.sources.requests import (
    FetchPolicy,
    fetch,
    plan_requests,
    get_request_spans,
)
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import (
    DAILY_PAYLOADS,
    FEED_ENDPOINTS,
    FETCH_RANGES,
    INTRADAY_PAYLOADS,
)

LANDED_SCHEMA = (
    "zone_id bigint, feed string, cadence string, first_day date, last_day date, url string, body binary,"
    " error string, fetched_at timestamp_ntz"
)


def feed_request_plan(spark: SparkSession, source: str) -> DataFrame:
    """Expand the requested date ranges into distinct feed requests with their URLs."""
    return plan_requests(
        FETCH_RANGES.read(spark, source), FEED_ENDPOINTS.read(spark, source)
    ).drop("cadence")


def fetch_planned_requests(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tasks: int | None = None,
    again: bool = False,
) -> DataFrame:
    """Fetch the requested ranges that have no successful response yet, or all of them if ``again`` is set.

    New responses are also appended to the two payload tables in ``output``, so it can be used as a source for
    the ingest and streaming jobs. Failed requests are stored with a null body. Returns the :func:`fetch_report`.
    """
    output = resolve_output_folder(spark, output)
    requests = plan_requests(
        FETCH_RANGES.read(spark, source), FEED_ENDPOINTS.read(spark, source)
    )
    responses = fetch_and_store_responses(
        requests, output, FetchPolicy(tasks=tasks), again=again
    )
    for table, cadence in ((DAILY_PAYLOADS, "daily"), (INTRADAY_PAYLOADS, "intraday")):
        payloads = responses_to_payloads(responses.filter(F.col("cadence") == cadence))
        if Folder(spark, table.location(output)).exists("."):
            payloads = payloads.join(table.read(spark, output), "payload_id", "anti")
        table.append(payloads, output)
    return fetch_report(responses)


def fetch_and_store_responses(
    requests: DataFrame,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
    *,
    again: bool = False,
) -> DataFrame:
    """Fetch ``requests`` in parallel and return the latest response for each.

    The ``landed`` table stores each URL with its raw body or error. Successfully fetched URLs are skipped
    unless ``again`` is set, so a restart fetches only requests that failed or were never attempted.
    """
    landed = landed_responses_table(requests.sparkSession, output)
    pending = (
        requests
        if again
        else requests.join(landed.read().filter("error IS NULL"), "url", "anti")
    )
    landed.append(fetch(pending, policy).withColumn("fetched_at", F.localtimestamp()))
    return landed.read().join(requests, "url", "semi")


def landed_responses_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the landing table in ``output``, which holds the latest response for each fetched URL."""
    return StoredTable(spark, f"{output}/landed", LANDED_SCHEMA, key=["url"])


def responses_to_payloads(responses: DataFrame) -> DataFrame:
    """Add the columns required by both payload tables to the landed responses."""
    return responses.withColumns(
        {
            "payload_id": F.xxhash64("url", "fetched_at"),
            "body": F.make_valid_utf8(F.col("body").cast("string")),
            "feed_day": F.col("first_day"),
            "start_date": F.col("first_day"),
            "end_date": F.col("last_day"),
        }
    )


def fetch_report(responses: DataFrame) -> DataFrame:
    """Report each request's success status, body size and MD5 checksum."""
    return responses.select(
        "zone_id",
        "feed",
        "first_day",
        "last_day",
        F.col("error").isNull().alias("ok"),
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.md5("body").alias("body_md5"),
    )


def pending_request_backfill(spark: SparkSession, source: str) -> DataFrame:
    """List the requested intraday days that have not returned any records yet, with their attempt counts."""
    join_keys = ["zone_id", "feed", "feed_day"]
    days = get_request_spans(
        FETCH_RANGES.read(spark, source).filter("cadence = 'intraday'")
    )
    feeds = F.explode(F.lit(list(intraday_feed.FEEDS)))
    requests = days.select(
        "zone_id", feeds.alias("feed"), F.col("first_day").alias("feed_day")
    )
    records = intraday_feed.parse_record_array(F.col("body"), "struct<ts: string>")
    attempt_stats = (
        INTRADAY_PAYLOADS.read(spark, source)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            F.bool_or(F.size(records) > 0).alias("done"),
        )
    )
    return (
        requests.join(attempt_stats, join_keys, "left")
        .filter("done IS NOT TRUE")
        .drop("done")
        .fillna({"attempts": 0})
    )
