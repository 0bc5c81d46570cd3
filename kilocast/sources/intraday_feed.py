"""Parsers for intraday feed responses: JSONP wrapping an object whose only member is an array of records.

Callback and member names vary and are ignored. The first record of each array is skipped by default because it
belongs to the previous evening, which the previous day's response covers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.parsing import (
    clock_minute,
    evaluate_once,
    parse_json_document,
    parse_json_number,
    jsonp_argument,
    null_unless,
)

# The numeric fields of each feed's records, excluding ts.
FEED_MEASURES = {"plan": ("pro", "pre"), "actuals": ("dem",)}
FEEDS = tuple(FEED_MEASURES)


def record_schema(feed: str) -> str:
    """Return the schema of a feed's raw records. Measures stay variants until validated as numeric."""
    return f"struct<ts: string, {', '.join(f'{name}: variant' for name in FEED_MEASURES[feed])}>"


def table_schema(feed: str) -> str:
    """Return the DDL schema of the :func:`get_valid_records` output for a feed."""
    return ", ".join(
        [
            "zone_id bigint",
            "ts timestamp_ntz",
            *(f"{name} double" for name in FEED_MEASURES[feed]),
        ]
    )


def parse_record_array(body: Column, schema: str) -> Column:
    """Parse a response body into an array of ``schema`` records, or null if the response is malformed."""

    def is_single_record_array(members: Column) -> Column:
        return (F.size(members) == 1) & F.forall(
            F.get(members, 0), lambda record: record.isNotNull()
        )

    response = parse_json_document(
        jsonp_argument(body), f"map<string, array<{schema}>>"
    )
    return F.get(null_unless(F.map_values(response), is_single_record_array), 0)


def read_records(
    payloads_df: DataFrame, feeds: Sequence[str] = FEEDS, *, skip_first: bool = True
) -> DataFrame:
    """Return one row per record or malformed response in ``feeds``. Invalid rows have a rejection ``reason``.

    Each response is parsed with its own feed's schema, in a single scan. The other feeds' measures are null.
    """
    id_cols = ["payload_id", "zone_id", "feed"]
    arrays = (
        F.when(
            F.col("feed") == feed,
            parse_record_array(F.col("body"), record_schema(feed)),
        )
        for feed in feeds
    )
    records_by_feed = F.struct(
        *(records.alias(feed) for feed, records in zip(feeds, arrays))
    )
    entries = F.arrays_zip(
        *(F.coalesce(f"lists.{feed}", F.array()).alias(feed) for feed in feeds)
    )
    is_malformed = F.expr(" AND ".join(f"lists.{feed} IS NULL" for feed in feeds))
    record = F.struct(
        clock_minute(F.coalesce(*(f"raw.{feed}.ts" for feed in feeds))).alias("ts"),
        *(
            parse_json_number(F.col(f"raw.{feed}.{name}")).alias(name)
            for feed in feeds
            for name in FEED_MEASURES[feed]
        ),
    )
    reason = F.when(F.col("unreadable"), "unreadable").when(
        F.col("record.ts").isNull(), "bad_timestamp"
    )
    return (
        payloads_df.filter(F.col("feed").isin(*feeds))
        .select(*id_cols, evaluate_once(records_by_feed).alias("lists"))
        .withColumn("unreadable", is_malformed)
        .select(
            *id_cols,
            "unreadable",
            F.posexplode_outer(entries).alias("record_no", "raw"),
        )
        .filter(F.col("unreadable") | (F.col("record_no") >= int(skip_first)))
        .withColumn("record", evaluate_once(record))
        .select(*id_cols, "record_no", "record.*", reason.alias("reason"))
    )


def get_valid_records(records_df: DataFrame, feed: str) -> DataFrame:
    """Return the zone, timestamp and measures of a feed's valid records, including duplicates."""
    valid_df = records_df.filter((F.col("feed") == feed) & F.col("reason").isNull())
    return valid_df.select("zone_id", "ts", *FEED_MEASURES[feed])


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected rows. ``record_no`` is null when the entire response is malformed."""
    return records_df.filter("reason IS NOT NULL").select(
        "payload_id", "zone_id", "feed", "record_no", "reason"
    )
