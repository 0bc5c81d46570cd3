"""Data quality jobs that audit the feeds for schema, completeness, duplicates and unmatched join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.parsing import clock_minute, evaluate_once
from kilocast.operators.intraday import MEASURES
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources import daily_feed
from kilocast.sources.inference import (
    infer_field_types,
    table_name,
    cast_records,
    parse_untyped_records,
)
from kilocast.sources.intraday_feed import FEEDS
from kilocast.sources.series import read_intraday_feeds, parse_timestamps
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import DAILY_PAYLOADS, INTRADAY_PAYLOADS

# 2^15 buckets give a standard error of 0.6% in a 32 KB HyperLogLog (HLL) sketch.
SKETCH_BITS = 15


def daily_payload_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each daily response's status, valid and duplicate points, and days missing from the requested range."""
    responses_df = daily_feed.read_answers(DAILY_PAYLOADS.read(spark, source))
    distinct_dates = F.array_distinct("good")
    covered_days = F.size(
        F.filter(
            distinct_dates,
            lambda day: day.between(F.col("start_date"), F.col("end_date")),
        )
    )
    counts = {
        "points": F.coalesce(F.array_size("points"), F.lit(0)),
        "good_points": F.size("good"),
        "repeated_points": F.size("good") - F.size(distinct_dates),
        "missing_days": F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
        - covered_days,
    }
    valid_dates = F.coalesce(daily_feed.good_dates(F.col("points")), F.array())
    return responses_df.withColumn("good", evaluate_once(valid_dates)).select(
        "payload_id",
        "zone_id",
        "status",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def intraday_schema_inference(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    max_fields: int = 20_000,
) -> DataFrame:
    """Infer the schema of each intraday feed from all its records and return the fields and types.

    Also writes each feed's records, with all inferred columns, to ``<feed>_records``. Raises ``ValueError`` before
    writing if the total field count exceeds ``max_fields``, which suggests data values are being used as field names.
    """
    output = resolve_output_folder(spark, output)
    records_df = materialize(
        parse_untyped_records(INTRADAY_PAYLOADS.read(spark, source))
    )
    fields_df = materialize(infer_field_types(records_df))
    field_rows = (
        fields_df.orderBy(F.desc("filled"), "field").limit(max_fields + 1).collect()
    )
    if len(field_rows) > max_fields:
        raise ValueError(
            f"The feeds have more than {max_fields} fields; raise max_fields if they are all columns"
        )
    for feed in sorted({*FEEDS, *(row.feed for row in field_rows)}):
        field_types = {
            row.field: row.field_type for row in field_rows if row.feed == feed
        }
        StoredTable(spark, f"{output}/{table_name(feed)}").replace(
            cast_records(records_df, feed, field_types)
        )
    return fields_df


def feed_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, distinct records, invalid timestamps and revised timestamps per zone and intraday feed."""
    records = (
        read_intraday_feeds(spark, source)
        .groupBy("zone_id", "feed", "ts", *MEASURES)
        .count()
    )
    counts = records.groupBy("zone_id", "feed", "ts").agg(
        F.sum("count").alias("rows"), F.count("*").alias("records")
    )
    return (
        counts.withColumn("valid", clock_minute(F.col("ts")).isNotNull())
        .groupBy("zone_id", "feed")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum("records").alias("distinct_records"),
            F.sum(F.when(F.col("valid"), 0).otherwise(F.col("rows"))).alias(
                "bad_ts_rows"
            ),
            F.count_if(F.col("valid") & (F.col("records") > 1)).alias("revised_times"),
        )
    )


def feed_join_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count matched keys, unmatched keys and output rows of a plan-actuals join per zone and day, without joining."""
    records = (
        parse_timestamps(read_intraday_feeds(spark, source))
        .select("zone_id", "ts", "feed", *MEASURES)
        .distinct()
    )
    key_counts_df = records.groupBy("zone_id", "ts").agg(
        *(F.count_if(F.col("feed") == feed).alias(feed) for feed in FEEDS)
    )
    plan_count = F.col("plan")
    actuals_count = F.col("actuals")
    return key_counts_df.groupBy(
        "zone_id", F.col("ts").cast("date").alias("times")
    ).agg(
        F.count_if((plan_count > 0) & (actuals_count > 0)).alias("matched"),
        F.count_if(actuals_count == 0).alias("plan_only"),
        F.count_if(plan_count == 0).alias("actuals_only"),
        F.sum(plan_count * actuals_count).alias("joined_rows"),
    )


def approx_feed_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each feed's distinct zones and records per month. Shuffles HLL sketches instead of raw rows."""
    # xxhash64 skips nulls, so include null flags to distinguish records with nulls in different fields.
    fields = ("ts", *MEASURES)
    record_hash = F.xxhash64("zone_id", *fields, *(F.isnull(name) for name in fields))
    return (
        read_intraday_feeds(spark, source)
        .groupBy("feed", F.trunc("feed_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("zone_id", SKETCH_BITS)).alias(
                "zones"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(record_hash, SKETCH_BITS)).alias(
                "records"
            ),
        )
    )
