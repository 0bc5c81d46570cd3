"""Streaming jobs that maintain daily aggregates of the intraday feeds and update them after revisions.

A peak cannot be retracted from a running aggregate, so each day affected by a batch is recomputed from
its latest values.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.errors import absolute_error, mae, mse
from kilocast.operators.selection import latest
from kilocast.session import cached
from kilocast.sources.series import union_feeds, parse_timestamps
from kilocast.sources.stored import StoredTable, by_day, by_month
from kilocast.sources.tables import INTRADAY_ACTUALS, INTRADAY_PLAN
from kilocast.streaming.runner import StreamOutput

DAY = ("zone_id", "times")
MINUTE = ("ts", *DAY)
REVISION_ORDER = ("fetched_at", "value")
DAY_SCHEMA = "zone_id bigint, times date"
VALUE_SCHEMA = f"{DAY_SCHEMA}, ts timestamp_ntz, fetched_at timestamp_ntz, value double"
TOTALS_SCHEMA = (
    f"{DAY_SCHEMA}, readings bigint, total double, peak double, peak_ts timestamp_ntz"
)
ERRORS_SCHEMA = f"{DAY_SCHEMA}, n bigint, mae double, mse double, max_error double"


def stream_daily_totals(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each zone's daily total demand, peak demand and earliest peak time in the ``totals`` table."""
    job = StreamOutput(spark, output, "stream_daily_totals")
    readings = job.table(
        "readings", VALUE_SCHEMA, key=MINUTE, partition=by_day("times")
    )
    totals = job.table("totals", TOTALS_SCHEMA, key=DAY, partition=by_month("times"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _merge_affected_days(readings, batch_df, MINUTE) as latest_df:
            daily_df = latest_df.groupBy(*DAY).agg(
                F.count("*").alias("readings"),
                F.sum("value").alias("total"),
                F.max("value").alias("peak"),
                F.min(F.struct(-F.col("value"), "ts"))["ts"].alias("peak_ts"),
            )
            totals.append(daily_df)

    stream_df = INTRADAY_ACTUALS.stream(
        spark, source, files_per_batch
    ).withColumnRenamed("dem", "value")
    job.run(_select_dated_values(stream_df), process_batch, poll_seconds)
    return totals.read()


def stream_error_monitor(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each zone's daily error metrics for the grid operator's demand forecast in the ``errors`` table."""
    job = StreamOutput(spark, output, "stream_error_monitor")
    key = (*MINUTE, "feed")
    values = job.table(
        "values", f"{VALUE_SCHEMA}, feed string", key=key, partition=by_day("times")
    )
    errors = job.table("errors", ERRORS_SCHEMA, key=DAY, partition=by_month("times"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _merge_affected_days(values, batch_df, key) as latest_df:
            feed_cols = (
                F.expr(f"max(value) FILTER (WHERE feed = '{feed}') AS {feed}")
                for feed in ("actuals", "plan")
            )
            aligned_df = latest_df.groupBy(*MINUTE).agg(*feed_cols).dropna()
            daily_df = aligned_df.groupBy(*DAY).agg(
                F.count("*").alias("n"),
                mae("actuals", "plan").alias("mae"),
                mse("actuals", "plan").alias("mse"),
                F.max(absolute_error("actuals", "plan")).alias("max_error"),
            )
            errors.append(daily_df)

    feeds = (
        table.stream(spark, source, files_per_batch)
        for table in (INTRADAY_PLAN, INTRADAY_ACTUALS)
    )
    stream_df = union_feeds(*feeds).withColumn("value", F.coalesce("dem", "pre"))
    job.run(_select_dated_values(stream_df, "feed"), process_batch, poll_seconds)
    return errors.read()


def _select_dated_values(df: DataFrame, *extra_cols: str) -> DataFrame:
    dated_df = parse_timestamps(df.filter("value IS NOT NULL")).withColumn(
        "times", F.col("ts").cast("date")
    )
    return dated_df.select(*MINUTE, *REVISION_ORDER, *extra_cols)


@contextmanager
def _merge_affected_days(
    values: StoredTable, batch: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the latest stored or incoming values for the days in a batch, then upsert the batch's changes."""
    with cached(latest(batch, key, REVISION_ORDER)) as incoming_df:
        stored_df = values.read_matching(incoming_df, DAY).withColumn(
            "held", F.lit(True)
        )
        combined_df = incoming_df.withColumn("held", F.lit(False)).unionByName(
            stored_df
        )
        with cached(latest(combined_df, key, [*REVISION_ORDER, "held"])) as latest_df:
            yield latest_df
            values.append(latest_df.filter("NOT held"))
