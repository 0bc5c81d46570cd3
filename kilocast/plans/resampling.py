"""Jobs that infer a series' sampling interval or resample it to another frequency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.calendar import epoch_seconds, hour_start, month_number
from kilocast.operators.frequency import resample_to_grid, infer_sampling_steps
from kilocast.session import materialize
from kilocast.sources.series import (
    DAILY,
    INTRADAY,
    read_aligned_feeds,
    read_daily,
    read_readings,
    parse_timestamps,
)
from kilocast.sources.tables import FETCH_RANGES, INTRADAY_ACTUALS


def resample_daily(
    spark: SparkSession,
    source: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Compute the count, sum and mean of the latest intraday readings per zone and local day.

    ``first_day`` and ``last_day`` are inclusive bounds on the data read.
    """
    return (
        read_readings(spark, source, first_day, last_day)
        .groupBy("zone_id", F.col("ts").cast("date").alias("times"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("dem").alias("total"),
            F.avg("dem").alias("mean_dem"),
        )
    )


def resample_hourly(
    spark: SparkSession,
    source: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Average the latest plan and actual values per zone and hour, regardless of their sampling interval.

    ``first_day`` and ``last_day`` are inclusive bounds on the data read.
    """
    return (
        read_aligned_feeds(spark, source, first_day, last_day)
        .filter("coalesce(dem, pro, pre) IS NOT NULL")
        .groupBy("zone_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(
            F.count("dem").alias("readings"),
            *(F.avg(name).alias(name) for name in ("dem", "pro", "pre"))
        )
    )


def requested_range_resample(spark: SparkSession, source: str) -> DataFrame:
    """Resample the latest readings for each requested date range: daily ranges by day, intraday ranges by hour."""
    return resample_ranges(
        read_readings(spark, source), FETCH_RANGES.read(spark, source)
    )


def resample_ranges(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of ``readings`` for every non-empty time bucket in each range.

    ``end_date`` is inclusive for daily ranges and exclusive for intraday ranges; other cadences are ignored.
    Readings are pre-aggregated by hour once, however many ranges overlap, then joined to ranges on zone and month.
    """
    hour = hour_start(F.col("ts")).alias("hour")
    is_daily = F.col("cadence") == "daily"
    hourly = readings.groupBy("zone_id", hour).agg(
        F.count("*").alias("readings"), F.sum("dem").alias("total")
    )
    reading_date = F.col("hour").cast("date")
    last_day = F.when(is_daily, F.col("end_date")).when(
        F.col("cadence") == "intraday", F.date_sub("end_date", 1)
    )
    months = F.when(
        F.col("start_date") <= last_day,
        F.sequence(month_number("start_date"), month_number(last_day)),
    )
    bucket = F.when(is_daily, reading_date.cast("timestamp_ntz")).otherwise(
        F.col("hour")
    )
    return (
        hourly.withColumn("month", month_number(reading_date))
        .join(ranges.withColumn("month", F.explode(months)), ["zone_id", "month"])
        .filter(reading_date.between(F.col("start_date"), last_day))
        .groupBy("range_id", "zone_id", bucket.alias("bucket_start"))
        .agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        .withColumn("mean_dem", F.col("total") / F.col("readings"))
    )


def infer_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Find each intraday series' most common sampling interval in minutes, its regularity and its longest gap."""
    timestamps = materialize(
        parse_timestamps(INTRADAY_ACTUALS.read(spark, source))
        .select("zone_id", "ts")
        .distinct()
    )
    epoch_minutes = F.floor(epoch_seconds(F.col("ts")) / 60)
    return infer_sampling_steps(timestamps, INTRADAY, epoch_minutes).withColumnRenamed(
        "step", "step_minutes"
    )


def regular_grid_fill(spark: SparkSession, source: str) -> DataFrame:
    """Resample each daily series to a regular grid, flagging gaps and filling them by linear interpolation or zero."""
    return resample_to_grid(read_daily(spark, source), DAILY.of("demand")).select(
        "zone_id",
        "times",
        "step_days",
        "observed",
        F.col("demand").alias("linear_fill"),
        F.when(F.col("observed"), F.col("demand")).otherwise(0.0).alias("zero_fill"),
    )
