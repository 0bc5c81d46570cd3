"""Readers, cleaning steps and layouts for the daily, feeder and intraday time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.parsing import clock_minute, evaluate_once
from kilocast.operators.intraday import get_latest_values, join_feeds
from kilocast.operators.series import Layout
from kilocast.sources.daily_feed import good_points, newest_points, read_points
from kilocast.sources.tables import (
    DAILY_DEMAND,
    DAILY_PAYLOADS,
    FEEDER_LOADS,
    INTRADAY_ACTUALS,
    INTRADAY_PLAN,
)

# Models use GWh, which keeps daily values near 1. This is a fixed unit conversion, not a fitted scaler.
KWH_PER_GWH = 1e6

DAILY = Layout(("zone_id",), "times")
FEEDER = Layout(("feeder_id",), "day_no", block="floor(day_no / 1024)")
INTRADAY = Layout(("zone_id",), "ts", "dem", block="cast(ts AS date)")


def get_daily_values(demand: DataFrame, *, keep_nulls: bool = False) -> DataFrame:
    """Return one row per zone and date of a daily table, with ``demand`` in kWh and ``value`` in GWh.

    Duplicate rows are dropped map-side, so each zone's shuffle volume is bounded by the number of dates.
    """
    df = _drop_null_keys(
        demand if keep_nulls else demand.filter("demand IS NOT NULL"), DAILY
    )
    return _with_gwh(df.select("zone_id", "times", "demand").distinct())


def read_daily(
    spark: SparkSession, source: str, *, keep_nulls: bool = False
) -> DataFrame:
    """Read the daily demand table and clean it with :func:`get_daily_values`."""
    return get_daily_values(DAILY_DEMAND.read(spark, source), keep_nulls=keep_nulls)


def read_daily_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the daily feed's latest value per zone and date, with the same schema as :func:`get_daily_values`."""
    points = good_points(read_points(DAILY_PAYLOADS.read(spark, source)))
    return _with_gwh(newest_points(points).select("zone_id", "times", "demand"))


def read_feeders(
    spark: SparkSession, source: str, *, keep_nulls: bool = False
) -> DataFrame:
    """Read feeder loads in MW into a double-precision ``value`` column."""
    loads = FEEDER_LOADS.read(spark, source)
    df = _drop_null_keys(
        loads if keep_nulls else loads.filter("load_mw IS NOT NULL"), FEEDER
    )
    return df.select(
        "feeder_id", "day_no", F.col("load_mw").cast("double").alias("value")
    )


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse ``ts`` as a minute-precision timestamp and drop intraday records with an invalid time or null key."""
    return _drop_null_keys(
        records.withColumn("ts", evaluate_once(clock_minute(F.col("ts")))), INTRADAY
    )


def union_feeds(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Union both intraday feeds, tagging each record with its ``feed`` and filling missing measures with null."""
    plan = plan.withColumn("feed", F.lit("plan"))
    actuals = actuals.withColumn("feed", F.lit("actuals"))
    return plan.unionByName(actuals, allowMissingColumns=True)


def read_intraday_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Read and union both intraday tables without cleaning them."""
    return union_feeds(
        INTRADAY_PLAN.read(spark, source), INTRADAY_ACTUALS.read(spark, source)
    )


def read_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Read and deduplicate the plan and actual records, then join them on zone and minute."""
    plan, actuals = (
        parse_timestamps(table.read(spark, source))
        .drop("feed_day", "fetched_at")
        .distinct()
        for table in (INTRADAY_PLAN, INTRADAY_ACTUALS)
    )
    return join_feeds(plan, actuals, INTRADAY)


def read_readings(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the latest measured demand ``dem`` per zone and minute, within an optional inclusive date range."""
    records = _filter_date_range(
        INTRADAY_ACTUALS.read(spark, source), first_day, last_day
    )
    return get_latest_values(
        parse_timestamps(records.filter("dem IS NOT NULL")), INTRADAY
    )


def read_aligned_feeds(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the latest ``pro``, ``pre`` and ``dem`` as in :func:`read_readings`; missing measures are null."""
    return get_latest_values(
        parse_timestamps(
            _filter_date_range(read_intraday_feeds(spark, source), first_day, last_day)
        ),
        INTRADAY,
    )


def _filter_date_range(
    records: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter on the unparsed ``ts`` to allow predicate pushdown; valid timestamps sort lexicographically."""
    if first_day:
        records = records.filter(F.col("ts") >= f"{first_day} 00:00")
    return records.filter(F.col("ts") <= f"{last_day} 23:59") if last_day else records


def _drop_null_keys(df: DataFrame, layout: Layout) -> DataFrame:
    """Drop rows with a null key or time column.

    Otherwise a downstream join would add this filter only to its own branch of the query plan, which
    prevents shuffle reuse across branches.
    """
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*layout.keys, layout.time))
    )


def _with_gwh(df: DataFrame) -> DataFrame:
    return df.withColumn("value", F.col("demand") / KWH_PER_GWH)
