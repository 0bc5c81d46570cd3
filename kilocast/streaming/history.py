"""Persisted daily values and monthly summaries, so that a micro-batch does not rescan the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.operators.windows import with_previous_values
from kilocast.session import cached
from kilocast.sources.series import DAILY, get_daily_values
from kilocast.sources.stored import by_bucket, by_month
from kilocast.streaming.runner import StreamOutput, merge_with_stored

MONTH_KEY = ("zone_id", "month_start")
MONTH_SCHEMA = "zone_id bigint, month_start date"
VALUE_SCHEMA = f"{MONTH_SCHEMA}, times date, value double"
# Regression moments of the (x = previous value, y = value) pairs: count, means and centred sums.
SUMMARY_SCHEMA = (
    f"{MONTH_SCHEMA}, days bigint, opening double, closing double,"
    " pairs bigint, mean_x double, mean_y double, sxx double, sxy double, min_x double, max_x double"
)


def get_batch_values(batch_df: DataFrame) -> DataFrame:
    """Return a batch's distinct non-null values in GWh, with a ``month_start`` column."""
    return (
        get_daily_values(batch_df)
        .drop("demand")
        .withColumn("month_start", F.trunc("times", "month"))
    )


class DailyHistory:
    """Manages the ``values`` table (partitioned by month) and the ``months`` table (a summary per zone and month).

    A batch reads only the values of its affected months and the summaries in its zones' buckets.
    """

    def __init__(self, job: StreamOutput):
        self._values = job.table(
            "values", VALUE_SCHEMA, partition=by_month("month_start")
        )
        self._months = job.table(
            "months", SUMMARY_SCHEMA, key=MONTH_KEY, partition=by_bucket("zone_id")
        )

    def add(self, batch_df: DataFrame) -> None:
        """Append the rows from :func:`get_batch_values` not yet stored, and recompute the affected summaries."""
        with cached(merge_with_stored(batch_df, self.values_in(batch_df))) as merged_df:
            self._months.append(self._summaries(merged_df))
            self._values.append(merged_df.filter("new"))

    @staticmethod
    def _summaries(values_df: DataFrame) -> DataFrame:
        x, y = "value_lag1", "value"
        return (
            with_previous_values(values_df, DAILY.within("month_start"), y)
            .groupBy(*MONTH_KEY)
            .agg(
                F.count("*").alias("days"),
                F.min_by(y, "times").alias("opening"),
                F.max_by(y, "times").alias("closing"),
                F.regr_count(y, x).alias("pairs"),
                F.regr_avgx(y, x).alias("mean_x"),
                F.regr_avgy(y, x).alias("mean_y"),
                F.regr_sxx(y, x).alias("sxx"),
                F.regr_sxy(y, x).alias("sxy"),
                F.min(x).alias("min_x"),
                F.max(x).alias("max_x"),
            )
        )

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Fit a lag-1 least-squares regression over the full history of each zone in ``batch_df``.

        Returns the count of ``pairs``, ``slope``, ``intercept`` and the zone's ``last_value``. Monthly
        moments are merged (Chan, Golub and LeVeque 1983) with the pairs that cross a month boundary.
        """
        summaries_df = self._months.read_matching(batch_df, DAILY.keys)
        zone_window = Window.partitionBy(*DAILY.keys)
        monthly_moments = "struct(pairs, mean_x, mean_y, sxx, sxy, min_x, max_x)"
        boundary_moments = "(1L AS pairs, x AS mean_x, opening AS mean_y, 0D AS sxx, 0D AS sxy, x AS min_x, x AS max_x)"
        zone_means = {
            f"centre_{axis}": F.expr(f"sum(pairs * mean_{axis})").over(zone_window)
            / F.sum("pairs").over(zone_window)
            for axis in "xy"
        }
        slope = F.try_divide(
            F.expr("sum(sxy + pairs * (mean_x - centre_x) * (mean_y - centre_y))"),
            F.expr("sum(sxx + pairs * (mean_x - centre_x) * (mean_x - centre_x))"),
        )
        return (
            summaries_df.withColumn(
                "x", F.lag("closing").over(zone_window.orderBy("month_start"))
            )
            .selectExpr(
                *MONTH_KEY,
                "closing",
                f"inline(array({monthly_moments}, {boundary_moments}))",
            )
            .filter("mean_x IS NOT NULL")
            .withColumns(zone_means)
            .groupBy(*DAILY.keys, *zone_means)
            .agg(
                F.sum("pairs").alias("pairs"),
                F.when(F.min("min_x") < F.max("max_x"), slope)
                .otherwise(0.0)
                .alias("slope"),
                F.max_by("closing", "month_start").alias("last_value"),
            )
            .withColumn("intercept", F.expr("centre_y - slope * centre_x"))
            .drop(*zone_means)
        )

    def values_in(self, months_df: DataFrame) -> DataFrame:
        """Return the stored values for each (zone, month) key in ``months_df``."""
        return self._values.read_matching(months_df, MONTH_KEY)

    def months_around(self, batch_df: DataFrame, max_distance: int) -> DataFrame:
        """Return each zone's months that are within ``max_distance`` rows of one of its months in ``batch_df``."""
        affected_df = (
            batch_df.select(*MONTH_KEY).distinct().withColumn("touched", F.lit(True))
        )
        summaries_df = self._months.read_matching(batch_df, DAILY.keys).join(
            affected_df, list(MONTH_KEY), "left"
        )
        zone_window = Window.partitionBy(*DAILY.keys).orderBy("month_start")
        end = F.col("end")
        start = F.col("end") - F.col("days")
        previous_end = F.max(F.when(F.col("touched"), end)).over(zone_window)
        next_start = F.min(F.when(F.col("touched"), start)).over(
            zone_window.orderBy(F.desc("month_start"))
        )
        return (
            summaries_df.withColumn("end", F.sum("days").over(zone_window))
            .withColumn("distance", F.least(start - previous_end, next_start - end))
            .filter(F.col("distance") < max_distance)
            .select(*MONTH_KEY)
        )
