"""Infer the sampling interval of a series and resample it to a regular grid."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.operators.series import Layout
from kilocast.operators.windows import with_previous_values


def infer_sampling_steps(
    times_df: DataFrame, layout: Layout, tick: Column
) -> DataFrame:
    """Summarise the gaps between each series' distinct times in ``times_df``, in units of the integer ``tick``.

    Returns ``points``, the most frequent gap as ``step`` (the smallest on a tie), the fraction of gaps equal to
    it as ``regular_share``, and ``longest_gap``. The last three are null for a single-point series.
    """
    lagged_df = with_previous_values(
        times_df.withColumn("tick", tick), replace(layout, ties=()), "tick"
    )
    histogram_df = lagged_df.groupBy(
        *layout.keys, F.expr("tick - tick_lag1").alias("gap")
    ).count()
    gap_count = F.when(F.col("gap").isNotNull(), F.col("count"))
    return histogram_df.groupBy(*layout.keys).agg(
        F.sum("count").alias("points"),
        F.max_by("gap", F.struct(gap_count, -F.col("gap"))).alias("step"),
        (F.max(gap_count) / F.sum(gap_count)).alias("regular_share"),
        F.max("gap").alias("longest_gap"),
    )


def resample_to_grid(
    df: DataFrame, layout: Layout, *, through_most: bool = False
) -> DataFrame:
    """Resample null-free, date-indexed series to a regular grid at their most frequent interval.

    The grid is anchored at the first date or, with ``through_most``, aligned to as many dates as possible (the
    latest on a tie). Returns ``step_days``, the series' count of ``observations``, ``observed`` and the value.
    Missing values are linearly interpolated between the nearest observations, on or off the grid. The first row
    of each series lists its ``off_grid`` times and values, and every row has an ``any_off_grid`` flag.
    Each observation is exploded into the grid dates up to the next one, which avoids a calendar table join.
    """
    time = F.col(layout.time)
    value = F.col(layout.value)
    window = layout.whole()
    step = F.coalesce(F.mode("_gap", deterministic=True).over(window), F.lit(1))
    day = F.unix_date(time)
    intervals_df = (
        df.withColumn("_gap", F.datediff(F.lead(time).over(layout.ordered()), time))
        .withColumn("_rise", F.lead(value).over(layout.ordered()) - value)
        .withColumns(
            {
                "step_days": step,
                "observations": F.count("*").over(window),
                "_origin": F.min(time).over(window),
            }
        )
    )
    if through_most:
        intervals_df = intervals_df.withColumn(
            "_peers", F.count("*").over(layout.whole(F.pmod(day, "step_days")))
        )
        intervals_df = intervals_df.withColumn(
            "_origin", F.max(F.struct("_peers", time)).over(window)[layout.time]
        )
    start = F.pmod(F.datediff("_origin", time), "step_days")
    end = F.nvl("_gap", F.lit(1)) - 1
    offset = F.col("_ahead")
    off_grid_aggs = {
        "_strays": F.collect_list(F.when(start != 0, F.struct(time, value))),
        "_opening": F.min(day + start),
    }
    return (
        intervals_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in off_grid_aggs.items()}
        )
        .withColumn(
            "_ahead",
            F.explode(F.when(start <= end, F.sequence(start, end, "step_days"))),
        )
        .select(
            *layout.keys,
            F.date_add(time, offset).alias(layout.time),
            "step_days",
            "observations",
            (offset == 0).alias("observed"),
            F.when(offset == 0, value)
            .otherwise(value + F.col("_rise") * offset / F.col("_gap"))
            .alias(layout.value),
            F.when(day + offset == F.col("_opening"), F.col("_strays")).alias(
                "off_grid"
            ),
            (F.size("_strays") > 0).alias("any_off_grid"),
        )
    )
