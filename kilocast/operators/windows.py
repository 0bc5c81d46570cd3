"""Lag and sliding-window operators. Frames are row-based, so they ignore time gaps, and are partitioned by series.

The operators that add lags or windows also add each row's ``pos`` and its series' ``length``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.operators.series import (
    Layout,
    collect_sorted,
    require_positive,
    with_position,
    with_series_aggregates,
    with_window_columns,
)


def lag_names(count: int, prefix: str = "values") -> list[str]:
    """Return the column names for lags 1 to ``count``."""
    return [f"{prefix}_{lag}" for lag in range(1, count + 1)]


def with_lags(rows: DataFrame, layout: Layout, count: int) -> DataFrame:
    """Add a lag column for each of the ``count`` previous values. Nulls are not skipped."""
    require_positive(count)
    names = lag_names(count)
    return with_window_columns(
        rows,
        layout,
        lambda window: {
            name: F.lag(layout.value, lag).over(window)
            for lag, name in enumerate(names, 1)
        },
        before=count,
    )


def with_previous_values(rows: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Add the previous row's ``columns``, each with the suffix ``_lag1``."""
    return with_window_columns(
        rows,
        layout,
        lambda window: {f"{name}_lag1": F.lag(name).over(window) for name in columns},
        before=1,
    )


def with_history(rows: DataFrame, layout: Layout, size: int) -> DataFrame:
    """Add ``x``, the non-null values among the ``size`` previous rows, oldest first."""
    require_positive(size)
    return with_window_columns(
        rows,
        layout,
        lambda window: {
            "x": F.collect_list(layout.value).over(window.rowsBetween(-size, -1))
        },
        before=size,
    )


def labelled_windows(rows: DataFrame, layout: Layout, size: int) -> DataFrame:
    """Return rows with a complete window ``x`` of ``size`` preceding non-null values and a non-null label.

    The label is the current row's value. ``first_time`` is the time of the oldest input.
    """
    require_positive(size)
    windows_df = with_window_columns(
        rows,
        layout,
        lambda window: {
            "x": F.collect_list(layout.value).over(window.rowsBetween(-size, -1)),
            "first_time": F.lag(layout.time, size).over(window),
        },
        before=size,
    )
    return windows_df.filter((F.size("x") == size) & F.col(layout.value).isNotNull())


def sequence_windows(rows: DataFrame, layout: Layout, size: int) -> DataFrame:
    """Return :func:`labelled_windows` with a target sequence ``y``: the inputs shifted one step ahead.

    Each value is wrapped in a single-element array to add the channel dimension that sequence models expect.
    """
    value = F.col(layout.value)
    wrapped_df = rows.withColumn(
        layout.value, F.when(value.isNotNull(), F.array(value))
    )
    return labelled_windows(wrapped_df, layout, size).withColumn(
        "y", F.array_append(F.slice("x", 2, size - 1), value)
    )


def with_trailing_window(
    rows: DataFrame, layout: Layout, size: int, following: Sequence[str] = ()
) -> DataFrame:
    """Add ``x``, the non-null values among the last ``size`` rows including the current row, oldest first.

    The forecast target for ``x`` is the next row. That row's ``following`` columns are added with the prefix
    ``next_``, and are null at the end of the series.
    """
    require_positive(size)
    return with_window_columns(
        rows,
        layout,
        lambda window: {
            "x": F.collect_list(layout.value).over(window.rowsBetween(1 - size, 0)),
            **{f"next_{name}": F.lead(name).over(window) for name in following},
        },
        before=size - 1,
        after=1,
    )


def scoring_windows(rows: DataFrame, layout: Layout, size: int) -> DataFrame:
    """Return rows with a complete trailing window, including the last row, whose target is not yet observed."""
    return with_trailing_window(rows, layout, size, [layout.time]).filter(
        F.size("x") == size
    )


def pack_example_runs(
    positioned_df: DataFrame, layout: Layout, size: int, examples_per_run: int = 32
) -> DataFrame:
    """Pack all labelled windows of null-free series into overlapping runs of consecutive values.

    A ``run`` of ``size + k`` values holds ``k`` examples, and each example is in exactly one run. Runs
    need about twice the storage of the series, compared with ``size`` times for one row per window.
    ``run_times`` holds the time of each value. ``positioned_df`` must have a contiguous ``pos`` column.
    """
    require_positive(size)
    pos = F.col("pos")
    first_run = F.floor(F.greatest(pos - size, F.lit(0)) / examples_per_run)
    return (
        positioned_df.withColumn(
            "run_no", F.explode(F.sequence(first_run, F.floor(pos / examples_per_run)))
        )
        .groupBy(*layout.keys, "run_no")
        .agg(
            collect_sorted("pos", layout.value).alias("run"),
            collect_sorted("pos", layout.time).alias("run_times"),
        )
        .filter(F.size("run") > size)
    )


def lag_means(
    value_col: str, count: int, length: str = "length", prefix: str = "values"
) -> list[Column]:
    """Return aggregate expressions for the mean of each lag over the first ``length`` rows. Requires ``pos``.

    Lag k contains every value except the last k, so the lag columns do not need to be computed.
    """
    return [
        F.expr(f"avg(`{value_col}`) FILTER (WHERE pos + {lag} < `{length}`)").alias(
            name
        )
        for lag, name in enumerate(lag_names(count, prefix), 1)
    ]


def fill_with_means(
    rows: DataFrame, layout: Layout, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in each column with its per-series mean, if one exists."""
    mean_exprs = {f"_mean_{name}": F.avg(name) for name in columns}
    imputed_cols = {name: F.coalesce(name, f"_mean_{name}") for name in columns}
    return (
        with_series_aggregates(rows, layout, **mean_exprs)
        .withColumns(imputed_cols)
        .drop(*mean_exprs)
    )


def shuffled_batches(
    examples: DataFrame, layout: Layout, epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Return one row per example and ``epoch``, with a 1-based ``rank`` in seeded random order and a ``batch_id``.

    The ``examples`` column holds the example count per series. Rows are ordered by a hash of the example's key,
    so the order is deterministic regardless of partitioning.
    """
    hashed_df = examples.withColumn(
        "epoch", F.explode(F.lit(list(range(epochs))))
    ).withColumn("_draw", F.xxhash64(F.lit(seed), "epoch", *layout.keys, layout.time))
    shuffled_layout = replace(
        layout.within("epoch"),
        time="_draw",
        ties=(layout.time, *layout.ties),
        block=layout.block and "shiftright(_draw, 48)",
    )
    return (
        with_position(hashed_df, shuffled_layout)
        .withColumns(
            {"rank": F.col("pos") + 1, "batch_id": F.floor(F.col("pos") / batch_size)}
        )
        .withColumnRenamed("length", "examples")
        .drop("_draw", "pos")
    )
