"""Windows, joins and aggregates over many time series, including series too long for one task.

After deduplication, a daily series has one row per date. It is calendar-bounded at 36,525 rows per century
regardless of table size, so a plain window is safe. A minute-level or step-indexed series is unbounded and
may account for a large share of a table. Its layout defines a ``block``, which these operators use to split
it into chunks of roughly equal size. The chunks overlap enough to give the same result as a single window
over the whole series.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kilocast.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    task_count,
)

JOIN_SALTS = 32
# A block larger than CROWDED_CHUNKS chunks is skewed, and is split at about BLOCK_CUTS boundaries per pass.
CROWDED_CHUNKS, BLOCK_CUTS = 4, 64
# Windows at least this wide inflate row size after the shuffle, so small partitions must not be coalesced.
WIDE_WINDOW = 16


@dataclass(frozen=True)
class Layout:
    """The key, time and value columns that define a table's time series.

    Attributes:
        keys: Non-null columns that identify a series. If empty, the table is a single series.
        time: Non-null column that orders a series.
        value: Column that holds the measurement.
        block: SQL expression that is non-decreasing in time and usually groups only a few rows of a series,
            such as the date of a timestamp. Omit it only if every series is calendar-bounded.
        ties: Tiebreaker columns for rows with the same time. They must make the ordering unique.
        chunk_rows: Approximate number of rows per window partition when ``block`` is set.
    """

    keys: tuple[str, ...]
    time: str
    value: str = "value"
    block: str | None = None
    ties: tuple[str, ...] = ()
    chunk_rows: int = 32_768

    def within(self, *columns: str) -> "Layout":
        """Return a copy with ``columns`` appended to the series keys."""
        return replace(self, keys=(*self.keys, *columns))

    def of(self, value: str) -> "Layout":
        """Return a copy with a different value column."""
        return replace(self, value=value)

    def whole(self, *columns: str | Column) -> WindowSpec:
        """Return a window partitioned by the series keys and ``columns``. Raises for unbounded series."""
        if self.block is not None:
            raise ValueError(
                "This operator needs series that the calendar bounds; resample them to days"
            )
        return Window.partitionBy(*self.keys, *columns)

    def ordered(self, *columns: str | Column) -> WindowSpec:
        """Return the :meth:`whole` window ordered by time and tiebreakers."""
        return self.whole(*columns).orderBy(self.time, *self.ties)


def require_positive(*sizes: int) -> None:
    """Reject window sizes below 1, which would silently produce empty frames."""
    if min(sizes) < 1:
        raise ValueError(f"A window needs at least one row, not {min(sizes)}")


def with_window_columns(
    rows: DataFrame,
    layout: Layout,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window expressions over each time-ordered series, plus the columns of :func:`with_position`.

    Args:
        rows: Input series. Read twice if the layout has a ``block``, so materialize expensive inputs.
        layout: Series layout of ``rows``.
        columns: Builds the new columns from the ordered window.
        before: Maximum lookback of the expressions, in rows.
        after: Maximum lookahead of the expressions, in rows.
    """
    is_chunked = layout.block is not None
    partition_cols = [*layout.keys, "_chunk"] if is_chunked else list(layout.keys)
    if is_chunked:
        rows = _copy_to_chunks(rows, layout, before, after)
    if before + after >= WIDE_WINDOW and partition_cols:
        rows = rows.repartition(task_count(rows), *partition_cols)
    window = Window.partitionBy(*partition_cols).orderBy(layout.time, *layout.ties)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pos = F.row_number().over(window).cast("long") - 1
    length = F.count("*").over(full_window)
    if not is_chunked:
        return rows.withColumns({"pos": pos, "length": length, **columns(window)})

    pos = pos + F.first("_start").over(full_window)
    length = F.coalesce(F.max("_length").over(full_window), length)
    return (
        rows.withColumns({"pos": pos, "length": length, **columns(window)})
        .filter("_owned")
        .drop("_start", "_length", "_chunk", "_owned")
    )


def _copy_to_chunks(
    rows: DataFrame, layout: Layout, before: int, after: int
) -> DataFrame:
    """Assign each block to the ``_chunk`` it starts in, and replicate it to chunks whose window frames overlap it.

    Skewed blocks, such as a day with many revisions, are first split repeatedly while the largest keeps shrinking.
    """
    blocks_df = rows.withColumn("_block", F.expr(layout.block))
    prev_max_count = None
    while True:
        routes_df = materialize(_route_blocks(blocks_df, layout, before, after))
        skewed_df = routes_df.filter(
            F.col("count") > CROWDED_CHUNKS * layout.chunk_rows
        )
        max_count = skewed_df.agg(F.max("count")).first()[0]
        if max_count in (None, prev_max_count):
            break
        blocks_df = _split_skewed_blocks(blocks_df, skewed_df, layout)
        prev_max_count = max_count
    return (
        blocks_df.join(
            broadcast_if_small(routes_df.drop("count")),
            [*layout.keys, "_block"],
            "left",
        )
        .fillna({"_start": 0})
        .withColumn("_chunk", F.expr("explode(coalesce(_chunks, array(0L)))"))
        .withColumn(
            "_owned", F.col("_chunk") == F.floor(F.col("_start") / layout.chunk_rows)
        )
        .select(*rows.columns, "_start", "_length", "_chunk", "_owned")
    )


def _route_blocks(
    blocks_df: DataFrame, layout: Layout, before: int, after: int
) -> DataFrame:
    """Build a routing table with each block's row ``count`` and target ``_chunks``.

    The running total of the counts gives each block's offset, ``_start``, and their sum gives the series
    ``_length``. Only blocks that reach the end of the first chunk need a route, so short series add nothing
    to the routing table and it can usually be broadcast.
    """

    def get_chunk_id(position: Column) -> Column:
        return F.floor(position / layout.chunk_rows)

    block_key = [*layout.keys, "_block"]
    series_window = Window.partitionBy(*layout.keys)
    block_window = series_window.orderBy("_block")
    end = F.col("_end")
    own_and_earlier_chunks = F.collect_set(get_chunk_id(F.col("_start"))).over(
        block_window.rowsBetween(-after, 0)
    )
    later_chunks = (
        F.sequence(get_chunk_id(end), get_chunk_id(end + before - 1))
        if before
        else F.array()
    )
    return (
        blocks_df.groupBy(*block_key)
        .count()
        .withColumns(
            {
                "_end": F.sum("count").over(block_window),
                "_length": F.sum("count").over(series_window),
            }
        )
        .withColumn("_start", end - F.col("count"))
        .withColumn("_chunks", F.array_union(own_and_earlier_chunks, later_chunks))
        .filter(end + before >= layout.chunk_rows)
        .select(*block_key, "count", "_start", "_length", "_chunks")
    )


def _split_skewed_blocks(
    blocks_df: DataFrame, skewed_df: DataFrame, layout: Layout
) -> DataFrame:
    """Split skewed blocks into ranges at hash-sampled boundary rows, appending the range index to ``_block``."""
    block_key = [*layout.keys, "_block"]
    sort_key = F.struct(layout.time, *layout.ties)
    strides_df = skewed_df.select(
        *block_key, F.ceil(F.col("count") / BLOCK_CUTS).alias("_stride")
    )
    is_boundary = F.pmod(F.xxhash64("_stride", sort_key), F.col("_stride")) == 0
    sampled_df = blocks_df.join(broadcast_if_small(strides_df), block_key).filter(
        is_boundary
    )
    bounds_df = materialize(
        sampled_df.groupBy(*block_key).agg(F.collect_set(sort_key).alias("_cuts"))
    )
    if bounds_df.count() * BLOCK_CUTS <= MAX_BROADCAST_ROWS:
        bounds_df = F.broadcast(bounds_df)
    range_id = F.coalesce(
        F.array_size(F.filter("_cuts", lambda bound: bound < sort_key)), F.lit(0)
    )
    return (
        blocks_df.join(bounds_df, block_key, "left")
        .withColumn("_block", F.struct("_block", range_id))
        .drop("_cuts")
    )


def repartition_series(rows: DataFrame, layout: Layout) -> DataFrame:
    """Repartition calendar-bounded series across all cores before work that is CPU-heavy for its input size.

    The partition count is a multiple of the core count, so the last wave of tasks leaves no cores idle.
    """
    if not layout.keys:
        return rows
    num_tasks = task_count(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(num_cores, num_tasks - num_tasks % num_cores), *layout.keys
    )


def with_position(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add ``pos``, the zero-based row index within each series, and the series ``length``."""
    return with_window_columns(rows, layout, lambda window: {})


def join_series(
    rows: DataFrame,
    lookup_df: DataFrame,
    layout: Layout,
    how: str = "inner",
    *,
    size: str | None = None,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Join per-series data, such as a fitted model, to every row of its series.

    Unbounded series are salted by block to avoid skew. Adaptive query execution splits partitions that are
    still too large, or broadcasts ``lookup_df`` if it is small enough.

    When lengths are known, each series gets one salt per chunk, which avoids replication for short series.
    Otherwise every series gets ``JOIN_SALTS``. Lengths may be approximate and never affect the result.

    Args:
        rows: Input series.
        lookup_df: Per-series data to join on the series keys.
        layout: Series layout of ``rows``.
        how: ``inner``, or ``left`` to keep series with no match in ``lookup_df``.
        size: Series length column in ``lookup_df``, which must then have one row per series and is read twice.
        scan: A cheap DataFrame for counting series lengths if ``size`` is omitted, such as the source of ``rows``.
    """
    keys = list(layout.keys)
    if layout.block is None:
        return rows.join(lookup_df, keys, how)
    if keys and (size or scan is not None):
        lengths_df = (
            lookup_df.select(*keys, F.col(size).alias("count"))
            if size
            else scan.groupBy(*keys).count()
        )
        salt_counts_df = lengths_df.select(
            *keys, F.ceil(F.col("count") / layout.chunk_rows).alias("_salts")
        )
        skewed_keys_df = broadcast_if_small(salt_counts_df.filter("_salts > 1"))
        rows, lookup_df = (
            df.join(skewed_keys_df, keys, "left").fillna({"_salts": 1})
            for df in (rows, lookup_df)
        )
    else:
        rows, lookup_df = (
            df.withColumn("_salts", F.lit(JOIN_SALTS)) for df in (rows, lookup_df)
        )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.expr(layout.block)), F.col("_salts"))
    ).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_series_aggregates(
    rows: DataFrame, layout: Layout, **aggregates: Column
) -> DataFrame:
    """Add series-level aggregates to every row. Each expression must be a single aggregate function."""
    if layout.block is None:
        series_window = layout.whole()
        return rows.withColumns(
            {
                name: aggregate.over(series_window)
                for name, aggregate in aggregates.items()
            }
        )
    rows = materialize(rows)
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    aggregates_df = materialize(
        rows.groupBy(*layout.keys).agg(F.count("*").alias("_rows"), *agg_exprs)
    )
    return join_series(rows, aggregates_df, layout, size="_rows").drop("_rows")


def collect_sorted(order: str, value: str | Column) -> Column:
    """Aggregate a bounded group's non-null values into an array sorted by ``order``."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.when(value.isNotNull(), F.struct(F.col(order), value.alias("_entry")))
    return F.sort_array(F.collect_list(entry))["_entry"]


def collect_last_values(value: str, count: int) -> Column:
    """Collect the last ``count`` values of a series into an array, newest first. Requires ``pos`` and ``length``."""
    return F.reverse(
        collect_sorted(
            "pos", F.when(F.col("length") - F.col("pos") <= count, F.col(value))
        )
    )
