"""Per-key row selection: deduplicate to the latest revision, or flag the best-scoring candidate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, along with any ``extra_aggs``.

    Uses an aggregate rather than a window so that partial aggregation removes duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner"), *extra_aggs
    )
    return latest_df.select(*keys, "_winner.*", *latest_df.columns[len(keys) + 1 :])


def latest_value(value_col: str, order_col: str) -> Column:
    """Aggregate to the non-null value with the greatest ``order_col``, breaking ties by the greatest value."""
    return F.max(F.when(F.col(value_col).isNotNull(), F.struct(order_col, value_col)))[
        value_col
    ]


def mark_best(
    candidates_df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreakers: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Flag one row per key as ``best``: the first by ``tiebreakers`` within ``tolerance`` of the lowest score."""
    key_window = Window.partitionBy(*keys)
    within_tolerance = F.col(score_col) <= F.col("_lowest") + tolerance
    return (
        candidates_df.withColumn("_lowest", F.min(score_col).over(key_window))
        .withColumn(
            "best",
            F.row_number().over(
                key_window.orderBy(within_tolerance.desc(), *tiebreakers)
            )
            == 1,
        )
        .drop("_lowest")
    )
