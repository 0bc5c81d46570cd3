"""Chronological train/validation splits. Within a series, validation rows never precede training rows.

Position-based splits require the columns added by :func:`~kilocast.operators.series.with_position`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.calendar import day
from kilocast.operators.series import Layout, with_position

TRAIN = "train"
VALID = "valid"
UNUSED = "unused"
EVAL = "eval"


def split_at_index(position: int) -> Column:
    """Assign the first ``position`` rows to training and the rest to validation."""
    return F.when(F.col("pos") < position, TRAIN).otherwise(VALID)


def split_last_rows(count: int, gap: int = 1) -> Column:
    """Hold out the last ``count`` rows for validation, excluding the preceding ``gap`` rows from both sets."""
    pos_from_end = F.col("length") - F.col("pos")
    return (
        F.when(pos_from_end <= count, VALID)
        .when(pos_from_end <= count + gap, UNUSED)
        .otherwise(TRAIN)
    )


def split_by_percent(train_percent: int = 70) -> Column:
    """Assign the first ``floor(length * train_percent / 100)`` rows to training, using exact integer arithmetic."""
    return F.when(
        (F.col("pos") + 1) * 100 <= F.col("length") * train_percent, TRAIN
    ).otherwise(VALID)


def split_at_date(time_col: str, eval_start: date) -> Column:
    """Assign rows before ``eval_start`` to training and the rest to evaluation."""
    return F.when(F.col(time_col) < day(eval_start), TRAIN).otherwise(EVAL)


def slice_rows(
    df: DataFrame, layout: Layout, start: int, end: int | None = None
) -> DataFrame:
    """Return each series' rows from position ``start`` (inclusive) to ``end`` (exclusive), with their ``pos``."""
    tail_df = with_position(df, layout).filter(F.col("pos") >= start)
    return tail_df if end is None else tail_df.filter(F.col("pos") < end)
