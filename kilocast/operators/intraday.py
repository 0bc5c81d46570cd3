"""Combine the two intraday feeds: the plan (``pro``, ``pre``) and the actuals (``dem``).

Fetches overlap and may revise earlier records. Some jobs need every distinct version of a record, others only
the latest value per minute; this module supports both. All inputs must have a parsed ``ts``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.functions.calendar import epoch_seconds, weekday_name
from kilocast.functions.vectors import assemble_vector
from kilocast.operators.selection import latest_value
from kilocast.operators.series import Layout
from kilocast.operators.windows import with_previous_values
from kilocast.session import materialize

MEASURES = ("pro", "pre", "dem")
FEATURES = ("pro_lag1", "pre_lag1", "hour")


def get_latest_values(df: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate by series and time, keeping the most recently fetched non-null value of each measure in ``df``.

    On a union of both feeds, this also aligns them with one shuffle instead of two aggregations and a join.
    """
    latest_aggs = (
        latest_value(name, "fetched_at").alias(name)
        for name in MEASURES
        if name in df.columns
    )
    # Spark uses a sort-based aggregate and compares the first key fastest, so the highest-cardinality key goes first.
    return df.groupBy(layout.time, *layout.keys).agg(*latest_aggs)


def join_feeds(plan_df: DataFrame, actuals_df: DataFrame, layout: Layout) -> DataFrame:
    """Join the feeds on series and time. Input records must be distinct; each revision produces an extra pair."""
    join_keys = [*layout.keys, layout.time]
    return plan_df.select(*join_keys, "pro", "pre").join(
        actuals_df.select(*join_keys, "dem"), join_keys
    )


def build_feature_table(joined_df: DataFrame, layout: Layout) -> DataFrame:
    """Build calendar, lag and vector features for rows whose previous scheduled value (``pro``) is positive.

    ``features`` predict the current row's demand. ``next_features`` use the current plan values as the lags, so
    a model applied to them forecasts the step after ``ts``.
    """
    ts = F.col(layout.time)
    return (
        with_previous_values(
            materialize(joined_df), replace(layout, ties=MEASURES), "pro", "pre"
        )
        .filter("pro_lag1 > 0")
        .withColumns(
            {
                "epoch_id": epoch_seconds(ts),
                "hour": F.hour(ts),
                "weekday": weekday_name(ts),
            }
        )
        .withColumns(
            {
                "features": assemble_vector(*FEATURES),
                "next_features": assemble_vector("pro", "pre", "hour"),
            }
        )
    )
