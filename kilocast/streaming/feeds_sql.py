"""DuckDB SQL equivalents of the final tables produced by :mod:`kilocast.streaming.feeds`."""

from kilocast.sources.series_sql import (
    DAILY_POINTS_SQL,
    INTRADAY_PAIRS_SQL,
    INTRADAY_RECORDS_SQL,
)

STREAM_DAILY_FEED_UPSERT_SQL = f"WITH {DAILY_POINTS_SQL} SELECT * FROM newest_points"

STREAM_ACTUALS_DEDUP_SQL = (
    f"WITH {INTRADAY_RECORDS_SQL} SELECT DISTINCT zone_id, ts, dem FROM measured"
)

STREAM_FEED_JOIN_SQL = f"WITH {INTRADAY_PAIRS_SQL} SELECT * FROM pairs"
