"""DuckDB SQL equivalents of the output tables of :mod:`kilocast.streaming.monitors`."""

from kilocast.sources.series_sql import NEWEST_VALUES_SQL

STREAM_DAILY_TOTALS_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT zone_id, ts::DATE AS times, count(*) AS readings, sum(dem) AS total, max(dem) AS peak,
    first(ts ORDER BY dem DESC, ts) AS peak_ts
FROM readings GROUP BY ALL
"""

STREAM_ERROR_MONITOR_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT zone_id, ts::DATE AS times, count(*) AS n, avg(miss) AS mae, avg(miss * miss) AS mse, max(miss) AS max_error
FROM (SELECT *, abs(dem - pre) AS miss FROM aligned) WHERE miss IS NOT NULL GROUP BY ALL
"""
