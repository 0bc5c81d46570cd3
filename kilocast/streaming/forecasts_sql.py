"""DuckDB SQL equivalents of the :mod:`kilocast.streaming.forecasts` outputs that do not depend on arrival order."""

from kilocast.sources.series_sql import (
    DAILY_VALUES_SQL,
    DENSE_NETWORK_SQL,
    DENSE_OUTPUT_SQL,
)

STREAM_NEXT_DAY_FORECAST_SQL = f"""
WITH {DAILY_VALUES_SQL}, {DENSE_NETWORK_SQL}, windows AS (
    SELECT zone_id, min(times) AS first_day, max(times) AS origin, list(value ORDER BY times) AS x
    FROM daily WHERE n >= 30 AND pos >= n - 30 GROUP BY zone_id
)
SELECT zone_id, first_day, origin, 1e6 * ({DENSE_OUTPUT_SQL}) AS prediction FROM windows, network
"""

STREAM_ONE_LAG_REFIT_SQL = f"""
WITH {DAILY_VALUES_SQL}, neighbours AS (
    SELECT *, lag(value) OVER (PARTITION BY zone_id ORDER BY times) AS previous FROM daily QUALIFY pos > 0
)
SELECT zone_id, count(*) AS pairs, if(min(previous) = max(previous), 0, regr_slope(value, previous)) AS slope,
    avg(value) - slope * avg(previous) AS intercept, intercept + slope * arg_max(value, times) AS prediction
FROM neighbours GROUP BY zone_id
"""
