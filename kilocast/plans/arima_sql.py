"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.arima` that do not fit a model."""

from kilocast.sources.series_sql import DAILY_VALUES_SQL

SEASONAL_DECOMPOSITION_SQL = f"""
WITH {DAILY_VALUES_SQL}, trends AS (
    SELECT zone_id, times, demand, dayofweek(times) AS weekday,
        CASE WHEN count(*) OVER around = 7 THEN avg(demand) OVER around END AS trend
    FROM daily WINDOW around AS (
        PARTITION BY zone_id ORDER BY times RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
    )
), effects AS (
    SELECT zone_id, weekday, effect - avg(effect) OVER (PARTITION BY zone_id) AS seasonal
    FROM (SELECT zone_id, weekday, avg(demand - trend) AS effect FROM trends GROUP BY ALL)
)
SELECT zone_id, times, demand, trend, seasonal, demand - trend - seasonal AS remainder
FROM trends JOIN effects USING (zone_id, weekday)
"""

DIFFERENCING_ORDER_SELECTION_SQL = f"""
WITH {DAILY_VALUES_SQL}, tested AS (
    SELECT zone_id, n, pos, 0 AS differences, demand AS value FROM daily
    UNION ALL SELECT zone_id, n, pos, 1, demand - lag(demand) OVER (PARTITION BY zone_id ORDER BY pos) FROM daily
), deviations AS (
    SELECT *, value - avg(value) OVER whole AS e, count(*) OVER whole AS m, floor(3 * sqrt(m) / 13) AS lags
    FROM tested WHERE n >= 30 AND value IS NOT NULL WINDOW whole AS (PARTITION BY zone_id, differences)
), variances AS (
    SELECT zone_id, differences,
        sum(if(j = 0, 1, 2) * (1 - j / (later.lags + 1)) * later.e * earlier.e / later.m) AS long_run
    FROM (SELECT * REPLACE (pos - j AS pos) FROM (SELECT *, unnest(range(lags::BIGINT + 1)) AS j FROM deviations))
        AS later
    JOIN deviations AS earlier USING (zone_id, differences, pos) GROUP BY ALL
), statistics AS (
    SELECT zone_id, n, differences, if(min(value) = max(value), 0, sum(s * s / (m * m * long_run))) AS kpss
    FROM (SELECT *, sum(e) OVER (PARTITION BY zone_id, differences ORDER BY pos) AS s FROM deviations)
    JOIN variances USING (zone_id, differences) GROUP BY zone_id, n, differences
)
SELECT zone_id, n, arg_min(kpss, differences) AS kpss_level, arg_max(kpss, differences) AS kpss_diff,
    CASE WHEN kpss_level <= 0.463 THEN 0 WHEN kpss_diff <= 0.463 THEN 1 ELSE 2 END AS d
FROM statistics GROUP BY zone_id, n
"""
