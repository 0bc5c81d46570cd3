"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.baselines`."""

from kilocast.sources.series_sql import (
    DAILY_POINTS_SQL,
    DAILY_VALUES_SQL,
    NEWEST_VALUES_SQL,
)

NAIVE_BASELINE_SCORE_SQL = f"""
WITH {DAILY_POINTS_SQL}, validation AS (
    SELECT zone_id, times, demand / 1e6 AS value, count(*) OVER (PARTITION BY zone_id) AS n FROM newest_points
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY times DESC) <= 30
)
SELECT zone_id, greatest(any_value(n) - 31, 0) AS train_rows, min(times) AS first_valid,
    count(miss) AS forecasts, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (SELECT *, value - lag(value) OVER (PARTITION BY zone_id ORDER BY times) AS miss FROM validation)
WHERE n >= 2 GROUP BY zone_id
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH {DAILY_VALUES_SQL}
SELECT zone_id, times, demand AS actual, lag(demand) OVER own AS naive,
    CASE WHEN pos >= 7 THEN avg(demand) OVER (own ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS prediction
FROM daily WINDOW own AS (PARTITION BY zone_id ORDER BY times)
"""

SYSTEM_TOTAL_FORECAST_SQL = f"""
WITH {DAILY_VALUES_SQL}, totals AS (
    SELECT times, count(*) AS zones, sum(demand) / 1e6 AS total FROM daily GROUP BY times
)
SELECT *, lag(total) OVER (ORDER BY times) AS naive,
    CASE WHEN count(*) OVER past_week = 7 THEN avg(total) OVER past_week END AS prediction
FROM totals WINDOW past_week AS (ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

BEST_MOVING_AVERAGE_WINDOW_SQL = f"""
WITH {NEWEST_VALUES_SQL}, histories AS (
    SELECT zone_id, dem,
        list(dem) OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
    FROM readings QUALIFY len(x) = 30
), scores AS (
    SELECT zone_id, count(*) AS n, window_size, avg(abs(dem - list_avg(x[-window_size:]))) AS mae,
        avg(abs(dem - x[30])) AS naive_mae
    FROM (SELECT *, unnest([1, 3, 7, 20, 30]) AS window_size FROM histories) GROUP BY zone_id, window_size
), leading_scores AS (
    SELECT * FROM scores QUALIFY mae <= min(mae) OVER (PARTITION BY zone_id) + 1e-6
)
SELECT * FROM leading_scores QUALIFY window_size = min(window_size) OVER (PARTITION BY zone_id)
"""

BASELINE_COMPARISON_SQL = f"""
WITH {DAILY_VALUES_SQL}, forecasts AS (
    SELECT *, pos < 7 * n // 10 AS training, lag(demand) OVER own AS naive,
        avg(demand) OVER (own ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS moving_average
    FROM daily WHERE n >= 10 WINDOW own AS (PARTITION BY zone_id ORDER BY times)
), lines AS (
    SELECT zone_id, if(min(naive) = max(naive), 0, regr_slope(demand, naive)) AS slope,
        avg(demand) AS mean, avg(naive) AS naive_mean
    FROM forecasts WHERE training AND pos > 0 GROUP BY zone_id
)
SELECT zone_id, count(*) AS valid_rows, avg(abs(demand - naive)) AS naive_mae,
    avg(abs(demand - moving_average)) AS moving_average_mae,
    avg(abs(demand - mean - slope * (naive - naive_mean))) AS one_lag_mae
FROM forecasts JOIN lines USING (zone_id) WHERE NOT training GROUP BY zone_id
"""

PLAN_ERROR_METRICS_SQL = f"""
WITH {NEWEST_VALUES_SQL}, misses AS (
    SELECT zone_id, dem, 'pro' AS source, abs(dem - pro) AS miss FROM aligned
    UNION ALL SELECT zone_id, dem, 'pre', abs(dem - pre) FROM aligned
)
SELECT zone_id, source, count(*) AS n, avg(miss) AS mae, avg(miss * miss) AS mse,
    avg(miss / greatest(abs(dem), pow(2, -52))) AS mape, avg(if(miss <= 1, miss * miss / 2, miss - 0.5)) AS huber
FROM misses WHERE miss IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_HOUR_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT hour(ts) AS hour, list(abs(dem - pre)) AS errors FROM aligned WHERE dem - pre IS NOT NULL GROUP BY ALL
"""
