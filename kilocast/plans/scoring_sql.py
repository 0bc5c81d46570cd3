"""DuckDB SQL equivalents of the linear and dense jobs in :mod:`kilocast.plans.scoring`."""

from kilocast.sources.series_sql import (
    DAILY_VALUES_SQL,
    DENSE_NETWORK_SQL,
    DENSE_OUTPUT_SQL,
    LINEAR_MODELS_SQL,
)

EARLIER_VALUES_SQL = "list(value) OVER (PARTITION BY zone_id ORDER BY times ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
LINEAR_OUTPUT_SQL = "CASE WHEN len(x) >= len(weights) THEN bias + list_dot_product(x[-len(weights):], weights) END"

MODEL_STORE_REPLACE_SQL = f"""
WITH {LINEAR_MODELS_SQL}
SELECT zone_id, back::INTEGER AS lag, model_id, if(back = 0, bias, weights[-back]) AS weight, saves
FROM (SELECT *, unnest(range(len(weights) + 1)) AS back FROM linear_models)
"""

LINEAR_BATCH_SCORE_SQL = f"""
WITH {DAILY_VALUES_SQL}, {LINEAR_MODELS_SQL}, windows AS (
    SELECT *, list(value) OVER own AS x, lead(demand) OVER own AS next_actual
    FROM daily WINDOW own AS (PARTITION BY zone_id ORDER BY times)
)
SELECT zone_id, times, model_id, 1e6 * {LINEAR_OUTPUT_SQL} AS prediction, next_actual
FROM windows JOIN linear_models USING (zone_id) WHERE len(x) >= len(weights)
"""

FIRST_PREDICTIONS_SQL = f"""
WITH {DAILY_VALUES_SQL}, {LINEAR_MODELS_SQL}
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY times))::INTEGER AS rank, times,
    value AS actual, {LINEAR_OUTPUT_SQL} AS prediction
FROM (SELECT *, {EARLIER_VALUES_SQL} AS x FROM daily) JOIN linear_models USING (zone_id)
WHERE times >= DATE '2020-04-01' AND pos >= len(weights) QUALIFY rank <= 3
"""

FORECAST_REPORT_STACK_SQL = f"""
WITH {DAILY_VALUES_SQL}, {LINEAR_MODELS_SQL}, recent AS (
    SELECT *, {EARLIER_VALUES_SQL} AS x FROM daily WHERE times BETWEEN DATE '2020-03-01' AND DATE '2020-04-05'
)
SELECT zone_id, 'history' AS role, times, value AS scaled FROM daily WHERE times < DATE '2020-04-01' AND pos >= 300
UNION ALL SELECT zone_id, 'recent', times, value FROM recent
UNION ALL SELECT zone_id, 'forecast', times, {LINEAR_OUTPUT_SQL}
FROM recent JOIN linear_models USING (zone_id) WHERE len(x) >= len(weights)
"""

DENSE_BATCH_SCORE_SQL = f"""
WITH {DAILY_VALUES_SQL}, {DENSE_NETWORK_SQL}, windows AS (
    SELECT *, list(value) OVER (PARTITION BY zone_id ORDER BY times ROWS 29 PRECEDING) AS x
    FROM daily QUALIFY pos >= 29
)
SELECT zone_id, times, network_id, {DENSE_OUTPUT_SQL} AS prediction FROM windows, network
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {DAILY_VALUES_SQL}, {LINEAR_MODELS_SQL}, {DENSE_NETWORK_SQL}, scored AS (
    SELECT *, list(value) OVER (PARTITION BY zone_id ORDER BY times ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
    FROM daily QUALIFY times >= DATE '2020-04-01' AND pos >= 30
), forecasts AS (
    SELECT zone_id, 'naive' AS model, value, x[30] AS prediction FROM scored
    UNION ALL SELECT zone_id, 'moving_average', value, list_avg(x[24:]) FROM scored
    UNION ALL SELECT zone_id, 'linear', value, {LINEAR_OUTPUT_SQL} FROM scored JOIN linear_models USING (zone_id)
    UNION ALL SELECT zone_id, 'dense', value, {DENSE_OUTPUT_SQL} FROM scored, network
), errors AS (
    SELECT zone_id, model, count(*) AS n, avg(abs(value - prediction)) AS mae
    FROM forecasts WHERE prediction IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY zone_id ORDER BY round(mae, 9), model))::INTEGER AS rank FROM errors
"""
