"""DuckDB SQL equivalents of the jobs in :mod:`kilocast.plans.ridge`."""

from kilocast.plans.features_sql import PAIRS_WITH_LAGS_SQL
from kilocast.sources.series_sql import (
    INTRADAY_ANSWERS_SQL,
    INTRADAY_PAIRS_SQL,
    NEWEST_VALUES_SQL,
)

# Solves the regularised normal equations for the "training" table using Cramer's rule. The matrix rows are
# (a, b, c), (b, d, e), (c, e, f); a constant feature gets a 1 on the diagonal, so its weight is 0.
RIDGE_MODELS_SQL = """
moments AS (
    SELECT zone_id, count(*) AS examples, avg(dem) AS mean, [avg(pro_lag1), avg(pre_lag1), avg(hour)] AS means,
        1 + 0.1 / nullif(stddev_pop(dem), 0) AS boost,
        coalesce(nullif(var_pop(pro_lag1), 0) * boost, 1) AS a,
        coalesce(nullif(var_pop(pre_lag1), 0) * boost, 1) AS d,
        coalesce(nullif(var_pop(hour), 0) * boost, 1) AS f,
        covar_pop(pro_lag1, pre_lag1) AS b, covar_pop(pro_lag1, hour) AS c, covar_pop(pre_lag1, hour) AS e,
        [covar_pop(dem, pro_lag1), covar_pop(dem, pre_lag1), covar_pop(dem, hour)] AS targets
    FROM training GROUP BY zone_id
), solved AS (
    SELECT *, list_transform(
        [[d * f - e * e, c * e - b * f, b * e - c * d],
         [c * e - b * f, a * f - c * c, b * c - a * e],
         [b * e - c * d, b * c - a * e, a * d - b * b]],
        lambda cofactors: list_dot_product(cofactors, targets)
            / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d))
    ) AS weights
    FROM moments
), models AS (
    SELECT zone_id, examples, weights, mean - list_dot_product(weights, means) AS bias FROM solved
)"""

INTRADAY_NEXT_STEP_FORECAST_SQL = f"""
WITH {INTRADAY_ANSWERS_SQL}, pairs AS (
    SELECT * FROM (SELECT zone_id, ts, pro, pre FROM fetched_records WHERE feed = 'plan')
    JOIN (SELECT zone_id, ts, dem FROM fetched_records WHERE feed = 'actuals') USING (zone_id, ts)
), {PAIRS_WITH_LAGS_SQL}, training AS (
    SELECT * FROM lagged WHERE pre_lag1 + dem IS NOT NULL
), {RIDGE_MODELS_SQL}
SELECT zone_id, pos, ts, dem,
    bias + weights[1] * pro_lag1 + weights[2] * pre_lag1 + weights[3] * hour AS fitted,
    bias + weights[1] * pro + weights[2] * pre + weights[3] * hour AS next_prediction
FROM training JOIN models USING (zone_id)
"""

RIDGE_POOLED_FIT_SQL = f"""
WITH {INTRADAY_PAIRS_SQL}, {PAIRS_WITH_LAGS_SQL}, training AS (
    SELECT * REPLACE (0 AS zone_id) FROM lagged WHERE pre_lag1 + dem IS NOT NULL
), {RIDGE_MODELS_SQL}
SELECT unnest(['intercept', 'pro_lag1', 'pre_lag1', 'hour']) AS term, unnest([bias] || weights) AS weight, examples
FROM models
"""

RIDGE_HOLDOUT_REPORT_SQL = f"""
WITH {NEWEST_VALUES_SQL}, pairs AS (
    SELECT * FROM aligned WHERE dem + pro + pre IS NOT NULL
), {PAIRS_WITH_LAGS_SQL}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS place, count(*) OVER (PARTITION BY zone_id) AS n
    FROM lagged
), training AS (
    SELECT * FROM numbered WHERE n >= 20 AND place <= 7 * n // 10
), {RIDGE_MODELS_SQL}, holdout AS (
    SELECT *, dem - bias - list_dot_product(weights, [pro_lag1, pre_lag1, hour]) AS miss
    FROM numbered JOIN models USING (zone_id) WHERE place > 7 * n // 10
)
SELECT zone_id, count(*) AS holdout_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
    avg(abs(dem - pre)) AS pre_mae
FROM holdout GROUP BY zone_id
"""
