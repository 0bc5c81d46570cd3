"""DuckDB SQL equivalent of a job in :mod:`kilocast.plans.saved`."""

from kilocast.plans.features_sql import PAIRS_WITH_LAGS_SQL
from kilocast.plans.ridge_sql import RIDGE_MODELS_SQL
from kilocast.sources.series_sql import INTRADAY_PAIRS_SQL

SAVED_RIDGE_FORECAST_SQL = f"""
WITH {INTRADAY_PAIRS_SQL}, {PAIRS_WITH_LAGS_SQL}, training AS (
    SELECT * FROM lagged WHERE pre_lag1 + dem IS NOT NULL
), {RIDGE_MODELS_SQL}, newest_plans AS (
    SELECT zone_id, ts, pro, pre FROM planned WHERE pro IS NOT NULL AND pre IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY fetched_at DESC, pro DESC, pre DESC) = 1
)
SELECT zone_id, ts, pro, pre, bias + weights[1] * pro + weights[2] * pre + weights[3] * hour(ts) AS prediction
FROM newest_plans LEFT JOIN models USING (zone_id)
"""
