"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.features`."""

from kilocast.sources.series_sql import (
    DAILY_ROWS_SQL,
    INTRADAY_PAIRS_SQL,
    NEWEST_VALUES_SQL,
)


def _format_per_lag(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(k=lag) for lag in range(1, 21))


TIME_SPLIT_LABELS_SQL = f"""
WITH {DAILY_ROWS_SQL}
SELECT zone_id, times, pos, demand, if(pos < 300, 'train', 'valid') AS by_index,
    CASE WHEN pos >= n - 30 THEN 'valid' WHEN pos = n - 31 THEN 'unused' ELSE 'train' END AS by_tail,
    if(pos < 7 * n // 10, 'train', 'valid') AS by_fraction
FROM daily_rows
"""

SERIES_SLICE_SQL = f"WITH {DAILY_ROWS_SQL} SELECT zone_id, times, pos, demand FROM daily_rows WHERE pos >= 307"

LAG_TABLE_BUILD_SQL = f"""
WITH {DAILY_ROWS_SQL}
SELECT zone_id, times, dataset, value AS scaled, (dayofweek(times) + 1)::INTEGER AS dow,
    {_format_per_lag("lag(value, {k}) OVER own AS values_{k}")}
FROM (SELECT *, if(times < DATE '2020-04-01', 'train', 'eval') AS dataset FROM daily_rows)
WINDOW own AS (PARTITION BY zone_id, dataset ORDER BY times)
"""

LAG_IMPUTATION_SQL = f"""
WITH lagged AS ({LAG_TABLE_BUILD_SQL}), filled AS (
    SELECT zone_id, times, dataset, [{_format_per_lag("values_{k}")}] AS own_lags,
        [{_format_per_lag("coalesce(values_{k}, avg(values_{k}) FILTER (dataset = 'train') OVER whole)")}] AS lags,
        [{_format_per_lag("lag(scaled, {k}) OVER (whole ORDER BY times)")}] AS history_lags
    FROM lagged WINDOW whole AS (PARTITION BY zone_id)
)
SELECT zone_id, times, lags, (list_count(lags) - list_count(own_lags))::INTEGER AS imputed, history_lags
FROM filled WHERE dataset = 'eval'
"""

PAIRS_WITH_LAGS_SQL = """
lagged AS (
    SELECT *, row_number() OVER own - 1 AS pos, hour(ts)::INTEGER AS hour,
        lag(pro) OVER own AS pro_lag1, lag(pre) OVER own AS pre_lag1
    FROM pairs
    WINDOW own AS (PARTITION BY zone_id ORDER BY ts, pro NULLS FIRST, pre NULLS FIRST, dem NULLS FIRST)
    QUALIFY pro_lag1 > 0
)"""

INTRADAY_FEATURE_TABLE_SQL = f"""
WITH {INTRADAY_PAIRS_SQL}, {PAIRS_WITH_LAGS_SQL}
SELECT zone_id, pos, ts, dem AS label, epoch(ts)::BIGINT AS epoch_id, hour, dayname(ts) AS weekday,
    pro, pre, pro_lag1, pre_lag1,
    CASE WHEN pre_lag1 IS NOT NULL THEN [pro_lag1, pre_lag1, hour] END AS features,
    CASE WHEN pro + pre IS NOT NULL THEN [pro, pre, hour] END AS next_features
FROM lagged
"""

INTRADAY_LAG_MATRIX_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT zone_id, ts, row_number() OVER own - 1 AS pos, dem, [{_format_per_lag("lag(dem, {k}) OVER own")}] AS lags
FROM readings WINDOW own AS (PARTITION BY zone_id ORDER BY ts)
"""

WINDOWS_TO_ONE_SQL = f"""
WITH {DAILY_ROWS_SQL}
SELECT zone_id, times, min(times) OVER run AS first_day, (list(value) OVER run)[:30] AS x, value AS y
FROM daily_rows WINDOW run AS (PARTITION BY zone_id ORDER BY times ROWS 30 PRECEDING)
QUALIFY count(value) OVER run = 31
"""

WINDOWS_TO_SEQUENCE_SQL = """
SELECT feeder_id, day_no, (list([load_mw::DOUBLE]) OVER run)[:30] AS x, (list([load_mw::DOUBLE]) OVER run)[2:] AS y
FROM feeder_loads WINDOW run AS (PARTITION BY feeder_id ORDER BY day_no ROWS 30 PRECEDING)
QUALIFY count(load_mw) OVER run = 31
"""

WINDOWS_UNLABELLED_SQL = """
SELECT feeder_id, day_no, list(load_mw::DOUBLE) OVER run AS x,
    lead(day_no) OVER (PARTITION BY feeder_id ORDER BY day_no) AS next_day_no
FROM feeder_loads WINDOW run AS (PARTITION BY feeder_id ORDER BY day_no ROWS 29 PRECEDING)
QUALIFY count(load_mw) OVER run = 30
"""

TREND_SEASON_FEATURES_SQL = """
SELECT feeder_id, day_no, load_mw, 0.05::DOUBLE * day_no AS trend, place / 365 AS phase,
    40 * if(place < 146, cos(2 * pi() * phase), exp(-3 * phase)) AS seasonal
FROM (SELECT *, (day_no % 365 + 365) % 365 AS place FROM feeder_loads)
"""
