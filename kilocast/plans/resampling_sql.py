"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.resampling`."""

from kilocast.sources.series_sql import (
    DAILY_VALUES_SQL,
    INTRADAY_RECORDS_SQL,
    NEWEST_VALUES_SQL,
)

RESAMPLE_DAILY_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT zone_id, ts::DATE AS times, count(*) AS readings, sum(dem) AS total, avg(dem) AS mean_dem
FROM readings GROUP BY ALL
"""

RESAMPLE_HOURLY_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(dem) AS readings,
    avg(dem) AS dem, avg(pro) AS pro, avg(pre) AS pre
FROM aligned WHERE coalesce(dem, pro, pre) IS NOT NULL GROUP BY ALL
"""

REQUESTED_RANGE_RESAMPLE_SQL = f"""
WITH {NEWEST_VALUES_SQL}
SELECT range_id, zone_id, if(cadence = 'daily', ts::DATE::TIMESTAMP, date_trunc('hour', ts)) AS bucket_start,
    count(*) AS readings, sum(dem) AS total, avg(dem) AS mean_dem
FROM readings JOIN fetch_ranges USING (zone_id)
WHERE ts::DATE >= start_date
    AND (cadence = 'daily' AND ts::DATE <= end_date OR cadence = 'intraday' AND ts::DATE < end_date)
GROUP BY ALL
"""

INFER_FREQUENCY_SQL = f"""
WITH {INTRADAY_RECORDS_SQL}, gaps AS (
    SELECT zone_id, date_diff('minute', lag(ts) OVER (PARTITION BY zone_id ORDER BY ts), ts) AS gap
    FROM (SELECT DISTINCT zone_id, ts FROM measured)
), counted AS (
    SELECT *, count(gap) OVER (PARTITION BY zone_id, gap) AS equal_gaps FROM gaps
)
SELECT zone_id, count(*) AS points, first(gap ORDER BY equal_gaps DESC, gap) AS step_minutes,
    max(equal_gaps) / nullif(count(gap), 0) AS regular_share, max(gap) AS longest_gap
FROM counted GROUP BY ALL
"""

REGULAR_GRID_FILL_SQL = f"""
WITH {DAILY_VALUES_SQL}, gaps AS (
    SELECT zone_id, times, times - lag(times) OVER (PARTITION BY zone_id ORDER BY times) AS gap FROM daily
), spans AS (
    SELECT zone_id, min(times) AS first_day, max(times) AS last_day,
        coalesce(first(gap ORDER BY equal_gaps DESC, gap), 1)::INTEGER AS step_days
    FROM (SELECT *, count(gap) OVER (PARTITION BY zone_id, gap) AS equal_gaps FROM gaps) GROUP BY ALL
), grid AS (
    SELECT zone_id, first_day + unnest(generate_series(0, last_day - first_day, step_days))::INTEGER AS times,
        step_days
    FROM spans
)
SELECT grid.*, earlier.times = grid.times AS observed,
    if(observed, earlier.demand, earlier.demand
        + (later.demand - earlier.demand) * (grid.times - earlier.times) / (later.times - earlier.times)
    ) AS linear_fill,
    if(observed, earlier.demand, 0) AS zero_fill
FROM grid
ASOF JOIN daily AS earlier ON grid.zone_id = earlier.zone_id AND grid.times >= earlier.times
ASOF JOIN daily AS later ON grid.zone_id = later.zone_id AND grid.times <= later.times
"""
