"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.fetching`."""

from kilocast.sources.series_sql import INTRADAY_ANSWERS_SQL

WANTED_DAYS_SQL = """
wanted_days AS (
    SELECT DISTINCT zone_id, start_date + offsets.days::INTEGER AS feed_day
    FROM fetch_ranges, unnest(range(end_date - start_date)) AS offsets(days)
    WHERE cadence = 'intraday' AND start_date < end_date
)"""

FEED_REQUEST_PLAN_SQL = f"""
WITH {WANTED_DAYS_SQL}
SELECT zone_id, feed, feed_day AS first_day, feed_day AS last_day,
    concat(base_url, '&zone=', zone_id, '&day=', feed_day) AS url
FROM wanted_days JOIN feed_endpoints ON cadence = 'intraday'
UNION
SELECT zone_id, feed, start_date, end_date, concat(
    base_url, '&zone=', zone_id, '&start_date=', start_date, 'T00:00&end_date=', end_date, 'T22:00&time_trunc=day'
)
FROM fetch_ranges JOIN feed_endpoints USING (cadence) WHERE cadence = 'daily' AND start_date <= end_date
"""

PENDING_REQUEST_BACKFILL_SQL = f"""
WITH {WANTED_DAYS_SQL}, {INTRADAY_ANSWERS_SQL}
SELECT zone_id, feed, feed_day, count(payload_id) AS attempts, max(fetched_at) AS last_attempt
FROM (SELECT *, unnest(['plan', 'actuals']) AS feed FROM wanted_days)
LEFT JOIN intraday_payloads USING (zone_id, feed, feed_day)
LEFT JOIN (SELECT payload_id, true AS usable FROM readable WHERE len(records) > 0) USING (payload_id)
GROUP BY ALL HAVING count(usable) = 0
"""
