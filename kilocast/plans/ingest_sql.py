"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.ingest`."""

from kilocast.sources.series_sql import (
    DAILY_POINTS_SQL,
    INTRADAY_ANSWERS_SQL,
    INTRADAY_RECORDS_SQL,
)

DAILY_FEED_INGEST_SQL = f"""
WITH {DAILY_POINTS_SQL}
SELECT * FROM newest_points
JOIN (SELECT zone_id, times, count(DISTINCT demand) AS versions FROM points GROUP BY ALL) USING (zone_id, times)
"""

DAILY_SERIES_UPSERT_SQL = f"""
WITH {DAILY_POINTS_SQL}, held AS (SELECT DISTINCT *, true AS present FROM daily_demand)
SELECT zone_id, times, coalesce(fetched.demand, held.demand) AS demand,
    CASE WHEN fetched.demand IS NULL THEN 'kept' WHEN present IS NULL THEN 'inserted'
        WHEN fetched.demand = held.demand THEN 'unchanged' ELSE 'updated' END AS action
FROM held FULL JOIN newest_points AS fetched USING (zone_id, times)
"""

RAW_PAYLOAD_ARCHIVE_SQL = f"""
WITH {DAILY_POINTS_SQL}
SELECT zone_id, start_date, end_date, payload_id, fetched_at, strlen(body) AS n_bytes, md5(body) AS body_md5
FROM answers WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY zone_id, start_date, end_date ORDER BY fetched_at DESC, payload_id DESC
) = 1
"""

DAILY_CSV_EXPORT_SQL = f"""
WITH {DAILY_POINTS_SQL}
SELECT zone_id, times, if(times < DATE '2020-04-01', 'train', 'eval') AS dataset,
    demand::FLOAT / 1e6::FLOAT AS scaled
FROM newest_points
"""

CSV_WAREHOUSE_LOAD_SQL = r"""
WITH lines AS (
    SELECT dataset, file_id, zone_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
    FROM csv_files WHERE dataset IN ('train', 'eval')
), shaped AS (
    SELECT dataset, file_id, zone_id, try_cast(line[:10] AS DATE) AS times, try_cast(line[12:] AS DOUBLE) AS scaled
    FROM lines WHERE regexp_full_match(line, '\d{4}-\d\d-\d\d,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
)
SELECT *, (dayofweek(times) + 1)::INTEGER AS dow
FROM shaped WHERE times IS NOT NULL AND (scaled IS NULL OR isfinite(scaled))
"""

INTRADAY_FEED_INGEST_SQL = f"WITH {INTRADAY_ANSWERS_SQL} SELECT * FROM fetched_records"

INTRADAY_ACTUALS_MERGE_SQL = f"""
WITH {INTRADAY_ANSWERS_SQL}, {INTRADAY_RECORDS_SQL}
SELECT zone_id, ts, dem, bool_and(fetched) AS added FROM (
    SELECT zone_id, ts, dem, false AS fetched FROM measured
    UNION ALL SELECT zone_id, ts, dem, true FROM fetched_records WHERE feed = 'actuals'
) GROUP BY ALL
"""
