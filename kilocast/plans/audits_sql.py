"""DuckDB reference queries for the jobs in :mod:`kilocast.plans.audits`."""

from kilocast.sources.series_sql import (
    CLOCK_MINUTE_SQL,
    DAILY_POINTS_SQL,
    INTRADAY_ANSWERS_SQL,
    INTRADAY_RECORDS_SQL,
)

BOTH_FEEDS_SQL = """
both_feeds AS (
    SELECT zone_id, 'plan' AS feed, feed_day, ts, [pro, pre] AS measures FROM intraday_plan
    UNION ALL SELECT zone_id, 'actuals', feed_day, ts, [dem] FROM intraday_actuals
)"""

DAILY_PAYLOAD_AUDIT_SQL = f"""
WITH {DAILY_POINTS_SQL}, counts AS (
    SELECT payload_id, count(*) AS good, count(DISTINCT times) AS dates,
        count(DISTINCT times) FILTER (times BETWEEN start_date AND end_date) AS covered
    FROM points JOIN daily_payloads USING (payload_id) GROUP BY ALL
)
SELECT payload_id, zone_id,
    CASE WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(series) IS DISTINCT FROM 'ARRAY' THEN 'no_series' ELSE 'ok' END AS status,
    coalesce(json_array_length(series), 0)::BIGINT AS points, coalesce(good, 0) AS good_points,
    coalesce(good - dates, 0) AS repeated_points,
    greatest(end_date - start_date + 1, 0) - coalesce(covered, 0) AS missing_days
FROM answers LEFT JOIN counts USING (payload_id)
"""

INTRADAY_SCHEMA_INFERENCE_SQL = f"""
WITH {INTRADAY_ANSWERS_SQL}, fields AS (
    SELECT feed, unnest(json_keys(record)) AS field, nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind
    FROM raw_records
)
SELECT feed, field,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS field_type,
    count(kind) AS filled, any_value(records) AS records
FROM fields JOIN (SELECT feed, count(*) AS records FROM raw_records GROUP BY feed) USING (feed)
GROUP BY feed, field
"""

FEED_ROW_COUNTS_SQL = f"""
WITH {BOTH_FEEDS_SQL}, times AS (
    SELECT zone_id, feed, {CLOCK_MINUTE_SQL} IS NOT NULL AS valid, count(*) AS copies,
        count(DISTINCT measures) AS versions
    FROM both_feeds GROUP BY zone_id, feed, ts
)
SELECT zone_id, feed, sum(copies)::BIGINT AS n_rows, sum(versions)::BIGINT AS distinct_records,
    sum(if(valid, 0, copies))::BIGINT AS bad_ts_rows, count(*) FILTER (valid AND versions > 1) AS revised_times
FROM times GROUP BY ALL
"""

FEED_JOIN_RECONCILIATION_SQL = f"""
WITH {INTRADAY_RECORDS_SQL}, joined AS (
    SELECT * FROM (SELECT DISTINCT zone_id, ts, pro, pre, true AS in_plan FROM planned)
    FULL JOIN (SELECT DISTINCT zone_id, ts, dem, true AS in_actuals FROM measured) USING (zone_id, ts)
)
SELECT zone_id, ts::DATE AS times, count(DISTINCT ts) FILTER (in_plan AND in_actuals) AS matched,
    count(DISTINCT ts) FILTER (in_actuals IS NULL) AS plan_only,
    count(DISTINCT ts) FILTER (in_plan IS NULL) AS actuals_only,
    count(*) FILTER (in_plan AND in_actuals) AS joined_rows
FROM joined GROUP BY ALL
"""

EXACT_FEED_CARDINALITY_SQL = f"""
WITH {BOTH_FEEDS_SQL}
SELECT feed, date_trunc('month', feed_day)::DATE AS month_start, count(*) AS n_rows,
    count(DISTINCT zone_id) AS zones, count(DISTINCT (zone_id, ts, measures)) AS records
FROM both_feeds GROUP BY ALL
"""
