"""DuckDB common table expressions for the cleaned inputs, shared by the jobs' SQL queries."""

DAILY_ROWS_SQL = """
daily_rows AS (
    SELECT *, demand / 1e6 AS value, row_number() OVER (PARTITION BY zone_id ORDER BY times) - 1 AS pos,
        count(*) OVER (PARTITION BY zone_id) AS n
    FROM (SELECT DISTINCT zone_id, times, demand FROM daily_demand)
)"""

DAILY_VALUES_SQL = """
daily AS (
    SELECT *, demand / 1e6 AS value, row_number() OVER (PARTITION BY zone_id ORDER BY times) - 1 AS pos,
        count(*) OVER (PARTITION BY zone_id) AS n
    FROM (SELECT DISTINCT zone_id, times, demand FROM daily_demand WHERE demand IS NOT NULL)
)"""

DAILY_POINTS_SQL = r"""
answers AS (
    SELECT *, json_extract(document, '$.included[0].attributes.values') AS series
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM daily_payloads)
), entries AS (
    SELECT payload_id, zone_id, fetched_at, unnest(json_extract(series, '$[*]')) AS entry FROM answers
), points AS (
    SELECT payload_id, zone_id, fetched_at, try_cast(written AS DATE) AS times,
        try_cast(json_extract_string(entry, '$.value') AS DOUBLE) AS demand
    FROM (SELECT *, split_part(json_extract_string(entry, '$.datetime'), 'T', 1) AS written FROM entries)
    WHERE json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND regexp_full_match(written, '\d{4}-\d\d-\d\d') AND try_cast(written AS DATE) IS NOT NULL
), newest_points AS (
    SELECT zone_id, times, demand, fetched_at FROM points
    QUALIFY row_number() OVER (PARTITION BY zone_id, times ORDER BY fetched_at DESC, demand DESC) = 1
)"""

CLOCK_MINUTE_SQL = r"""
CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d')
    THEN try_strptime(ts, '%Y-%m-%d %H:%M') END"""

INTRADAY_ANSWERS_SQL = rf"""
wrapped AS (
    SELECT *, CASE WHEN json_valid(inside) THEN inside END AS document
    FROM (SELECT *, regexp_extract(body, '(?s)\((.*)\)', 1) AS inside FROM intraday_payloads)
), readable AS (
    SELECT payload_id, zone_id, feed, json_extract(document, '$.*[*]') AS records FROM wrapped
    WHERE json_type(document, '$.*') = ['ARRAY']
        AND list_has_all(['OBJECT'], json_type(document, '$.*[*]'))
), raw_records AS (
    SELECT zone_id, feed, unnest(records[2:]) AS record FROM readable
), numeric_records AS (
    SELECT zone_id, feed, json_extract_string(record, '$.ts') AS ts, list_transform(
        json_extract(record, ['$.pro', '$.pre', '$.dem']), lambda item: try_cast(item::VARCHAR AS DOUBLE)
    ) AS numbers
    FROM raw_records WHERE feed IN ('plan', 'actuals')
), fetched_records AS (
    SELECT DISTINCT zone_id, feed, {CLOCK_MINUTE_SQL} AS ts,
        CASE WHEN feed = 'plan' THEN numbers[1] END AS pro,
        CASE WHEN feed = 'plan' THEN numbers[2] END AS pre,
        CASE WHEN feed = 'actuals' THEN numbers[3] END AS dem
    FROM numeric_records WHERE {CLOCK_MINUTE_SQL} IS NOT NULL
)"""

INTRADAY_RECORDS_SQL = f"""
planned AS (
    SELECT * FROM (SELECT * REPLACE ({CLOCK_MINUTE_SQL} AS ts) FROM intraday_plan) WHERE ts IS NOT NULL
), measured AS (
    SELECT * FROM (SELECT * REPLACE ({CLOCK_MINUTE_SQL} AS ts) FROM intraday_actuals) WHERE ts IS NOT NULL
)"""

INTRADAY_PAIRS_SQL = f"""
{INTRADAY_RECORDS_SQL}, pairs AS (
    SELECT * FROM (SELECT DISTINCT zone_id, ts, pro, pre FROM planned)
    JOIN (SELECT DISTINCT zone_id, ts, dem FROM measured) USING (zone_id, ts)
)"""

NEWEST_VALUES_SQL = f"""
{INTRADAY_RECORDS_SQL}, readings AS (
    SELECT zone_id, ts, first(dem ORDER BY fetched_at DESC, dem DESC) AS dem
    FROM measured WHERE dem IS NOT NULL GROUP BY ALL
), plans AS (
    SELECT zone_id, ts,
        first(pro ORDER BY fetched_at DESC, pro DESC) FILTER (pro IS NOT NULL) AS pro,
        first(pre ORDER BY fetched_at DESC, pre DESC) FILTER (pre IS NOT NULL) AS pre
    FROM planned GROUP BY ALL
), aligned AS (
    SELECT * FROM readings FULL JOIN plans USING (zone_id, ts)
)"""

LINEAR_MODELS_SQL = """
linear_models AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id) AS saves FROM saved_linear_models
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY saved_at DESC, model_id DESC) = 1
)"""

DENSE_NETWORK_SQL = """
network AS (
    SELECT network_id, layers[1].bias AS hidden_bias, flatten(layers[2].kernel) AS output_weights,
        layers[2].bias[1] AS output_bias,
        list_transform(
            layers[1].bias, lambda ignored, unit: list_transform(layers[1].kernel, lambda line: line[unit])
        ) AS hidden_weights
    FROM saved_networks WHERE model_name = 'dense' ORDER BY saved_at DESC, network_id DESC LIMIT 1
)"""

DENSE_OUTPUT_SQL = """
output_bias + list_dot_product(output_weights, list_transform(
    hidden_weights, lambda own, unit: greatest(list_dot_product(own, x) + hidden_bias[unit], 0)
))"""
