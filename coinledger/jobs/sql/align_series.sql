-- Points of each successful body (lowest 2xx/3xx attempt of 1..5).
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399
),
ok AS (
    SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
),
j AS (
    SELECT request_id, id,
           try_cast(json_extract(body, '$.prices') AS DOUBLE[][]) AS p,
           try_cast(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS c,
           try_cast(json_extract(body, '$.total_volumes') AS DOUBLE[][]) AS v
    FROM ok WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
pts AS (
    SELECT request_id, id, 'prices' AS series, CAST(i - 1 AS INTEGER) AS pos, CAST(x[1] AS BIGINT) AS timestamp_ms, x[2] AS value
    FROM j, unnest(p) WITH ORDINALITY AS u(x, i)
    UNION ALL
    SELECT request_id, id, 'market_caps', CAST(i - 1 AS INTEGER), CAST(x[1] AS BIGINT), x[2]
    FROM j, unnest(c) WITH ORDINALITY AS u(x, i)
    UNION ALL
    SELECT request_id, id, 'total_volumes', CAST(i - 1 AS INTEGER), CAST(x[1] AS BIGINT), x[2]
    FROM j, unnest(v) WITH ORDINALITY AS u(x, i)
)
SELECT p.request_id, p.id, p.timestamp_ms, make_timestamptz(p.timestamp_ms * 1000) AS timestamp_utc,
       p.value AS price, c.value AS market_cap, v.value AS total_volume
FROM pts p
JOIN pts c ON c.request_id = p.request_id AND c.timestamp_ms = p.timestamp_ms AND c.series = 'market_caps'
JOIN pts v ON v.request_id = p.request_id AND v.timestamp_ms = p.timestamp_ms AND v.series = 'total_volumes'
WHERE p.series = 'prices'
