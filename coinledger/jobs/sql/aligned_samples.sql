-- Unique samples per coin and timestamp: successful requests (lowest 2xx/3xx attempt of 1..5),
-- timestamps present in all three lists (first occurrence each), latest request winning.
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399
),
ok AS (
    SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
),
j AS (
    SELECT request_id, id, requested_at,
           try_cast(json_extract(body, '$.prices') AS DOUBLE[][]) AS p,
           try_cast(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS c,
           try_cast(json_extract(body, '$.total_volumes') AS DOUBLE[][]) AS v
    FROM ok WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
ps AS (
    SELECT request_id, id, requested_at, CAST(x[1] AS BIGINT) AS ts, x[2] AS val, i
    FROM j, unnest(p) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
cs AS (
    SELECT request_id, CAST(x[1] AS BIGINT) AS ts, x[2] AS val
    FROM j, unnest(c) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
vs AS (
    SELECT request_id, CAST(x[1] AS BIGINT) AS ts, x[2] AS val
    FROM j, unnest(v) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
s AS (
    SELECT ps.request_id, ps.id, ps.requested_at, ps.ts, ps.val AS price, cs.val AS market_cap, vs.val AS total_volume
    FROM ps JOIN cs USING (request_id, ts) JOIN vs USING (request_id, ts)
    WHERE ps.ts IS NOT NULL
)
SELECT id, ts AS timestamp_ms, make_timestamptz(ts * 1000) AS timestamp_utc, price, market_cap, total_volume
FROM s
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY requested_at DESC, request_id DESC) = 1
