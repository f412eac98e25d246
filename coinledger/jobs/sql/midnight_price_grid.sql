-- Samples: successful requests (lowest 2xx/3xx attempt of 1..5), timestamps present in all
-- three lists (first occurrence each), one per coin and timestamp, latest request winning.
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
),
samples AS (
    SELECT id, ts AS timestamp_ms, price, market_cap, total_volume
    FROM s
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY requested_at DESC, request_id DESC) = 1
),
targets AS (
    SELECT DISTINCT u.id, d::DATE AS date
    FROM coin_universe u, range(DATE '2025-12-01', DATE '2026-01-30', INTERVAL 1 DAY) AS r(d)
    WHERE u.id IN (SELECT id FROM samples)
),
picks AS (
    SELECT t.id, t.date, s.timestamp_ms AS sample_ms, s.price, s.market_cap, s.total_volume
    FROM targets t JOIN samples s ON s.id = t.id
    QUALIFY row_number() OVER (
        PARTITION BY t.id, t.date
        ORDER BY abs(s.timestamp_ms - date_diff('day', DATE '1970-01-01', t.date)::BIGINT * 86400000), s.timestamp_ms) = 1
)
SELECT g.id, g.date, g.sample_ms, g.price AS current_price, g.market_cap, g.total_volume,
       CASE WHEN b1.price IS NULL OR b1.price = 0 OR g.price IS NULL THEN NULL ELSE (g.price / b1.price - 1) * 100 END
           AS price_change_percentage_24h_in_currency,
       CASE WHEN b7.price IS NULL OR b7.price = 0 OR g.price IS NULL THEN NULL ELSE (g.price / b7.price - 1) * 100 END
           AS price_change_percentage_7d_in_currency,
       CASE WHEN b30.price IS NULL OR b30.price = 0 OR g.price IS NULL THEN NULL ELSE (g.price / b30.price - 1) * 100 END
           AS price_change_percentage_30d_in_currency
FROM picks g
LEFT JOIN picks b1 ON b1.id = g.id AND b1.date = g.date - 1
LEFT JOIN picks b7 ON b7.id = g.id AND b7.date = g.date - 7
LEFT JOIN picks b30 ON b30.id = g.id AND b30.date = g.date - 30
