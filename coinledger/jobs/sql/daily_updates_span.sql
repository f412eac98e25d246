-- Coin-days without a stored fact whose daily load succeeded; base prices from stored facts or from these rows.
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt, requested_at, http_status, body
    FROM chart_responses WHERE attempt BETWEEN 1 AND 5 AND job = 'daily'
),
ok AS (SELECT * FROM a WHERE http_status BETWEEN 200 AND 399 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1),
points AS (
    SELECT request_id, series, CAST(x[1] AS BIGINT) AS ms, x[2] AS val
    FROM (
        SELECT request_id, unnest(['prices', 'market_caps', 'total_volumes']) AS series, body
        FROM ok WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ) b, unnest(try_cast(json_extract(body, '$.' || series) AS DOUBLE[][])) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, series, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
s AS (
    SELECT p.request_id, p.ms, p.val AS price, c.val AS cap, v.val AS volume
    FROM points p JOIN points c USING (request_id, ms) JOIN points v USING (request_id, ms)
    WHERE p.series = 'prices' AND c.series = 'market_caps' AND v.series = 'total_volumes'
),
usable AS (SELECT * FROM ok WHERE request_id IN (SELECT request_id FROM s)),
latest AS (
    SELECT id, run_date, pass_no, request_id
    FROM (
        SELECT id, run_date, pass_no, request_id, coalesce(min(ok.requested_at), max_by(a.requested_at, a.attempt)) AS asked_at
        FROM a LEFT JOIN (SELECT request_id, requested_at FROM ok) ok USING (request_id)
        WHERE job = 'daily' GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY id, run_date, pass_no ORDER BY asked_at DESC, request_id DESC) = 1
),
loads AS (
    SELECT u.id, u.run_date AS date, u.request_id, u.requested_at FROM latest JOIN usable u USING (request_id) WHERE u.pass_no IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY u.id, u.run_date ORDER BY u.pass_no) = 1
),
labels AS (SELECT id, min(struct_pack(symbol := symbol, name := name)) AS l FROM coin_universe GROUP BY id),
days AS (SELECT id, l, unnest(generate_series(DATE '2025-12-01', DATE '2026-01-29', INTERVAL 1 DAY))::DATE AS date FROM labels),
g AS (
    SELECT d.id, d.l, d.date, s.price, s.cap, s.volume FROM days d JOIN loads USING (id, date) JOIN s USING (request_id)
    WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = d.id AND f.date = d.date)
    QUALIFY row_number() OVER (PARTITION BY d.id, d.date ORDER BY abs(s.ms - epoch_ms(d.date::TIMESTAMP)), s.ms) = 1
),
base AS (
    SELECT id, date, price FROM g
    UNION ALL
    (SELECT id, date, nullif(current_price, 'nan'::DOUBLE) AS price FROM daily_facts
     QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY last_pipeline_run_utc DESC, price DESC NULLS LAST) = 1)
)
SELECT g.id, g.l.symbol AS symbol, g.l.name AS name, g.date, g.price AS current_price, g.cap AS market_cap, g.volume AS total_volume,
       (g.price / nullif(b1.price, 0) - 1) * 100 AS price_change_percentage_24h_in_currency,
       (g.price / nullif(b7.price, 0) - 1) * 100 AS price_change_percentage_7d_in_currency,
       (g.price / nullif(b30.price, 0) - 1) * 100 AS price_change_percentage_30d_in_currency,
       (g.date + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' AS last_pipeline_run_utc
FROM g
LEFT JOIN base b1 ON b1.id = g.id AND b1.date = g.date - 1
LEFT JOIN base b7 ON b7.id = g.id AND b7.date = g.date - 7
LEFT JOIN base b30 ON b30.id = g.id AND b30.date = g.date - 30
