-- Daily load of D = 2026-01-29 at 2026-01-29 06:00 UTC, stated by brute force.
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, pass_no, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399 AND job = 'daily' AND run_date = DATE '2026-01-29'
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
reqs AS (
    SELECT request_id, lower(trim(id)) AS id, pass_no, max(requested_at) AS requested_at
    FROM chart_responses WHERE job = 'daily' AND run_date = DATE '2026-01-29' AND attempt BETWEEN 1 AND 5
    GROUP BY request_id, lower(trim(id)), pass_no
),
latest AS (
    SELECT * FROM reqs QUALIFY row_number() OVER (PARTITION BY id, pass_no ORDER BY requested_at DESC, request_id DESC) = 1
),
usable AS (SELECT DISTINCT request_id FROM s),
outcome AS (
    SELECT c.id,
           (SELECT l.request_id FROM latest l WHERE l.id = c.id AND l.pass_no = 1 AND l.request_id IN (SELECT request_id FROM usable)) AS r1,
           (SELECT l.request_id FROM latest l WHERE l.id = c.id AND l.pass_no = 2 AND l.request_id IN (SELECT request_id FROM usable)) AS r2
    FROM (SELECT DISTINCT id FROM coin_universe) c
    WHERE c.id NOT IN (SELECT id FROM daily_facts WHERE date = DATE '2026-01-29')
),
chosen AS (SELECT id, coalesce(r1, r2) AS request_id FROM outcome WHERE coalesce(r1, r2) IS NOT NULL),
pick AS (
    SELECT ch.id, s.price, s.market_cap, s.total_volume
    FROM chosen ch JOIN s ON s.request_id = ch.request_id
    QUALIFY row_number() OVER (PARTITION BY ch.id ORDER BY abs(s.ts - 1769644800000), s.ts) = 1
),
labels AS (SELECT id, min(struct_pack(symbol := symbol, name := name)) AS l FROM coin_universe GROUP BY id),
f AS (
    SELECT id, symbol, name, date,
           CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
           CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume,
           CASE WHEN isnan(price_change_percentage_24h_in_currency) THEN NULL ELSE price_change_percentage_24h_in_currency END
               AS price_change_percentage_24h_in_currency,
           CASE WHEN isnan(price_change_percentage_7d_in_currency) THEN NULL ELSE price_change_percentage_7d_in_currency END
               AS price_change_percentage_7d_in_currency,
           CASE WHEN isnan(price_change_percentage_30d_in_currency) THEN NULL ELSE price_change_percentage_30d_in_currency END
               AS price_change_percentage_30d_in_currency,
           last_pipeline_run_utc
    FROM daily_facts
),
clean AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY last_pipeline_run_utc DESC, current_price DESC NULLS LAST,
        symbol DESC NULLS LAST, name DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, price_change_percentage_24h_in_currency DESC NULLS LAST, price_change_percentage_7d_in_currency DESC NULLS LAST, price_change_percentage_30d_in_currency DESC NULLS LAST) = 1
)
SELECT p.id, lb.l.symbol AS symbol, lb.l.name AS name, DATE '2026-01-29' AS date, p.price AS current_price,
       p.market_cap, p.total_volume,
       CASE WHEN b1.current_price IS NULL OR b1.current_price = 0 OR p.price IS NULL THEN NULL ELSE (p.price / b1.current_price - 1) * 100 END
           AS price_change_percentage_24h_in_currency,
       CASE WHEN b7.current_price IS NULL OR b7.current_price = 0 OR p.price IS NULL THEN NULL ELSE (p.price / b7.current_price - 1) * 100 END
           AS price_change_percentage_7d_in_currency,
       CASE WHEN b30.current_price IS NULL OR b30.current_price = 0 OR p.price IS NULL THEN NULL ELSE (p.price / b30.current_price - 1) * 100 END
           AS price_change_percentage_30d_in_currency,
       TIMESTAMPTZ '2026-01-29 06:00:00+00' AS last_pipeline_run_utc
FROM pick p JOIN labels lb USING (id)
LEFT JOIN clean b1 ON b1.id = p.id AND b1.date = DATE '2026-01-28'
LEFT JOIN clean b7 ON b7.id = p.id AND b7.date = DATE '2026-01-22'
LEFT JOIN clean b30 ON b30.id = p.id AND b30.date = DATE '2025-12-30'
