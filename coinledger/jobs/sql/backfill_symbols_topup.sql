-- History backfill of the listing's top coins, latest backfill request per coin, row-based returns.
WITH pages AS (
    SELECT page_id, fetched_at, body FROM listing_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
e AS (
    SELECT page_id, fetched_at, x.id, x.symbol, x.name, x.market_cap_rank, x.market_cap
    FROM pages, unnest(from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","name":"VARCHAR","market_cap_rank":"INTEGER","market_cap":"DOUBLE"}]')) AS u(x)
),
snap AS (
    SELECT id, symbol, name, market_cap_rank, market_cap FROM e
    WHERE CAST(floor(epoch_ms(fetched_at) / 86400000) AS INTEGER) = date_diff('day', DATE '1970-01-01', DATE '2025-12-01')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY market_cap DESC NULLS LAST, page_id DESC) = 1
),
top AS (
    SELECT id, symbol, name, market_cap_rank, market_cap FROM snap
    QUALIFY row_number() OVER (ORDER BY market_cap DESC NULLS LAST, id) <= 100
),
a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399 AND job = 'backfill'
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
    SELECT request_id, lower(trim(id)) AS id, max(requested_at) AS requested_at
    FROM chart_responses WHERE job = 'backfill' AND attempt BETWEEN 1 AND 5 GROUP BY request_id, lower(trim(id))
),
latest AS (SELECT * FROM reqs QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1),
rows_ AS (
    SELECT s.id, s.ts AS timestamp_ms, s.price, s.market_cap, s.total_volume
    FROM s JOIN latest l ON l.request_id = s.request_id
    WHERE s.id IN (SELECT id FROM top WHERE symbol = 'hxp' OR symbol IN (SELECT symbol FROM coin_universe WHERE starts_with(symbol, 'q')))
),
filled AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY id ORDER BY timestamp_ms
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM rows_
),
new_rows AS (
    SELECT f.id, t.symbol, t.name, t.market_cap_rank, make_timestamptz(f.timestamp_ms * 1000) AS timestamp_utc,
           f.price AS current_price, f.market_cap, f.total_volume,
           CASE WHEN lag(fp, 1) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 1) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 1) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 1) OVER w - 1) * 100 END AS price_change_percentage_24h_in_currency,
           CASE WHEN lag(fp, 7) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 7) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 7) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 7) OVER w - 1) * 100 END AS price_change_percentage_7d_in_currency,
           CASE WHEN lag(fp, 30) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 30) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 30) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 30) OVER w - 1) * 100 END AS price_change_percentage_30d_in_currency,
           f.timestamp_ms
    FROM filled f JOIN top t USING (id)
    WINDOW w AS (PARTITION BY f.id ORDER BY f.timestamp_ms)
)
SELECT * FROM history_facts
UNION ALL
SELECT * FROM new_rows n
WHERE NOT EXISTS (SELECT 1 FROM history_facts h WHERE h.id = n.id AND h.timestamp_utc = n.timestamp_utc)
