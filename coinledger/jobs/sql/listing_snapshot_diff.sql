WITH pages AS (
    SELECT page_id, fetched_at, body FROM listing_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
e AS (
    SELECT page_id, fetched_at, x.id, x.symbol, x.name, x.market_cap_rank, x.market_cap
    FROM pages, unnest(from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","name":"VARCHAR","market_cap_rank":"INTEGER","market_cap":"DOUBLE"}]')) AS u(x)
),
per AS (
    SELECT CAST(floor(epoch_ms(fetched_at) / 86400000) AS INTEGER) AS day, * FROM e
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY market_cap DESC NULLS LAST) = 1
),
top AS (
    SELECT day, id FROM per
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY market_cap DESC NULLS LAST, id) <= 50
),
a AS (SELECT id FROM top WHERE day = date_diff('day', DATE '1970-01-01', DATE '2025-12-01')),
b AS (SELECT id FROM top WHERE day = date_diff('day', DATE '1970-01-01', DATE '2026-01-15'))
SELECT id, 'entered' AS change FROM b WHERE id NOT IN (SELECT id FROM a)
UNION ALL
SELECT id, 'left' AS change FROM a WHERE id NOT IN (SELECT id FROM b)
