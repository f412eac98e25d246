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
)
SELECT id, symbol, name, market_cap_rank, market_cap FROM snap WHERE symbol IN ('btc', 'hxp', 'sol', 'vex', 'kal')
