WITH pages AS (
    SELECT page_id, fetched_at, body FROM listing_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
e AS (
    SELECT page_id, fetched_at, x.id, x.symbol, x.name, x.market_cap_rank, x.market_cap
    FROM pages, unnest(from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","name":"VARCHAR","market_cap_rank":"INTEGER","market_cap":"DOUBLE"}]')) AS u(x)
)
SELECT page_id, id, symbol, name, market_cap_rank, market_cap FROM e
