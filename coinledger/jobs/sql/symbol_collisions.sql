WITH pages AS (
    SELECT page_id, fetched_at, body FROM listing_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
e AS (
    SELECT page_id, fetched_at, x.id, x.symbol, x.name, x.market_cap_rank, x.market_cap
    FROM pages, unnest(from_json(body, '[{"id":"VARCHAR","symbol":"VARCHAR","name":"VARCHAR","market_cap_rank":"INTEGER","market_cap":"DOUBLE"}]')) AS u(x)
),
pairs AS (
    SELECT DISTINCT id, lower(trim(symbol)) AS symbol FROM (
        SELECT id, symbol FROM coin_universe UNION ALL SELECT id, symbol FROM e
    ) WHERE id IS NOT NULL AND symbol IS NOT NULL
)
SELECT symbol, count(*) AS n_ids, list_sort(list(id)) AS ids FROM pairs GROUP BY symbol HAVING count(*) >= 2
