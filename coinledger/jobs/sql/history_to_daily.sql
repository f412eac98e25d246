-- History samples: rows with a sample time, one per (id, timestamp_ms), the highest price first.
WITH h AS (
    SELECT * FROM history_facts WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp_ms
        ORDER BY current_price DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, market_cap_rank DESC NULLS LAST, timestamp_utc DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, price_change_percentage_24h_in_currency DESC NULLS LAST, price_change_percentage_7d_in_currency DESC NULLS LAST, price_change_percentage_30d_in_currency DESC NULLS LAST) = 1
),
span AS (
    SELECT id, DATE '1970-01-01' + CAST(min(timestamp_ms) // 86400000 AS INTEGER) AS lo,
           DATE '1970-01-01' + CAST(max(timestamp_ms) // 86400000 AS INTEGER) AS hi
    FROM h GROUP BY id
),
targets AS (SELECT id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
picks AS (
    SELECT t.id, t.date, h.symbol, h.name, h.current_price, h.market_cap, h.total_volume
    FROM targets t JOIN h ON h.id = t.id
    QUALIFY row_number() OVER (
        PARTITION BY t.id, t.date
        ORDER BY abs(h.timestamp_ms - date_diff('day', DATE '1970-01-01', t.date)::BIGINT * 86400000), h.timestamp_ms) = 1
)
SELECT g.id, g.symbol, g.name, g.date, g.current_price, g.market_cap, g.total_volume,
       CASE WHEN b1.current_price IS NULL OR b1.current_price = 0 OR g.current_price IS NULL THEN NULL
            ELSE (g.current_price / b1.current_price - 1) * 100 END AS price_change_percentage_24h_in_currency,
       CASE WHEN b7.current_price IS NULL OR b7.current_price = 0 OR g.current_price IS NULL THEN NULL
            ELSE (g.current_price / b7.current_price - 1) * 100 END AS price_change_percentage_7d_in_currency,
       CASE WHEN b30.current_price IS NULL OR b30.current_price = 0 OR g.current_price IS NULL THEN NULL
            ELSE (g.current_price / b30.current_price - 1) * 100 END AS price_change_percentage_30d_in_currency,
       TIMESTAMPTZ '2026-01-25 00:00:00+00' AS last_pipeline_run_utc
FROM picks g
LEFT JOIN picks b1 ON b1.id = g.id AND b1.date = g.date - 1
LEFT JOIN picks b7 ON b7.id = g.id AND b7.date = g.date - 7
LEFT JOIN picks b30 ON b30.id = g.id AND b30.date = g.date - 30
