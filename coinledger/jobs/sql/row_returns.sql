-- History samples: rows with a sample time, one per (id, timestamp_ms), the highest price first.
WITH h AS (
    SELECT * FROM history_facts WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp_ms
        ORDER BY current_price DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, market_cap_rank DESC NULLS LAST, timestamp_utc DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST, price_change_percentage_24h_in_currency DESC NULLS LAST, price_change_percentage_7d_in_currency DESC NULLS LAST, price_change_percentage_30d_in_currency DESC NULLS LAST) = 1
),
filled AS (
    SELECT id, timestamp_ms,
           last_value(current_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY timestamp_ms
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM h
)
SELECT id, timestamp_ms, CASE WHEN lag(fp, 1) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 1) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 1) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 1) OVER w - 1) * 100 END AS r1, CASE WHEN lag(fp, 7) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 7) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 7) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 7) OVER w - 1) * 100 END AS r7, CASE WHEN lag(fp, 30) OVER w IS NULL OR fp IS NULL THEN NULL
            WHEN lag(fp, 30) OVER w = 0 AND fp = 0 THEN NULL
            WHEN lag(fp, 30) OVER w = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END
            ELSE (fp / lag(fp, 30) OVER w - 1) * 100 END AS r30
FROM filled
WINDOW w AS (PARTITION BY id ORDER BY timestamp_ms)
