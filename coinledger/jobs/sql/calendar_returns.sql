-- Clean facts: per (id, date) the row of the latest run, then the highest price (NaN read as null).
WITH f AS (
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
SELECT c.id, c.date, c.current_price,
       CASE WHEN b1.current_price IS NULL OR b1.current_price = 0 OR c.current_price IS NULL THEN NULL ELSE (c.current_price / b1.current_price - 1) * 100 END AS r1,
       CASE WHEN b7.current_price IS NULL OR b7.current_price = 0 OR c.current_price IS NULL THEN NULL ELSE (c.current_price / b7.current_price - 1) * 100 END AS r7,
       CASE WHEN b30.current_price IS NULL OR b30.current_price = 0 OR c.current_price IS NULL THEN NULL ELSE (c.current_price / b30.current_price - 1) * 100 END AS r30
FROM clean c
LEFT JOIN clean b1 ON b1.id = c.id AND b1.date = c.date - 1
LEFT JOIN clean b7 ON b7.id = c.id AND b7.date = c.date - 7
LEFT JOIN clean b30 ON b30.id = c.id AND b30.date = c.date - 30
