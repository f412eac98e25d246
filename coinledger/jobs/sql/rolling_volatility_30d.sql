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
),
r AS (
    SELECT c.id, c.date,
           CASE WHEN p.current_price IS NULL OR p.current_price = 0 OR c.current_price IS NULL THEN NULL
                ELSE (c.current_price / p.current_price - 1) * 100 END AS r1
    FROM clean c LEFT JOIN clean p ON p.id = c.id AND p.date = c.date - 1
),
vol AS (
    SELECT k.id, k.date, count(w.r1) AS n, CASE WHEN count(w.r1) >= 2 THEN stddev_samp(w.r1) END AS vol
    FROM r k LEFT JOIN r w ON w.id = k.id AND w.date BETWEEN k.date - 29 AND k.date
    GROUP BY k.id, k.date
)
SELECT id, date, n, vol FROM vol
