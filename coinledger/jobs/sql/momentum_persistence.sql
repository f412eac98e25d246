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
pairs AS (
    SELECT c.id, CASE WHEN b.current_price IS NULL OR b.current_price = 0 OR c.current_price IS NULL THEN NULL ELSE (c.current_price / b.current_price - 1) * 100 END AS "trailing", CASE WHEN c.current_price IS NULL OR c.current_price = 0 OR fw.current_price IS NULL THEN NULL ELSE (fw.current_price / c.current_price - 1) * 100 END AS forward
    FROM clean c
    JOIN clean b ON b.id = c.id AND b.date = c.date - 7
    JOIN clean fw ON fw.id = c.id AND fw.date = c.date + 7
    WHERE c.current_price IS NOT NULL AND b.current_price IS NOT NULL AND fw.current_price IS NOT NULL
      AND c.current_price <> 0 AND b.current_price <> 0
)
SELECT id, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_samp("trailing") > 0 AND var_samp(forward) > 0 THEN corr("trailing", forward) END AS corr
FROM pairs GROUP BY id
