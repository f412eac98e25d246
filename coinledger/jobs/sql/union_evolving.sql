SELECT id, symbol, name, date, current_price, market_cap, total_volume,
       price_change_percentage_24h_in_currency, price_change_percentage_7d_in_currency,
       price_change_percentage_30d_in_currency, last_pipeline_run_utc,
       NULL::INTEGER AS market_cap_rank, NULL::TIMESTAMPTZ AS timestamp_utc, NULL::BIGINT AS timestamp_ms
FROM daily_facts
UNION ALL
SELECT id, symbol, name, NULL::DATE, current_price, market_cap, total_volume,
       price_change_percentage_24h_in_currency, price_change_percentage_7d_in_currency,
       price_change_percentage_30d_in_currency, NULL::TIMESTAMPTZ, market_cap_rank, timestamp_utc, timestamp_ms
FROM history_facts
