-- Stored facts and, for days without one, the history sample nearest midnight; returns and volatility across both.
WITH f AS (
    SELECT id, date, nullif(current_price, 'nan'::DOUBLE) AS p, nullif(market_cap, 'nan'::DOUBLE) AS c,
           nullif(total_volume, 'nan'::DOUBLE) AS v, last_pipeline_run_utc AS run
    FROM daily_facts
),
stored AS (
    SELECT id, date, p, c, v FROM f
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY run DESC, p DESC NULLS LAST, c DESC NULLS LAST, v DESC NULLS LAST) = 1
),
h AS (
    SELECT id, timestamp_ms AS ms, nullif(current_price, 'nan'::DOUBLE) AS p, nullif(market_cap, 'nan'::DOUBLE) AS c,
           nullif(total_volume, 'nan'::DOUBLE) AS v
    FROM history_facts WHERE timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ms ORDER BY p DESC NULLS LAST, c DESC NULLS LAST, v DESC NULLS LAST) = 1
),
span AS (SELECT id, min(ms) // 86400000 AS lo, max(ms) // 86400000 AS hi FROM h GROUP BY id),
older AS (
    SELECT t.id, DATE '1970-01-01' + CAST(t.day AS INTEGER) AS date, h.p, h.c, h.v
    FROM (SELECT id, unnest(range(lo, hi + 1)) AS day FROM span) t JOIN h USING (id)
    QUALIFY row_number() OVER (PARTITION BY t.id, t.day ORDER BY abs(h.ms - t.day * 86400000), h.ms) = 1
),
series AS (
    SELECT * FROM stored
    UNION ALL
    SELECT * FROM older o WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = o.id AND s.date = o.date)
),
returns AS (
    SELECT s.*,
           (s.p / nullif(b1.p, 0) - 1) * 100 AS r1, (s.p / nullif(b7.p, 0) - 1) * 100 AS r7, (s.p / nullif(b30.p, 0) - 1) * 100 AS r30
    FROM series s
    LEFT JOIN series b1 ON b1.id = s.id AND b1.date = s.date - 1
    LEFT JOIN series b7 ON b7.id = s.id AND b7.date = s.date - 7
    LEFT JOIN series b30 ON b30.id = s.id AND b30.date = s.date - 30
),
labels AS (SELECT id, min(struct_pack(symbol := symbol, name := name)) AS l FROM coin_universe GROUP BY id)
SELECT r.id, labels.l.symbol AS symbol, labels.l.name AS name, r.date, r.p AS current_price, r.c AS market_cap, r.v AS total_volume,
       r.r1 AS price_change_percentage_24h_in_currency, r.r7 AS price_change_percentage_7d_in_currency,
       r.r30 AS price_change_percentage_30d_in_currency,
       (SELECT stddev_samp(x.r1) FROM returns x WHERE x.id = r.id AND x.date BETWEEN r.date - 29 AND r.date) AS volatility_30d
FROM returns r LEFT JOIN labels USING (id)
