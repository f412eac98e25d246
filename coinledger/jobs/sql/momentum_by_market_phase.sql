-- The dashboard's prices and caps: momentum over 7 days, apart for days when the market is above or below its total 30 days before.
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
phases AS (
    SELECT a.date, CASE WHEN sum(a.c) > sum(b.c) THEN 'up' ELSE 'down' END AS phase
    FROM series a JOIN series b ON b.id = a.id AND b.date = a.date - 30
    WHERE a.c > 0 AND b.c > 0
    GROUP BY a.date
),
pairs AS (
    SELECT phase, a.id, (a.p / b.p - 1) * 100 AS x, (c.p / a.p - 1) * 100 AS y
    FROM series a JOIN phases USING (date)
    JOIN series b ON b.id = a.id AND b.date = a.date - 7
    JOIN series c ON c.id = a.id AND c.date = a.date + 7
    WHERE a.p <> 0 AND b.p <> 0 AND c.p IS NOT NULL
)
SELECT phase, count(*) AS n, count(DISTINCT id) AS n_coins,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr,
       avg(CASE WHEN (x > 0 AND y > 0) OR (x < 0 AND y < 0) THEN 1.0::DOUBLE ELSE 0 END) AS same_sign
FROM pairs GROUP BY phase
