-- Per coin and month from the daily series of facts and history; peaks and closes looked up row by row.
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
prices AS (SELECT id, date, date_trunc('month', date)::DATE AS month, p FROM series WHERE p IS NOT NULL),
falls AS (
    SELECT *, (SELECT max(q.p) FROM prices q WHERE q.id = r.id AND q.month = r.month AND q.date <= r.date) AS peak FROM prices r
),
months AS (
    SELECT id, month, count(*) AS days, arg_min(p, date) AS open, max(p) AS high, min(p) AS low, arg_max(p, date) AS close,
           min((p / nullif(peak, 0) - 1) * 100) AS max_drawdown_pct
    FROM falls GROUP BY id, month
)
SELECT m.id, m.month, m.days, m.open, m.high, m.low, m.close, (m.close / nullif(b.close, 0) - 1) * 100 AS return_pct, m.max_drawdown_pct
FROM months m LEFT JOIN months b ON b.id = m.id AND b.month = (m.month - INTERVAL 1 MONTH)::DATE
