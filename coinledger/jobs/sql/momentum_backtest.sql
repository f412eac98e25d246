-- Every Monday's coins in five groups by their past week's return, their next week's mean return, and its growth.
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
weeks AS (
    SELECT d.id, d.date, (d.p / b.p - 1) * 100 AS past, (a.p / d.p - 1) * 100 AS forward
    FROM series d JOIN series b ON b.id = d.id AND b.date = d.date - 7 JOIN series a ON a.id = d.id AND a.date = d.date + 7
    WHERE isodow(d.date) = 1 AND d.p > 0 AND b.p > 0 AND a.p > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY past, id) - 1 AS k, count(*) OVER (PARTITION BY date) AS size FROM weeks
),
grouped AS (
    SELECT date, CAST(5 * k // size + 1 AS INTEGER) AS bucket, count(*) AS n, avg(past) AS mean_trailing, avg(forward) AS mean_forward
    FROM placed WHERE size >= 5 GROUP BY ALL
)
SELECT g.*, (SELECT product(1 + h.mean_forward / 100) FROM grouped h WHERE h.bucket = g.bucket AND h.date <= g.date) AS growth FROM grouped g
