-- Per universe coin: span days stored, only queued, missing.
WITH ids AS (SELECT DISTINCT id FROM coin_universe),
days AS (SELECT d::DATE AS date FROM range(DATE '2025-12-01', DATE '2026-01-25', INTERVAL 1 DAY) AS r(d)),
g AS (SELECT ids.id, days.date FROM ids, days)
SELECT g.id,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = g.id AND f.date = g.date)) AS stored,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = g.id AND f.date = g.date)
                          AND EXISTS (SELECT 1 FROM retry_queue q WHERE q.id = g.id AND q.date = g.date)) AS queued,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = g.id AND f.date = g.date)
                          AND NOT EXISTS (SELECT 1 FROM retry_queue q WHERE q.id = g.id AND q.date = g.date)) AS missing
FROM g GROUP BY g.id
