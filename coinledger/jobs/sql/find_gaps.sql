-- Universe coin-days of the span with neither a fact row nor a queue row.
SELECT DISTINCT u.id, d::DATE AS date
FROM coin_universe u, range(DATE '2025-12-01', DATE '2026-01-25', INTERVAL 1 DAY) AS r(d)
WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = u.id AND f.date = d::DATE)
  AND NOT EXISTS (SELECT 1 FROM retry_queue q WHERE q.id = u.id AND q.date = d::DATE)
