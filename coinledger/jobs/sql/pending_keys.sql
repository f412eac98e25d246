-- Universe coin-days of the run span with no stored fact row.
SELECT DISTINCT u.id, d::DATE AS date
FROM coin_universe u, range(DATE '2025-12-01', DATE '2026-01-30', INTERVAL 1 DAY) AS r(d)
WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = u.id AND f.date = d::DATE)
