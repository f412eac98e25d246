SELECT id, count(*) AS items, min(date) AS oldest_date,
       CAST(greatest(2, least(90, date_diff('day', min(date), DATE '2026-01-25') + 2)) AS INTEGER) AS days
FROM retry_queue q WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = q.id AND f.date = q.date)
GROUP BY id
