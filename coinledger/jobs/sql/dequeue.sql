SELECT * FROM retry_queue q WHERE NOT EXISTS (SELECT 1 FROM daily_facts f WHERE f.id = q.id AND f.date = q.date)
