SELECT status, count(*) AS items, max(attempts) AS max_attempts, min(date) AS oldest_date
FROM retry_queue GROUP BY status
