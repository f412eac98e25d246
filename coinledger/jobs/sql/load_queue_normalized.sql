SELECT id, symbol, name, date, coalesce(status, 'queued') AS status, coalesce(attempts, 0) AS attempts,
       coalesce(last_error, '') AS last_error, first_seen_utc, last_attempt_utc
FROM retry_queue
