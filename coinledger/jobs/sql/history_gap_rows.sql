-- Per coin: distinct sample times, and those whose previous sample is not exactly one day earlier.
WITH s AS (SELECT DISTINCT id, timestamp_ms FROM history_facts WHERE timestamp_ms IS NOT NULL),
d AS (SELECT id, timestamp_ms, lag(timestamp_ms) OVER (PARTITION BY id ORDER BY timestamp_ms) AS prev FROM s)
SELECT id, count(*) AS n_rows, count(*) FILTER (WHERE prev IS NOT NULL AND timestamp_ms - prev <> 86400000) AS n_gap
FROM d GROUP BY id
