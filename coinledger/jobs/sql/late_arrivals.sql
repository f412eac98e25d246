WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt,
           requested_at, landed_at, http_status
    FROM chart_responses
)
SELECT run_date, job, count(*) AS late,
       max((epoch_us(landed_at) - epoch_us(requested_at)) // 1000) AS max_delay_ms
FROM a
WHERE epoch_ms(landed_at) >= (date_diff('day', DATE '1970-01-01', run_date) + 1)::BIGINT * 86400000
GROUP BY run_date, job
