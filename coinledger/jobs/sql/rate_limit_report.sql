WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt,
           requested_at, landed_at, http_status
    FROM chart_responses
),
q AS (
    SELECT request_id, min(id) AS id, count(*) AS n_rows, count(*) FILTER (WHERE http_status = 429) AS n_limited,
           count(DISTINCT attempt) FILTER (WHERE http_status = 429 AND attempt BETWEEN 1 AND 5) = 5
             AND count(*) FILTER (WHERE attempt BETWEEN 1 AND 5 AND (http_status <> 429 OR http_status IS NULL)) = 0 AS exhausted
    FROM a GROUP BY request_id
)
SELECT id, sum(n_rows)::BIGINT AS attempts, sum(n_limited)::BIGINT AS limited, count(*) FILTER (WHERE exhausted) AS exhausted
FROM q GROUP BY id
