WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt, http_status
    FROM chart_responses
),
r AS (
    SELECT request_id, min(id) AS id, min(job) AS job, min(run_date) AS run_date, min(pass_no) AS pass_no,
           coalesce(bool_or(http_status BETWEEN 200 AND 399 AND attempt BETWEEN 1 AND 5), false) AS ok, count(*) AS n_rows, count(*) FILTER (WHERE http_status IS NULL) AS n_transport,
           CASE WHEN coalesce(bool_or(http_status BETWEEN 200 AND 399), false)
                THEN min(attempt) FILTER (WHERE http_status BETWEEN 200 AND 399) ELSE max(attempt) END AS attempt
    FROM a GROUP BY request_id
)
SELECT run_date, job, count(*) AS requests, count(*) FILTER (WHERE ok) AS ok,
       sum(n_rows)::BIGINT AS attempts, sum(n_transport)::BIGINT AS transport_errors
FROM r GROUP BY run_date, job
