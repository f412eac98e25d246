WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt, http_status
    FROM chart_responses WHERE attempt BETWEEN 1 AND 5
),
r AS (
    SELECT request_id, min(id) AS id, min(job) AS job, min(run_date) AS run_date, min(pass_no) AS pass_no,
           coalesce(bool_or(http_status BETWEEN 200 AND 399), false) AS ok,
           CASE WHEN coalesce(bool_or(http_status BETWEEN 200 AND 399), false)
                THEN min(attempt) FILTER (WHERE http_status BETWEEN 200 AND 399) ELSE max(attempt) END AS attempt
    FROM a GROUP BY request_id
)
SELECT r.request_id, r.id, r.job, r.run_date, r.pass_no, r.ok, r.attempt, a.http_status
FROM r JOIN (SELECT DISTINCT request_id, attempt, http_status FROM a) a USING (request_id, attempt)
