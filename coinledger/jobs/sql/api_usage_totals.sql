-- Attempts, requests and coins grouped four times over.
WITH a AS (SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, attempt, http_status FROM chart_responses)
SELECT 'coin' AS level, job, run_date, id, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399) AS ok, count(DISTINCT id) AS coins
FROM a GROUP BY job, run_date, id
UNION ALL
SELECT 'day' AS level, job, run_date, NULL, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399) AS ok, count(DISTINCT id) AS coins
FROM a GROUP BY job, run_date
UNION ALL
SELECT 'job' AS level, job, NULL, NULL, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399) AS ok, count(DISTINCT id) AS coins
FROM a GROUP BY job
UNION ALL
SELECT 'all' AS level, NULL AS job, NULL AS run_date, NULL AS id, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399) AS ok, count(DISTINCT id) AS coins
FROM a HAVING count(*) > 0
