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
),
bodies AS (
    SELECT DISTINCT request_id, attempt, body FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399
),
j AS (
    SELECT request_id, attempt,
           try_cast(json_extract(body, '$.prices') AS DOUBLE[][]) AS p,
           try_cast(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS c,
           try_cast(json_extract(body, '$.total_volumes') AS DOUBLE[][]) AS v
    FROM bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
chk AS (
    SELECT request_id, attempt,
           p IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL
           AND coalesce(list_bool_and(list_transform(p, lambda x: x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL)), true)
           AND coalesce(list_bool_and(list_transform(c, lambda x: x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL)), true)
           AND coalesce(list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND len(x) = 2 AND x[1] IS NOT NULL)), true)
               AS well_formed,
           len(list_filter(list_intersect(list_intersect(
               list_transform(coalesce(p, []), lambda x: CAST(x[1] AS BIGINT)),
               list_transform(coalesce(c, []), lambda x: CAST(x[1] AS BIGINT))),
               list_transform(coalesce(v, []), lambda x: CAST(x[1] AS BIGINT))), lambda t: t IS NOT NULL)) > 0 AS has_samples
    FROM j
)
SELECT r.request_id, r.id, r.job, r.run_date, r.pass_no,
       CASE WHEN NOT r.ok THEN 'fetch'
            WHEN NOT coalesce(chk.well_formed, false) THEN 'parse'
            WHEN NOT coalesce(chk.has_samples, false) THEN 'empty' END AS reason
FROM r LEFT JOIN chk ON chk.request_id = r.request_id AND chk.attempt = r.attempt
