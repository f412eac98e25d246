WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, job, run_date, pass_no, attempt,
           requested_at, landed_at, http_status, body
    FROM chart_responses
),
j AS (
    SELECT response_id,
           try_cast(json_extract(body, '$.prices') AS DOUBLE[][]) AS p,
           try_cast(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS c,
           try_cast(json_extract(body, '$.total_volumes') AS DOUBLE[][]) AS v
    FROM a WHERE http_status BETWEEN 200 AND 399 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
chk AS (
    SELECT response_id,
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
SELECT a.response_id, a.request_id, a.id, a.job, a.run_date, a.pass_no, a.attempt, a.requested_at, a.landed_at,
       a.http_status,
       CASE WHEN a.http_status IS NULL THEN 'transport'
            WHEN a.http_status >= 400 OR a.http_status < 200 THEN 'http_error'
            WHEN NOT coalesce(chk.well_formed, false) THEN 'bad_body'
            WHEN NOT chk.has_samples THEN 'empty'
            ELSE 'ok' END AS kind
FROM a LEFT JOIN chk USING (response_id)
