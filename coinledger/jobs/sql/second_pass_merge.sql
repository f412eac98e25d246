-- Final outcome per coin with a daily pass-1 request for 2026-01-29.
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, pass_no, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399 AND job = 'daily' AND run_date = DATE '2026-01-29'
),
ok AS (
    SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
),
j AS (
    SELECT request_id, id, requested_at,
           try_cast(json_extract(body, '$.prices') AS DOUBLE[][]) AS p,
           try_cast(json_extract(body, '$.market_caps') AS DOUBLE[][]) AS c,
           try_cast(json_extract(body, '$.total_volumes') AS DOUBLE[][]) AS v
    FROM ok WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
ps AS (
    SELECT request_id, id, requested_at, CAST(x[1] AS BIGINT) AS ts, x[2] AS val, i
    FROM j, unnest(p) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
cs AS (
    SELECT request_id, CAST(x[1] AS BIGINT) AS ts, x[2] AS val
    FROM j, unnest(c) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
vs AS (
    SELECT request_id, CAST(x[1] AS BIGINT) AS ts, x[2] AS val
    FROM j, unnest(v) WITH ORDINALITY AS u(x, i)
    QUALIFY row_number() OVER (PARTITION BY request_id, CAST(x[1] AS BIGINT) ORDER BY i) = 1
),
s AS (
    SELECT ps.request_id, ps.id, ps.requested_at, ps.ts, ps.val AS price, cs.val AS market_cap, vs.val AS total_volume
    FROM ps JOIN cs USING (request_id, ts) JOIN vs USING (request_id, ts)
    WHERE ps.ts IS NOT NULL
),
reqs AS (
    SELECT request_id, lower(trim(id)) AS id, pass_no, max(requested_at) AS requested_at
    FROM chart_responses WHERE job = 'daily' AND run_date = DATE '2026-01-29' AND attempt BETWEEN 1 AND 5
    GROUP BY request_id, lower(trim(id)), pass_no
),
latest AS (
    SELECT * FROM reqs QUALIFY row_number() OVER (PARTITION BY id, pass_no ORDER BY requested_at DESC, request_id DESC) = 1
),
usable AS (SELECT DISTINCT request_id FROM s)
SELECT l1.id,
       CASE WHEN l1.request_id IN (SELECT request_id FROM usable) THEN 'ok'
            WHEN l2.request_id IN (SELECT request_id FROM usable) THEN 'ok_second_pass'
            ELSE 'error_second_pass' END AS outcome
FROM latest l1 LEFT JOIN latest l2 ON l2.id = l1.id AND l2.pass_no = 2
WHERE l1.pass_no = 1
