-- Longest series of failing instants over all coins, of 20 minutes or more, and the samples that lie in them.
WITH attempts AS (SELECT DISTINCT response_id, lower(trim(id)) AS id, requested_at, http_status FROM chart_responses),
instants AS (SELECT requested_at AS asked, bool_or(coalesce(http_status BETWEEN 200 AND 399, false)) AS ok FROM attempts GROUP BY 1),
numbered AS (SELECT *, count(*) FILTER (WHERE ok) OVER (ORDER BY asked) AS successes FROM instants),
islands AS (SELECT min(asked) AS started_at, max(asked) AS last_at FROM numbered WHERE NOT ok GROUP BY successes),
periods AS (
    SELECT *, coalesce((SELECT min(asked) FROM instants WHERE ok AND asked > started_at), (SELECT max(asked) FROM instants)) AS ended_at
    FROM islands
),
ok_a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, attempt, requested_at, http_status, body
    FROM chart_responses
    WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399
),
ok AS (
    SELECT * FROM ok_a QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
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
samples AS (
    SELECT ps.request_id, ps.id, ps.requested_at, ps.ts, ps.val AS price, cs.val AS market_cap, vs.val AS total_volume
    FROM ps JOIN cs USING (request_id, ts) JOIN vs USING (request_id, ts)
    WHERE ps.ts IS NOT NULL
),
unique_samples AS (SELECT DISTINCT id, make_timestamptz(ts * 1000) AS sampled FROM samples)
SELECT started_at, ended_at,
       (SELECT count(*) FROM attempts a WHERE a.requested_at BETWEEN started_at AND last_at) AS attempts,
       (SELECT count(DISTINCT id) FROM attempts a WHERE a.requested_at BETWEEN started_at AND last_at) AS coins,
       (SELECT count(*) FROM unique_samples u WHERE u.sampled >= started_at AND u.sampled < ended_at) AS samples,
       (SELECT count(DISTINCT (u.id, u.sampled::DATE)) FROM unique_samples u WHERE u.sampled >= started_at AND u.sampled < ended_at) AS coin_days
FROM periods WHERE ended_at - started_at >= INTERVAL 20 MINUTE
