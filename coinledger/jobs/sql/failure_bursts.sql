-- Failing attempts of a coin; one that follows the one before by 60 minutes or more starts a new burst.
WITH a AS (
    SELECT DISTINCT response_id, request_id, lower(trim(id)) AS id, requested_at, http_status FROM chart_responses
    WHERE NOT coalesce(http_status BETWEEN 200 AND 399, false)
),
marked AS (
    SELECT *, coalesce(requested_at - lag(requested_at) OVER (PARTITION BY id ORDER BY requested_at) >= INTERVAL 60 MINUTE, true) AS starts FROM a
),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS attempts,
       count(DISTINCT request_id) AS requests, count(*) FILTER (WHERE http_status = 429) AS rate_limited
FROM numbered GROUP BY id, burst
