WITH failures AS (
    SELECT DISTINCT response_id, indicator_code, country_code, requested_at
    FROM api_responses WHERE http_status IS DISTINCT FROM 200
), marked AS (
    SELECT *, epoch_us(requested_at)
        - lag(epoch_us(requested_at)) OVER (PARTITION BY indicator_code ORDER BY requested_at) > 60000000 AS opens
    FROM failures
)
SELECT
    indicator_code, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failed_calls,
    count(DISTINCT country_code) AS countries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY indicator_code ORDER BY requested_at) AS outage FROM marked)
GROUP BY indicator_code, outage
HAVING count(*) >= 3
