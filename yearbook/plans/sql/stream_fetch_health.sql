SELECT
    time_bucket(INTERVAL 10 MINUTES, requested_at) AS window_start, count(*) AS calls,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status IS NULL) AS unanswered,
    count(*) FILTER (http_status <> 200) AS http_errors,
    avg(elapsed_ms) FILTER (http_status IS NOT NULL) AS mean_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
GROUP BY ALL
