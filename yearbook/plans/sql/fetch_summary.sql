-- uses: calls, requests
WITH outcomes AS (
    SELECT country_code, indicator_code, count(response_id) AS call_count, sum(len(items)) AS record_count, CASE
        WHEN bool_or(reason = 'ok') THEN 'ok'
        WHEN bool_or(reason = 'empty') THEN 'no_data'
        WHEN count(response_id) > 0 THEN 'failed'
        ELSE 'not_asked'
    END AS outcome
    FROM requests LEFT JOIN calls USING (country_code, indicator_code)
    GROUP BY country_code, indicator_code
)
SELECT
    indicator_code, count(outcome) AS requests,
    count(*) FILTER (outcome = 'ok') AS ok, count(*) FILTER (outcome = 'no_data') AS no_data,
    count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'not_asked') AS not_asked,
    coalesce(sum(call_count), 0)::BIGINT AS calls, coalesce(sum(record_count), 0)::BIGINT AS records
FROM indicators LEFT JOIN outcomes USING (indicator_code)
GROUP BY indicator_code
