-- uses: calls, requests
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, page ORDER BY response_id) AS turn
    FROM calls
), successes AS (
    SELECT * FROM turns
    WHERE settled AND turn <= 3
    QUALIFY turn = min(turn) OVER (PARTITION BY country_code, indicator_code, page)
), asked AS (
    SELECT country_code, indicator_code, unnest(generate_series(1, greatest(announced_pages, 1)))::INTEGER AS page
    FROM requests LEFT JOIN (SELECT * FROM successes WHERE page = 1) USING (country_code, indicator_code)
)
SELECT
    country_code, indicator_code, page, coalesce(turn, 3)::INTEGER AS attempts, turn IS NOT NULL AS succeeded,
    response_id, coalesce(len(items), 0)::INTEGER AS records
FROM asked LEFT JOIN successes USING (country_code, indicator_code, page)
