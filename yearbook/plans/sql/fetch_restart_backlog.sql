-- uses: calls, requests
WITH openings AS (
    SELECT country_code, indicator_code, first(announced_pages ORDER BY response_id) AS announced_pages
    FROM calls WHERE settled AND page = 1 GROUP BY ALL
), needed AS (
    SELECT country_code, indicator_code, unnest(generate_series(1, greatest(announced_pages, 1)))::INTEGER AS page
    FROM requests LEFT JOIN openings USING (country_code, indicator_code)
)
SELECT
    country_code, indicator_code, page, count(response_id) AS calls,
    CASE WHEN count(response_id) = 0 THEN 'not_asked' WHEN count(response_id) < 3 THEN 'retry' ELSE 'exhausted' END
        AS backlog_state,
    last(http_status ORDER BY response_id) AS last_status
FROM needed LEFT JOIN calls USING (country_code, indicator_code, page)
GROUP BY country_code, indicator_code, page
HAVING bool_or(settled) IS NOT TRUE
