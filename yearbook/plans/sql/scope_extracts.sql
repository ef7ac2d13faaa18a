WITH firsts AS (
    SELECT country_code, indicator_code, year, arg_min(value, seq) AS value
    FROM observations WHERE NOT isnan(value) GROUP BY ALL
)
SELECT scope_id, country_code, indicator_code, year, value
FROM (SELECT *, unnest(list_distinct(country_codes)) AS country_code FROM report_scopes)
JOIN firsts USING (country_code)
WHERE list_contains(indicator_codes, indicator_code)
    AND year BETWEEN coalesce(start_year, 2000) AND coalesce(end_year, 2024)
