-- uses: observed_panel
WITH wanted AS (SELECT DISTINCT country_code, year, true AS is_wanted FROM observed_panel),
held AS (SELECT country_code, year, count(*) AS copies FROM stored_panel GROUP BY ALL)
SELECT
    country_code, count(is_wanted) AS expected, coalesce(sum(copies), 0)::BIGINT AS actual,
    count(*) FILTER (copies IS NULL) AS missing_years, count(*) FILTER (is_wanted IS NULL) AS extra_years,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows, expected = actual AS matches
FROM wanted FULL JOIN held USING (country_code, year)
GROUP BY country_code
