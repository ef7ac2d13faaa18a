-- uses: figures
WITH marks AS (
    SELECT
        country_code,
        max(value) FILTER (indicator_name = 'gdp_growth_pct' AND year = 2020)
            - max(value) FILTER (indicator_name = 'gdp_growth_pct' AND year = 2019) AS growth_change,
        max(value) FILTER (indicator_name = 'gdp_usd' AND year = 2019) AS gdp_2019,
        max(value) FILTER (indicator_name = 'gdp_usd' AND year = 2020) AS gdp_2020
    FROM figures WHERE indicator_name IN ('gdp_usd', 'gdp_growth_pct') GROUP BY country_code
)
SELECT
    country_code, growth_change, CASE WHEN gdp_2019 > 0 THEN 100 * (gdp_2020 / gdp_2019 - 1) END AS gdp_change_pct,
    (
        SELECT min(year) FROM figures f
        WHERE f.country_code = marks.country_code AND indicator_name = 'gdp_usd' AND year >= 2020 AND value >= gdp_2019
    ) AS recovery_year
FROM marks
