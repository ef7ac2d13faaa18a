-- uses: figures
SELECT
    *,
    CASE WHEN first_value > 0 AND last_value > 0 THEN 100 * (last_value / first_value - 1) END AS growth_pct,
    CASE WHEN first_value > 0 AND last_value > 0 AND last_year > first_year
        THEN 100 * (pow(last_value / first_value, 1 / (last_year - first_year)) - 1)
    END AS annual_pct
FROM (
    SELECT country_code, indicator_name, min(year) AS first_year, max(year) AS last_year,
        arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
    FROM figures
    WHERE indicator_name IN ('gdp_usd', 'gdp_per_capita', 'population', 'exports_usd', 'imports_usd')
    GROUP BY ALL
)
