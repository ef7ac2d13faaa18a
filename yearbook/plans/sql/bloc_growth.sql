-- uses: stored_figures
WITH totals AS (
    SELECT bloc, year, sum(gdp_usd) AS total, count(*) AS reporting FROM stored_figures WHERE gdp_usd IS NOT NULL
    GROUP BY ALL
), ends AS (
    SELECT bloc, min(year) AS first_year, max(year) AS last_year,
        arg_min(total, year) AS first_gdp_usd, arg_max(total, year) AS last_gdp_usd,
        arg_min(reporting, year) AS first_reporting, arg_max(reporting, year) AS last_reporting
    FROM totals GROUP BY bloc
)
SELECT
    *,
    CASE WHEN first_gdp_usd > 0 AND last_gdp_usd > 0 THEN 100 * (last_gdp_usd / first_gdp_usd - 1) END AS growth_pct,
    CASE WHEN first_gdp_usd > 0 AND last_gdp_usd > 0 AND last_year > first_year
        THEN 100 * (pow(last_gdp_usd / first_gdp_usd, 1 / (last_year - first_year)) - 1)
    END AS annual_pct
FROM ends
