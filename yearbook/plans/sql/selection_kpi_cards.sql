-- uses: selected_rows
SELECT
    scope_id, count(DISTINCT country_code) AS countries, count(year) AS records, first_year, last_year,
    sum(gdp_usd) FILTER (year = first_year) AS first_gdp_usd, sum(gdp_usd) FILTER (year = last_year) AS last_gdp_usd,
    CASE WHEN first_gdp_usd > 0 AND last_gdp_usd > 0 THEN 100 * (last_gdp_usd / first_gdp_usd - 1) END AS growth_pct,
    sum(fdi_inflows_usd) AS fdi_inflows_usd, avg(inflation_pct) AS mean_inflation_pct
FROM (
    SELECT *, min(year) FILTER (gdp_usd IS NOT NULL) OVER (PARTITION BY scope_id) AS first_year,
        max(year) FILTER (gdp_usd IS NOT NULL) OVER (PARTITION BY scope_id) AS last_year
    FROM (SELECT scope_id FROM report_scopes) LEFT JOIN selected_rows USING (scope_id)
)
GROUP BY scope_id, first_year, last_year
