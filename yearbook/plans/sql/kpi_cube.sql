-- uses: stored_figures
SELECT
    year, ['both', 'region', 'income', 'world'][grouping(area, income) + 1] AS grain,
    coalesce(area, 'all') AS world_region, coalesce(income, 'all') AS income_group, count(*) AS countries,
    sum(gdp_usd) AS gdp_usd, sum(population) AS population, median(gdp_growth_pct) AS median_growth_pct
FROM (
    SELECT stored_figures.*, coalesce(world_region, 'unknown') AS area, coalesce(income_group, 'unknown') AS income
    FROM stored_figures LEFT JOIN countries USING (country_code)
)
GROUP BY year, CUBE (area, income)
