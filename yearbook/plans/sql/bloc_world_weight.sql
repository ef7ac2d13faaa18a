-- uses: stored_figures
SELECT
    bloc, year, count(*) AS members, 1 / sum(share * share) AS effective_members,
    100 * max(share) AS largest_member_pct,
    100 * sum(gdp_usd) / sum(sum(gdp_usd)) OVER (PARTITION BY year) AS world_gdp_pct,
    100 * sum(population) / sum(sum(population)) OVER (PARTITION BY year) AS world_population_pct
FROM (
    SELECT *, gdp_usd / sum(gdp_usd) OVER (PARTITION BY bloc, year) AS share
    FROM stored_figures WHERE gdp_usd > 0 AND population > 0
)
GROUP BY bloc, year
