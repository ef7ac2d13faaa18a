-- uses: page_rows
SELECT
    row_level, entity, year, bloc, count(*) AS countries, sum(gdp_usd) AS gdp_usd,
    sum(fdi_inflows_usd) AS fdi_inflows_usd,
    sum(gdp_usd) FILTER (population IS NOT NULL) / nullif(sum(population) FILTER (gdp_usd IS NOT NULL), 0)
        AS gdp_per_head,
    sum(gdp_growth_pct * gdp_usd) / nullif(sum(gdp_usd) FILTER (gdp_growth_pct IS NOT NULL), 0) AS growth_pct,
    sum(inflation_pct * gdp_usd) / nullif(sum(gdp_usd) FILTER (inflation_pct IS NOT NULL), 0) AS inflation_pct
FROM page_rows
GROUP BY row_level, entity, year, bloc
