-- uses: bloc_figures
SELECT bloc, indicator_name, year, sum(value) AS total, count(*) AS reporting
FROM bloc_figures
WHERE indicator_name IN ('gdp_usd', 'population', 'exports_usd', 'imports_usd', 'fdi_inflows_usd')
GROUP BY ALL
