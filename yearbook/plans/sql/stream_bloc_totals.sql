-- uses: newest_figures
SELECT coalesce(bloc, 'none') AS bloc, year, sum(value) AS gdp_usd, count(*) AS reporting
FROM newest_figures LEFT JOIN countries USING (country_code)
WHERE indicator_name = 'gdp_usd'
GROUP BY ALL
