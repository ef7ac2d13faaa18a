-- uses: bloc_figures
SELECT country_code, bloc, year, indicator_name, value FROM bloc_figures
UNION ALL
SELECT country_code, fdi.bloc, year, 'fdi over gdp', 100 * fdi.value / gdp.value
FROM bloc_figures fdi JOIN bloc_figures gdp USING (country_code, year)
WHERE fdi.indicator_name = 'fdi_inflows_usd' AND gdp.indicator_name = 'gdp_usd' AND gdp.value > 0
