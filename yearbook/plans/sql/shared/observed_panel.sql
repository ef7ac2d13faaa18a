-- uses: measures
SELECT
    country_code, country_name, year,
    arg_min(value, seq) FILTER (indicator_name = 'gdp_usd') AS gdp_usd,
    arg_min(value, seq) FILTER (indicator_name = 'gdp_per_capita') AS gdp_per_capita,
    arg_min(value, seq) FILTER (indicator_name = 'gdp_growth_pct') AS gdp_growth_pct,
    arg_min(value, seq) FILTER (indicator_name = 'population') AS population,
    arg_min(value, seq) FILTER (indicator_name = 'population_growth_pct') AS population_growth_pct,
    arg_min(value, seq) FILTER (indicator_name = 'life_expectancy') AS life_expectancy,
    arg_min(value, seq) FILTER (indicator_name = 'inflation_pct') AS inflation_pct,
    arg_min(value, seq) FILTER (indicator_name = 'unemployment_pct') AS unemployment_pct,
    arg_min(value, seq) FILTER (indicator_name = 'exports_usd') AS exports_usd,
    arg_min(value, seq) FILTER (indicator_name = 'imports_usd') AS imports_usd,
    arg_min(value, seq) FILTER (indicator_name = 'trade_pct_gdp') AS trade_pct_gdp,
    arg_min(value, seq) FILTER (indicator_name = 'debt_pct_gdp') AS debt_pct_gdp,
    arg_min(value, seq) FILTER (indicator_name = 'govt_expenditure_pct_gdp') AS govt_expenditure_pct_gdp,
    arg_min(value, seq) FILTER (indicator_name = 'fdi_inflows_usd') AS fdi_inflows_usd,
    arg_min(value, seq) FILTER (indicator_name = 'co2_per_capita') AS co2_per_capita,
    arg_min(value, seq) FILTER (indicator_name = 'literacy_rate') AS literacy_rate,
    arg_min(value, seq) FILTER (indicator_name = 'internet_users_pct') AS internet_users_pct,
    arg_min(value, seq) FILTER (indicator_name = 'health_expenditure_pct_gdp') AS health_expenditure_pct_gdp
FROM observations SEMI JOIN measures USING (indicator_name)
WHERE NOT isnan(value) AND year BETWEEN 2000 AND 2024
GROUP BY ALL
