-- The names of the measure columns of the panel.
SELECT unnest([
    'gdp_usd', 'gdp_per_capita', 'gdp_growth_pct', 'population', 'population_growth_pct', 'life_expectancy',
    'inflation_pct', 'unemployment_pct', 'exports_usd', 'imports_usd', 'trade_pct_gdp', 'debt_pct_gdp',
    'govt_expenditure_pct_gdp', 'fdi_inflows_usd', 'co2_per_capita', 'literacy_rate', 'internet_users_pct',
    'health_expenditure_pct_gdp'
]) AS indicator_name
