SELECT DISTINCT
    * EXCLUDE (load_date) REPLACE (
        nullif(gdp_usd, 0) AS gdp_usd,
        nullif(gdp_per_capita, 0) AS gdp_per_capita,
        nullif(population, 0) AS population,
        nullif(life_expectancy, 0) AS life_expectancy,
        nullif(unemployment_pct, 0) AS unemployment_pct,
        nullif(exports_usd, 0) AS exports_usd,
        nullif(imports_usd, 0) AS imports_usd,
        nullif(trade_pct_gdp, 0) AS trade_pct_gdp,
        nullif(debt_pct_gdp, 0) AS debt_pct_gdp,
        nullif(govt_expenditure_pct_gdp, 0) AS govt_expenditure_pct_gdp,
        nullif(co2_per_capita, 0) AS co2_per_capita,
        nullif(literacy_rate, 0) AS literacy_rate,
        nullif(health_expenditure_pct_gdp, 0) AS health_expenditure_pct_gdp
    ),
    len(list_filter([
        gdp_usd, gdp_per_capita, population, life_expectancy, unemployment_pct, exports_usd, imports_usd, trade_pct_gdp,
        debt_pct_gdp, govt_expenditure_pct_gdp, co2_per_capita, literacy_rate, health_expenditure_pct_gdp
    ], lambda cell: cell = 0))::INTEGER AS restored
FROM stored_panel
