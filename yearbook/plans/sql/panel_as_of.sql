-- uses: measures
SELECT
    as_of, country_code, year,
    max(value) FILTER (indicator_name = 'gdp_usd') AS gdp_usd,
    max(value) FILTER (indicator_name = 'gdp_per_capita') AS gdp_per_capita,
    max(value) FILTER (indicator_name = 'gdp_growth_pct') AS gdp_growth_pct,
    max(value) FILTER (indicator_name = 'population') AS population,
    max(value) FILTER (indicator_name = 'population_growth_pct') AS population_growth_pct,
    max(value) FILTER (indicator_name = 'life_expectancy') AS life_expectancy,
    max(value) FILTER (indicator_name = 'inflation_pct') AS inflation_pct,
    max(value) FILTER (indicator_name = 'unemployment_pct') AS unemployment_pct,
    max(value) FILTER (indicator_name = 'exports_usd') AS exports_usd,
    max(value) FILTER (indicator_name = 'imports_usd') AS imports_usd,
    max(value) FILTER (indicator_name = 'trade_pct_gdp') AS trade_pct_gdp,
    max(value) FILTER (indicator_name = 'debt_pct_gdp') AS debt_pct_gdp,
    max(value) FILTER (indicator_name = 'govt_expenditure_pct_gdp') AS govt_expenditure_pct_gdp,
    max(value) FILTER (indicator_name = 'fdi_inflows_usd') AS fdi_inflows_usd,
    max(value) FILTER (indicator_name = 'co2_per_capita') AS co2_per_capita,
    max(value) FILTER (indicator_name = 'literacy_rate') AS literacy_rate,
    max(value) FILTER (indicator_name = 'internet_users_pct') AS internet_users_pct,
    max(value) FILTER (indicator_name = 'health_expenditure_pct_gdp') AS health_expenditure_pct_gdp
FROM (
    SELECT *
    FROM (SELECT *, unnest([DATE '2025-10-01', DATE '2025-12-01', DATE '2026-02-01']) AS as_of FROM observations)
    SEMI JOIN measures USING (indicator_name)
    WHERE epoch_us(fetched_at) < epoch_us(as_of) AND isfinite(value) AND year BETWEEN 2000 AND 2024
    QUALIFY row_number() OVER (PARTITION BY as_of, country_code, indicator_name, year ORDER BY fetched_at DESC,
        seq DESC) = 1
)
GROUP BY ALL
