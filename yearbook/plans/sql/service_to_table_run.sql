-- uses: records, fetched
SELECT
    country_code, country_name, year,
    coalesce(max(value) FILTER (indicator_name = 'gdp_usd'), 0) AS gdp_usd,
    coalesce(max(value) FILTER (indicator_name = 'gdp_per_capita'), 0) AS gdp_per_capita,
    coalesce(max(value) FILTER (indicator_name = 'gdp_growth_pct'), 0) AS gdp_growth_pct,
    coalesce(max(value) FILTER (indicator_name = 'population'), 0) AS population,
    coalesce(max(value) FILTER (indicator_name = 'population_growth_pct'), 0) AS population_growth_pct,
    coalesce(max(value) FILTER (indicator_name = 'life_expectancy'), 0) AS life_expectancy,
    coalesce(max(value) FILTER (indicator_name = 'inflation_pct'), 0) AS inflation_pct,
    coalesce(max(value) FILTER (indicator_name = 'unemployment_pct'), 0) AS unemployment_pct,
    coalesce(max(value) FILTER (indicator_name = 'exports_usd'), 0) AS exports_usd,
    coalesce(max(value) FILTER (indicator_name = 'imports_usd'), 0) AS imports_usd,
    coalesce(max(value) FILTER (indicator_name = 'trade_pct_gdp'), 0) AS trade_pct_gdp,
    coalesce(max(value) FILTER (indicator_name = 'debt_pct_gdp'), 0) AS debt_pct_gdp,
    coalesce(max(value) FILTER (indicator_name = 'govt_expenditure_pct_gdp'), 0) AS govt_expenditure_pct_gdp,
    coalesce(max(value) FILTER (indicator_name = 'fdi_inflows_usd'), 0) AS fdi_inflows_usd,
    coalesce(max(value) FILTER (indicator_name = 'co2_per_capita'), 0) AS co2_per_capita,
    coalesce(max(value) FILTER (indicator_name = 'literacy_rate'), 0) AS literacy_rate,
    coalesce(max(value) FILTER (indicator_name = 'internet_users_pct'), 0) AS internet_users_pct,
    coalesce(max(value) FILTER (indicator_name = 'health_expenditure_pct_gdp'), 0) AS health_expenditure_pct_gdp
FROM (
    SELECT records.* FROM records JOIN fetched USING (response_id, country_code, indicator_code)
    WHERE value IS NOT NULL AND year BETWEEN 2000 AND 2024
    QUALIFY row_number() OVER (
        PARTITION BY country_code, indicator_name, year ORDER BY page, indicator_code, record_no
    ) = 1
)
WHERE length(country_code) <= 10 AND length(country_name) <= 100
GROUP BY ALL
