-- The reporting view, with the country code by which exports break ties.
SELECT
    country_code, country_name, year,
    round(gdp_usd / 1e12 * 100) / 100 + 0e0 AS gdp_trillion,
    round(gdp_per_capita) + 0e0 AS gdp_per_capita,
    round(gdp_growth_pct * 100) / 100 + 0e0 AS gdp_growth_pct,
    round(population / 1e9 * 100) / 100 + 0e0 AS population_billion,
    round(life_expectancy * 10) / 10 + 0e0 AS life_expectancy,
    round(inflation_pct * 100) / 100 + 0e0 AS inflation_pct,
    round(unemployment_pct * 100) / 100 + 0e0 AS unemployment_pct,
    round(exports_usd / 1e9 * 10) / 10 + 0e0 AS exports_billion,
    round(imports_usd / 1e9 * 10) / 10 + 0e0 AS imports_billion,
    round(trade_pct_gdp * 10) / 10 + 0e0 AS trade_pct_gdp,
    round(fdi_inflows_usd / 1e9 * 100) / 100 + 0e0 AS fdi_billion,
    round(debt_pct_gdp * 10) / 10 + 0e0 AS debt_pct_gdp,
    round(internet_users_pct * 10) / 10 + 0e0 AS internet_users_pct,
    round(health_expenditure_pct_gdp * 100) / 100 + 0e0 AS health_expenditure_pct_gdp
FROM (
    SELECT country_code, country_name, year,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (country_code, country_name, year, load_date)))
            THEN COLUMNS(* EXCLUDE (country_code, country_name, year, load_date)) ELSE 0
        END AS "\0"
    FROM stored_panel
)
