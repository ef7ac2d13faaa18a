SELECT
    row_number() OVER (ORDER BY country_code, country_name, year)::INTEGER AS row_no, country_code, country_name, year,
    coalesce(arg_min(value, seq) FILTER (indicator_name = 'gdp_usd'), 0) AS gdp_usd,
    coalesce(arg_min(value, seq) FILTER (indicator_name = 'gdp_growth_pct'), 0) AS gdp_growth_pct,
    coalesce(arg_min(value, seq) FILTER (indicator_name = 'population'), 0) AS population,
    coalesce(arg_min(value, seq) FILTER (indicator_name = 'inflation_pct'), 0) AS inflation_pct
FROM observations SEMI JOIN indicators USING (indicator_name)
WHERE NOT isnan(value) AND year BETWEEN 2000 AND 2024
GROUP BY country_code, country_name, year
QUALIFY row_no <= 10
