-- uses: newest_figures
WITH arrivals AS (
    SELECT country_code, year, last(country_name ORDER BY fetched_at, seq) AS new_name,
        map(list(indicator_name), list(value)) AS news
    FROM newest_figures GROUP BY ALL
), held AS (
    SELECT DISTINCT * EXCLUDE (load_date) FROM stored_panel
), merged AS (
    SELECT
        country_code, coalesce(country_name, new_name) AS country_name, year,
        coalesce(news['gdp_usd'], if(was_held, gdp_usd, 0)) AS gdp_usd,
        coalesce(news['gdp_per_capita'], if(was_held, gdp_per_capita, 0)) AS gdp_per_capita,
        coalesce(news['gdp_growth_pct'], if(was_held, gdp_growth_pct, 0)) AS gdp_growth_pct,
        coalesce(news['population'], if(was_held, population, 0)) AS population,
        coalesce(news['population_growth_pct'], if(was_held, population_growth_pct, 0)) AS population_growth_pct,
        coalesce(news['life_expectancy'], if(was_held, life_expectancy, 0)) AS life_expectancy,
        coalesce(news['inflation_pct'], if(was_held, inflation_pct, 0)) AS inflation_pct,
        coalesce(news['unemployment_pct'], if(was_held, unemployment_pct, 0)) AS unemployment_pct,
        coalesce(news['exports_usd'], if(was_held, exports_usd, 0)) AS exports_usd,
        coalesce(news['imports_usd'], if(was_held, imports_usd, 0)) AS imports_usd,
        coalesce(news['trade_pct_gdp'], if(was_held, trade_pct_gdp, 0)) AS trade_pct_gdp,
        coalesce(news['debt_pct_gdp'], if(was_held, debt_pct_gdp, 0)) AS debt_pct_gdp,
        coalesce(news['govt_expenditure_pct_gdp'], if(was_held, govt_expenditure_pct_gdp, 0))
            AS govt_expenditure_pct_gdp,
        coalesce(news['fdi_inflows_usd'], if(was_held, fdi_inflows_usd, 0)) AS fdi_inflows_usd,
        coalesce(news['co2_per_capita'], if(was_held, co2_per_capita, 0)) AS co2_per_capita,
        coalesce(news['literacy_rate'], if(was_held, literacy_rate, 0)) AS literacy_rate,
        coalesce(news['internet_users_pct'], if(was_held, internet_users_pct, 0)) AS internet_users_pct,
        coalesce(news['health_expenditure_pct_gdp'], if(was_held, health_expenditure_pct_gdp, 0))
            AS health_expenditure_pct_gdp
    FROM (SELECT *, true AS was_held FROM held) FULL JOIN arrivals USING (country_code, year)
    WHERE was_held OR (length(country_code) <= 10 AND length(new_name) <= 100)
)
SELECT merged.*, CASE
    WHEN held.year IS NULL THEN 'inserted' WHEN merged IS NOT DISTINCT FROM held THEN 'unchanged' ELSE 'updated'
END AS merge_action
FROM merged LEFT JOIN held ON held.country_code = merged.country_code AND held.year = merged.year
