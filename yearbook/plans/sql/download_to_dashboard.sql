-- uses: records
WITH firsts AS (
    SELECT * FROM records
    WHERE value IS NOT NULL AND year BETWEEN 2005 AND 2025 AND length(country_code) <= 10 AND length(country_name) <= 100
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_name, year ORDER BY response_id, record_no) = 1
), published AS (
    SELECT
        country_code, year, coalesce(any_value(countries.bloc), 'none') AS bloc,
        max(value) FILTER (indicator_name = 'gdp_usd' AND value <> 0) AS gdp,
        max(value) FILTER (indicator_name = 'exports_usd' AND value <> 0) AS exports,
        max(value) FILTER (indicator_name = 'imports_usd' AND value <> 0) AS imports,
        max(value) FILTER (indicator_name = 'population' AND value <> 0) AS people
    FROM firsts JOIN countries USING (country_code)
    GROUP BY country_code, year
), growth AS (
    SELECT
        country_code, bloc, arg_min(gdp, year) AS first_gdp, arg_max(gdp, year) AS last_gdp,
        CASE WHEN first_gdp > 0 AND last_gdp > 0 THEN 100 * (last_gdp / first_gdp - 1) END AS total_growth_pct
    FROM published
    GROUP BY country_code, bloc
), ranked AS (
    SELECT country_code, total_growth_pct, CASE WHEN total_growth_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY bloc ORDER BY round(total_growth_pct, 9) DESC NULLS LAST)
    END::INTEGER AS total_rank
    FROM growth
)
SELECT
    country_code, year, bloc,
    sum(gdp) OVER members AS bloc_gdp_usd,
    sum(exports - imports) OVER members AS bloc_balance_usd,
    sum(people) OVER members AS bloc_population,
    total_growth_pct, total_rank
FROM published JOIN ranked USING (country_code)
WINDOW members AS (PARTITION BY bloc, year)
