-- uses: figures
WITH gdp AS (SELECT * FROM figures WHERE indicator_name = 'gdp_usd')
SELECT
    f.country_code, f.year, f.value AS gdp_usd, prior.value AS previous_usd,
    100 * (f.value / nullif(prior.value, 0) - 1) AS change_pct,
    100 * f.value / nullif(arg_min(f.value, f.year) OVER (PARTITION BY f.country_code), 0) AS gdp_index
FROM gdp f LEFT JOIN gdp prior ON prior.country_code = f.country_code AND prior.year = f.year - 1
