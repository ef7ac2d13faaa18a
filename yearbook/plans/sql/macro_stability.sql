-- uses: figures
SELECT
    country_code, indicator_name, count(*) AS points, round(avg(value), 9) AS mean_value,
    round(stddev_samp(value), 9) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM figures
WHERE indicator_name IN ('gdp_growth_pct', 'inflation_pct')
GROUP BY ALL
