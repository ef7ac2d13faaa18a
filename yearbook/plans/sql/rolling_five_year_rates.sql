-- uses: figures
SELECT
    f.country_code, f.indicator_name, f.year, count(*) AS points,
    CASE WHEN count(*) >= 3 THEN round(avg(past.value), 9) END AS mean_value,
    CASE WHEN count(*) >= 3 THEN round(stddev_samp(past.value), 9) END AS stddev_value
FROM figures f JOIN figures past USING (country_code, indicator_name)
WHERE past.year BETWEEN f.year - 4 AND f.year
    AND f.indicator_name IN ('gdp_growth_pct', 'inflation_pct', 'unemployment_pct')
GROUP BY f.country_code, f.indicator_name, f.year
