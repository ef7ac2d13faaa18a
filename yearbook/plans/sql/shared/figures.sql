-- The first finite value to arrive for each country, indicator and year of the reporting period.
SELECT country_code, indicator_name, year, arg_min(value, seq) AS value
FROM observations
WHERE isfinite(value) AND year BETWEEN 2000 AND 2024
GROUP BY ALL
