-- uses: figures
WITH growth AS (
    SELECT country_code, arg_min(value, year) AS start_income,
        100 * ln(arg_max(value, year) / arg_min(value, year)) / (max(year) - min(year)) AS growth_rate
    FROM figures WHERE indicator_name = 'gdp_per_capita' AND value > 0
    GROUP BY country_code HAVING max(year) - min(year) >= 10
), line AS (
    SELECT regr_slope(growth_rate, ln(start_income)) AS slope,
        regr_intercept(growth_rate, ln(start_income)) AS intercept
    FROM growth HAVING count(*) >= 3 AND count(DISTINCT start_income) > 1
)
SELECT *, growth_rate - expected_rate AS excess_rate
FROM (
    SELECT *, (SELECT slope FROM line) AS slope,
        (SELECT intercept FROM line) + (SELECT slope FROM line) * ln(start_income) AS expected_rate
    FROM growth
)
