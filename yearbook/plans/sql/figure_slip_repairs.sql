-- uses: figures
WITH witnessed AS (
    SELECT *,
        coalesce(lag(value) OVER series, lead(value, 2) OVER series) AS a,
        coalesce(lead(value) OVER series, lag(value, 2) OVER series) AS b,
        CASE WHEN lead(year) OVER series - lag(year) OVER series = 2 THEN 25e-2 ELSE 5e-1 END AS tolerance
    FROM figures
    WHERE indicator_name IN (
        'gdp_usd', 'gdp_per_capita', 'population', 'life_expectancy', 'unemployment_pct', 'exports_usd', 'imports_usd',
        'trade_pct_gdp', 'debt_pct_gdp', 'govt_expenditure_pct_gdp', 'co2_per_capita', 'literacy_rate',
        'health_expenditure_pct_gdp'
    )
    WINDOW series AS (PARTITION BY country_code, indicator_name ORDER BY year)
)
SELECT country_code, indicator_name, year, value, (a + b) / 2 AS expected_value, slip, value / factor AS repaired_value
FROM (
    SELECT *,
        unnest(['wrong_sign', 'ten_times_too_large', 'ten_times_too_small']) AS slip,
        unnest([-1e0, 1e1, 1e-1]) AS factor
    FROM witnessed
)
WHERE greatest(abs(a - b), abs(repaired_value - expected_value)) < tolerance * abs(expected_value)
    OR (factor < 0 AND value < 0 AND a > 0 AND b > 0)
