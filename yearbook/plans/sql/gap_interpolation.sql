-- uses: figures
WITH calendar AS (
    SELECT country_code, indicator_name, unnest(generate_series(min(year), 2024))::INTEGER AS year
    FROM figures
    WHERE indicator_name IN ('debt_pct_gdp', 'govt_expenditure_pct_gdp', 'literacy_rate', 'health_expenditure_pct_gdp')
    GROUP BY country_code, indicator_name
)
SELECT
    c.*,
    CASE WHEN a.year = c.year OR b.year IS NULL THEN a.value
        ELSE a.value + (b.value - a.value) * (c.year - a.year) / (b.year - a.year)
    END AS value,
    CASE WHEN a.year = c.year THEN 'observed' WHEN b.year IS NULL THEN 'carried' ELSE 'interpolated' END AS fill_kind
FROM calendar c
ASOF JOIN figures a ON a.country_code = c.country_code AND a.indicator_name = c.indicator_name AND a.year <= c.year
ASOF LEFT JOIN figures b ON b.country_code = c.country_code AND b.indicator_name = c.indicator_name AND b.year > c.year
