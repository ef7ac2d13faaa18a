-- uses: figures
SELECT country_code, year, min(year) OVER chain - 1 AS base_year,
    100 * product(1 + value / 100) OVER chain AS real_index
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS run
    FROM figures WHERE indicator_name = 'gdp_growth_pct' AND value > -100
)
WINDOW chain AS (PARTITION BY country_code, run ORDER BY year)
