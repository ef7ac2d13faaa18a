-- uses: figures
WITH growth AS (SELECT * FROM figures WHERE indicator_name = 'gdp_growth_pct'),
episodes AS (
    SELECT country_code, min(year) AS start_year, max(year) AS end_year, min(value) AS worst_growth_pct,
        100 * (1 - product(1 + value / 100)) AS output_loss_pct
    FROM (SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS run FROM growth
        WHERE value < 0)
    GROUP BY country_code, run
)
SELECT episodes.*, growth.value AS rebound_pct
FROM episodes LEFT JOIN growth ON growth.country_code = episodes.country_code AND growth.year = end_year + 1
