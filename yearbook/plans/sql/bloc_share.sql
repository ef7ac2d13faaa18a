-- uses: bloc_figures
SELECT
    country_code, year, bloc, value AS gdp_usd, sum(value) OVER members AS bloc_gdp_usd,
    100 * value / nullif(sum(value) OVER members, 0) AS share_pct,
    rank() OVER (members ORDER BY value DESC)::INTEGER AS gdp_rank
FROM bloc_figures
WHERE indicator_name = 'gdp_usd'
WINDOW members AS (PARTITION BY bloc, year)
