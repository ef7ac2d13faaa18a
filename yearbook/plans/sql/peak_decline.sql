-- uses: figures
SELECT *, peak_usd - last_usd AS fall_usd,
    CASE WHEN peak_usd > 0 THEN 100 * (peak_usd - last_usd) / peak_usd END AS fall_pct
FROM (
    SELECT country_code, first(year ORDER BY value DESC, year) AS peak_year, max(value) AS peak_usd,
        max(year) AS last_year, arg_max(value, year) AS last_usd
    FROM figures WHERE indicator_name = 'fdi_inflows_usd' GROUP BY country_code
)
