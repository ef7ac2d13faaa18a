-- uses: stored_figures
SELECT *, 100 * (implied - reported) / abs(reported) AS deviation_pct
FROM (
    SELECT country_code, year, 'per_capita' AS check_name, gdp_per_capita AS reported, gdp_usd / population AS implied
    FROM stored_figures
    UNION ALL
    SELECT country_code, year, 'trade_share', trade_pct_gdp, 100 * (exports_usd + imports_usd) / gdp_usd
    FROM stored_figures
)
WHERE abs(deviation_pct) > 5
