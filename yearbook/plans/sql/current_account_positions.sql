-- uses: figures
SELECT
    country_code, count(*) AS points, count(*) FILTER (account.value < 0) AS deficit_years,
    round(avg(account.value), 9) AS mean_pct_gdp, arg_max(account.value, year) AS last_pct_gdp,
    sum(account.value * gdp.value / 100) AS cumulative_usd,
    CASE WHEN mean_pct_gdp > 1 THEN 'lender' WHEN mean_pct_gdp < -1 THEN 'borrower' ELSE 'balanced' END AS position
FROM figures account
LEFT JOIN (SELECT * FROM figures WHERE indicator_name = 'gdp_usd' AND value > 0) gdp USING (country_code, year)
WHERE account.indicator_name = 'current_account_pct_gdp'
GROUP BY country_code
