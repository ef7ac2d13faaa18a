WITH history AS (
    SELECT country_code, year, arg_min(value, seq) AS value
    FROM observations WHERE indicator_name = 'current_account_pct_gdp' AND NOT isnan(value) GROUP BY ALL
)
SELECT DISTINCT stored_panel.* EXCLUDE (load_date), coalesce(value, 0) AS current_account_pct_gdp, load_date
FROM stored_panel LEFT JOIN history USING (country_code, year)
