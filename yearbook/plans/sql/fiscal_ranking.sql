-- uses: bloc_figures
SELECT *, CASE WHEN last_debt IS NOT NULL
    THEN rank() OVER (PARTITION BY bloc ORDER BY round(last_debt, 9) NULLS LAST, round(debt_change, 9))
END::INTEGER AS fiscal_rank
FROM (
    SELECT
        country_code, bloc, max(year) FILTER (indicator_name = 'debt_pct_gdp') AS debt_year,
        arg_max(value, year) FILTER (indicator_name = 'debt_pct_gdp') AS last_debt,
        last_debt - arg_min(value, year) FILTER (indicator_name = 'debt_pct_gdp') AS debt_change,
        arg_max(value, year) FILTER (indicator_name = 'govt_expenditure_pct_gdp') AS last_spending
    FROM bloc_figures WHERE indicator_name IN ('debt_pct_gdp', 'govt_expenditure_pct_gdp') GROUP BY country_code, bloc
)
