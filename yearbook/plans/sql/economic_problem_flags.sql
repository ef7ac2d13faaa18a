-- uses: stored_figures
SELECT *, len(list_filter([*COLUMNS(* EXCLUDE (country_code))], lambda flag: flag))::INTEGER AS problems
FROM (
    SELECT
        country_code,
        arg_max(unemployment_pct, year) >= 20 AS high_unemployment,
        max(fdi_inflows_usd) > 0 AND arg_max(fdi_inflows_usd, year) < max(fdi_inflows_usd) / 2 AS fdi_collapse,
        bool_and(imports_usd > exports_usd) AS persistent_deficit,
        arg_max(debt_pct_gdp, year) > arg_min(debt_pct_gdp, year) AS rising_debt,
        max(gdp_growth_pct) FILTER (year = 2020) < 0 AS shock_contraction
    FROM stored_figures GROUP BY country_code
)
