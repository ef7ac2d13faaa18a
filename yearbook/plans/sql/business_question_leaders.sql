-- uses: stored_figures
WITH metrics AS (
    SELECT
        bloc, country_code,
        max(gdp_usd) FILTER (year = 2024) AS size,
        CASE WHEN arg_min(gdp_usd, year) > 0 AND arg_max(gdp_usd, year) > 0
            THEN 100 * (arg_max(gdp_usd, year) / arg_min(gdp_usd, year) - 1)
        END AS growth,
        sum(fdi_inflows_usd) AS fdi,
        max(exports_usd - imports_usd) FILTER (year = 2024) AS trade_balance,
        arg_max(unemployment_pct, year) AS unemployment,
        arg_max(life_expectancy, year) - arg_min(life_expectancy, year) AS life_gain,
        arg_max(debt_pct_gdp, year) AS debt,
        max(gdp_growth_pct) FILTER (year = 2020) AS shock
    FROM stored_figures GROUP BY bloc, country_code
)
SELECT bloc, question, country_code, metric, count(*) OVER rivals AS contenders
FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (bloc, country_code)) INTO NAME question VALUE metric)
WINDOW rivals AS (PARTITION BY bloc, question)
QUALIFY rank() OVER (rivals ORDER BY round(CASE WHEN question IN ('debt', 'shock') THEN metric ELSE -metric END, 9)) = 1
