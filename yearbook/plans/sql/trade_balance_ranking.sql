-- uses: bloc_figures
WITH trade AS (
    SELECT
        country_code, bloc, year, max(value) FILTER (indicator_name = 'exports_usd') AS exports_usd,
        max(value) FILTER (indicator_name = 'imports_usd') AS imports_usd, exports_usd - imports_usd AS balance_usd
    FROM bloc_figures WHERE indicator_name IN ('exports_usd', 'imports_usd') GROUP BY country_code, bloc, year
)
SELECT *, CASE WHEN balance_usd IS NOT NULL
    THEN rank() OVER (PARTITION BY bloc ORDER BY balance_usd DESC NULLS LAST)
END::INTEGER AS balance_rank
FROM trade
WHERE year = (SELECT max(year) FROM trade WHERE balance_usd IS NOT NULL)
