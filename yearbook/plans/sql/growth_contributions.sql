-- uses: stored_figures
SELECT
    f.country_code, f.year, f.bloc, f.gdp_usd - prior.gdp_usd AS change_usd,
    100 * (f.gdp_usd - prior.gdp_usd) / sum(prior.gdp_usd) OVER members AS contribution_pct,
    100 * (sum(f.gdp_usd) OVER members / sum(prior.gdp_usd) OVER members - 1) AS bloc_change_pct
FROM stored_figures f JOIN stored_figures prior ON prior.country_code = f.country_code AND prior.year = f.year - 1
WHERE f.gdp_usd > 0 AND prior.gdp_usd > 0
WINDOW members AS (PARTITION BY f.bloc, f.year)
