-- uses: bloc_figures
WITH summaries AS (
    SELECT
        country_code, bloc,
        arg_min(value, year) FILTER (indicator_name = 'gdp_usd') AS first_gdp,
        arg_max(value, year) FILTER (indicator_name = 'gdp_usd') AS last_gdp,
        CASE WHEN first_gdp > 0 AND last_gdp > 0 THEN 100 * (last_gdp / first_gdp - 1) END AS total_growth_pct,
        avg(value) FILTER (indicator_name = 'gdp_growth_pct') AS mean_growth_pct,
        arg_max(value, year) FILTER (indicator_name = 'gdp_growth_pct') AS last_growth_pct
    FROM bloc_figures WHERE indicator_name IN ('gdp_usd', 'gdp_growth_pct') GROUP BY country_code, bloc
)
SELECT
    * EXCLUDE (first_gdp, last_gdp),
    CASE WHEN total_growth_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY bloc ORDER BY round(total_growth_pct, 9) DESC NULLS LAST)
    END::INTEGER AS total_rank,
    CASE WHEN mean_growth_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY bloc ORDER BY round(mean_growth_pct, 9) DESC NULLS LAST)
    END::INTEGER AS mean_rank,
    CASE WHEN last_growth_pct IS NOT NULL
        THEN rank() OVER (PARTITION BY bloc ORDER BY round(last_growth_pct, 9) DESC NULLS LAST)
    END::INTEGER AS last_rank
FROM summaries
