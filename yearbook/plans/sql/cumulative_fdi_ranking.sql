-- uses: bloc_figures
SELECT
    country_code, bloc, sum(value) AS total_fdi_usd, count(*) AS points,
    rank() OVER (PARTITION BY bloc ORDER BY round(sum(value)) DESC)::INTEGER AS fdi_rank
FROM bloc_figures
WHERE indicator_name = 'fdi_inflows_usd'
GROUP BY country_code, bloc
QUALIFY fdi_rank <= 3
