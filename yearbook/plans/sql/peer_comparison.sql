-- uses: bloc_figures
SELECT
    country_code, indicator_name, bloc, value, count(*) OVER members AS peers, avg(value) OVER members AS bloc_mean,
    round(value - avg(value) OVER members, 9) AS gap, rank() OVER (members ORDER BY value DESC)::INTEGER AS value_rank
FROM bloc_figures
WHERE year = 2024
WINDOW members AS (PARTITION BY bloc, indicator_name)
