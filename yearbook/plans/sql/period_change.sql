-- uses: bloc_figures
SELECT
    *, last_value - first_value AS gain,
    rank() OVER (PARTITION BY bloc, indicator_name ORDER BY round(last_value - first_value, 9) DESC)::INTEGER
        AS gain_rank
FROM (
    SELECT country_code, indicator_name, bloc, min(year) AS first_year, max(year) AS last_year,
        arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
    FROM bloc_figures WHERE indicator_name IN ('life_expectancy', 'internet_users_pct') GROUP BY ALL
)
