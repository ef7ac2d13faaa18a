-- uses: figures
WITH latest AS (
    SELECT country_code, indicator_name, coalesce(bloc, 'none') AS bloc, arg_max(value, year) AS value,
        max(year) AS value_year
    FROM (SELECT *, unnest(['unemployment_pct', 'debt_pct_gdp']) AS indicator_name FROM countries)
    LEFT JOIN figures USING (country_code, indicator_name)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN value IS NOT NULL THEN rank() OVER (members ORDER BY value NULLS LAST) END::INTEGER AS low_rank,
    CASE WHEN value IS NOT NULL THEN rank() OVER (members ORDER BY value DESC NULLS LAST) END::INTEGER AS high_rank
FROM latest
WINDOW members AS (PARTITION BY bloc, indicator_name)
