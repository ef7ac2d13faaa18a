-- uses: measures
SELECT country_code, country_name, indicator_name, year, value, fetched_at, seq
FROM observations SEMI JOIN measures USING (indicator_name)
WHERE isfinite(value) AND year BETWEEN 2000 AND 2024
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_name, year ORDER BY fetched_at DESC, seq DESC) = 1
