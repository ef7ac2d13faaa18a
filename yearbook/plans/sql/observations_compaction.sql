SELECT * FROM observations WHERE isinf(value)
UNION ALL
SELECT * FROM observations WHERE isfinite(value)
WINDOW cell AS (PARTITION BY country_code, indicator_code, indicator_name, year ORDER BY fetched_at, seq)
QUALIFY value IS DISTINCT FROM lag(value) OVER cell
    OR lead(seq) OVER cell IS NULL
    OR seq = min(seq) OVER (PARTITION BY country_code, indicator_code, indicator_name, year, country_name)
