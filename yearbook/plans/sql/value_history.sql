WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER timeline AS opens
    FROM observations WHERE isfinite(value)
    WINDOW timeline AS (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at, seq)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER timeline::INTEGER AS version_no
    FROM marked
    WINDOW timeline AS (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at, seq)
)
SELECT
    country_code, indicator_code, year, version_no, min(value) AS value, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY country_code, indicator_code, year ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY country_code, indicator_code, year, version_no
