SELECT
    country_code, indicator_code, year, min(value) AS low_value, max(value) AS high_value, count(*) AS sightings,
    max(fetched_at) AS last_fetched_at
FROM observations
WHERE isfinite(value)
GROUP BY ALL
HAVING max(value) - min(value) > 0.05::DOUBLE * max(abs(value))
