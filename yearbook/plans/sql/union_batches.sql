-- uses: records
SELECT
    country_code, indicator_code, year,
    first(value ORDER BY batch, arrival, place) FILTER (NOT isnan(value)) AS value,
    min(batch) FILTER (NOT isnan(value)) AS batch_no,
    count(*) AS copies
FROM (
    SELECT country_code, indicator_code, year, value, 1 AS batch, seq AS arrival, 0 AS place FROM observations
    UNION ALL
    SELECT country_code, indicator_code, year, value, 2, response_id, record_no FROM records
)
GROUP BY country_code, indicator_code, year
