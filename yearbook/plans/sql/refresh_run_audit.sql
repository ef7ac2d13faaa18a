-- uses: records
SELECT
    (SELECT count(*) FROM countries) * (SELECT count(*) FROM indicators) AS requests,
    (SELECT count(*) FROM countries) * (SELECT count(*)
        FROM indicators) - count(DISTINCT (country_code, indicator_code))
        AS empty_requests,
    count(*) AS rows_fetched,
    count(*) - count(value) AS null_rows_removed,
    (SELECT count(*) FROM indicators) - count(DISTINCT indicator_code) FILTER (valued) AS missing_columns,
    count(DISTINCT (country_code, year)) FILTER (valued) AS panel_rows,
    count(DISTINCT (country_code, year)) FILTER (valued AND NOT fits) AS rejected_rows,
    count(DISTINCT (country_code, year)) FILTER (valued AND fits) AS stored_rows,
    count(*) FILTER (valued AND NOT fits) = 0 AS counts_match
FROM (
    SELECT *, value IS NOT NULL AS valued, length(country_code) <= 10 AND length(country_name) <= 100 AS fits
    FROM records WHERE year BETWEEN 2000 AND 2024
)
