SELECT
    country_code, entry.code AS indicator_code,
    row_number() OVER (ORDER BY ordinal, country_code, entry.ordinal, entry.code) AS request_no,
    'https://api.example.invalid/v2/country/' || country_code || '/indicator/' || entry.code
        || '?format=json&date=2000:2024&per_page=100' AS url
FROM (
    SELECT *, unnest((SELECT list({'ordinal': i.ordinal, 'code': i.indicator_code}) FROM indicators i)) AS entry
    FROM countries
)
