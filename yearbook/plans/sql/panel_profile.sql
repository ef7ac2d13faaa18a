-- uses: figures
SELECT
    count(DISTINCT country_code) AS countries, count(DISTINCT indicator_name) AS indicators,
    min(year) AS first_year, max(year) AS last_year, count(DISTINCT (country_code, year)) AS records,
    count(*) AS figures
FROM figures
