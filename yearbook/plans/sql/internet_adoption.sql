-- uses: figures
WITH shares AS (
    SELECT * FROM figures WHERE indicator_name = 'internet_users_pct' AND value BETWEEN 0 AND 100
), floors AS (
    SELECT *, (
        SELECT CASE WHEN count(*) > 1 THEN min(value) END
        FROM shares later WHERE later.country_code = s.country_code AND later.year >= s.year
    ) AS lowest
    FROM shares s
)
SELECT
    country_code, min(year) AS first_year, arg_max(value, year) AS last_pct,
    min(year) FILTER (lowest >= 10) AS year_of_10_pct,
    min(year) FILTER (lowest >= 50) AS year_of_50_pct,
    min(year) FILTER (lowest >= 75) AS year_of_75_pct
FROM floors
GROUP BY country_code
