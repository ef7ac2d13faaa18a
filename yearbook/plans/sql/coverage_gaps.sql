-- uses: requests
WITH uncovered AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS run
    FROM (SELECT *, unnest(generate_series(2000, 2024))::INTEGER AS year FROM requests)
    ANTI JOIN (SELECT * FROM observations WHERE isfinite(value)) USING (country_code, indicator_code, year)
)
SELECT country_code, indicator_code, min(year) AS gap_start, max(year) AS gap_end, count(*)::INTEGER AS gap_years, CASE
    WHEN count(*) = 25 THEN 'whole'
    WHEN min(year) = 2000 THEN 'leading'
    WHEN max(year) = 2024 THEN 'trailing'
    ELSE 'inner'
END AS gap_kind
FROM uncovered
GROUP BY country_code, indicator_code, run
