-- uses: measures, stored_cells
WITH measured AS (
    SELECT a.indicator_name AS indicator_a, b.indicator_name AS indicator_b, count(*) AS points,
        CASE WHEN count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 9)
        END AS correlation
    FROM stored_cells a JOIN stored_cells b USING (country_code, year)
    GROUP BY a.indicator_name, b.indicator_name
)
SELECT indicator_a, indicator_b, coalesce(points, 0) AS points, correlation
FROM (
    SELECT a.indicator_name AS indicator_a, b.indicator_name AS indicator_b
    FROM measures a JOIN measures b ON a.indicator_name < b.indicator_name
) LEFT JOIN measured USING (indicator_a, indicator_b)
