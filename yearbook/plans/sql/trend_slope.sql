-- uses: figures
SELECT *, CASE sign(slope) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS direction
FROM (
    SELECT country_code, indicator_name, count(*) AS points,
        CASE WHEN count(*) < 2 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE round(regr_slope(value, year), 9) END
            AS slope
    FROM figures GROUP BY country_code, indicator_name
)
