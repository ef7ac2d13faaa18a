SELECT i.indicator_code, i.indicator_name, i.ordinal, count(o.seq) AS empty_rows
FROM indicators i LEFT JOIN observations o ON o.indicator_code = i.indicator_code AND o.year BETWEEN 2000 AND 2024
GROUP BY ALL
HAVING count(*) FILTER (NOT isnan(o.value)) = 0
