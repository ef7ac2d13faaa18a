SELECT
    indicator_name, count(*) AS rows_before, count(*) - count(value) AS null_rows,
    count(*) FILTER (isnan(value)) AS nan_rows, count(*) FILTER (NOT isnan(value)) AS rows_after,
    count(*) FILTER (value = 0) AS zero_rows
FROM observations
GROUP BY indicator_name
