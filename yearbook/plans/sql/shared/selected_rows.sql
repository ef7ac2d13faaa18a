-- uses: stored_figures
SELECT scope_id, weights, stored_figures.*
FROM (SELECT *, unnest(list_distinct(country_codes)) AS country_code FROM report_scopes)
JOIN stored_figures USING (country_code)
WHERE year BETWEEN coalesce(start_year, 2000) AND coalesce(end_year, 2024)
