-- uses: observed_panel
SELECT country_code, country_name, year, coalesce(COLUMNS(* EXCLUDE (country_code, country_name, year)), 0) AS "\0"
FROM observed_panel
WHERE length(country_code) <= 10 AND length(country_name) <= 100
