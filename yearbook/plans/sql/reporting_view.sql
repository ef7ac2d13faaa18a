-- uses: view_rows
SELECT * EXCLUDE (country_code) FROM view_rows
