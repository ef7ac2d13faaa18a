-- uses: downloaded_panel
SELECT * FROM downloaded_panel WHERE length(country_code) <= 10 AND length(country_name) <= 100
