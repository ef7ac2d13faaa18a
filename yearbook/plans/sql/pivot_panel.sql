-- uses: observed_panel
SELECT * FROM observed_panel
