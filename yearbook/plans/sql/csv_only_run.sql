-- uses: downloaded_panel
SELECT * FROM downloaded_panel
